"""Readers: declared schemas, required columns and quarantined rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staywise.sources.tables import read_profile_snapshots, read_profiles


def _fresh():
    return tempfile.mkdtemp(prefix="staywise-src-", dir="/tmp")


def test_missing_required_column_fails_by_name(spark, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "profiles.parquet")).drop("recommendations_count")
    path = os.path.join(_fresh(), "profiles.parquet")
    src.write.parquet(path)
    with pytest.raises(ValueError, match="recommendations_count"):
        read_profiles(spark, path)


def test_unkeyed_rows_are_quarantined(spark, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "profiles.parquet"))
    broken = src.limit(3).withColumn("id", F.lit(None).cast("string")).unionByName(src.limit(2).withColumn("timestamp", F.lit(None).cast("timestamp")))
    path = os.path.join(_fresh(), "profiles.parquet")
    src.unionByName(broken).write.parquet(path)
    quarantine = os.path.join(_fresh(), "rejected")
    kept = read_profile_snapshots(spark, path, quarantine_path=quarantine)
    assert kept.count() == src.count()
    assert spark.read.parquet(quarantine).count() == 5
    latest = read_profiles(spark, path)
    assert latest.count() == latest.select("id").distinct().count() == src.select("id").distinct().count()


def test_institutions_read_from_csv_export(spark, sf0001):
    from staywise.sources.institution_csv import write_institution_csv
    from staywise.sources.tables import read_institutions

    stored = read_institutions(spark, os.path.join(sf0001, "institutions.parquet"))
    path = os.path.join(_fresh(), "university_data.csv")
    write_institution_csv(stored, path)
    back = read_institutions(spark, path)
    assert back.columns == ["university", "avg_cost_after_aid", "graduation_rate", "acceptance_rate"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
