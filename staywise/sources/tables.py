"""Readers for the retention input tables.

Every reader takes an explicit path and reads with a declared schema.  The
profile reader also checks that the stored files carry the columns the
features need and sets aside rows that cannot be keyed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.operators.snapshots import latest_per_key
from staywise.sources.schemas import (
    COMPANY_SCHEMA,
    INSTITUTION_CSV_HEADERS,
    INSTITUTION_NAME_SCHEMA,
    INSTITUTION_PAGE_SCHEMA,
    INSTITUTION_SCHEMA,
    LEMMA_SCHEMA,
    PROFILE_SCHEMA,
    REQUIRED_PROFILE_FIELDS,
    WORD_VECTOR_SCHEMA,
)


class TableFolder:
    """A folder holding one Parquet table per name (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def profile_snapshots(self) -> DataFrame:
        return read_profile_snapshots(self.spark, self.path("profiles"))

    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.path("profiles"))

    def company_snapshots(self) -> DataFrame:
        return read_company_snapshots(self.spark, self.path("companies"))

    def companies(self) -> DataFrame:
        return read_companies(self.spark, self.path("companies"))

    def institutions(self) -> DataFrame:
        return read_institutions(self.spark, self.path("institutions"))

    def institution_names(self) -> DataFrame:
        return read_institution_names(self.spark, self.path("institution_names"))

    def institution_pages(self) -> DataFrame:
        return read_institution_pages(self.spark, self.path("institution_pages"))

    def word_vectors(self) -> DataFrame:
        return read_word_vectors(self.spark, self.path("word_vectors"))

    def lemmas(self) -> DataFrame:
        return read_lemmas(self.spark, self.path("lemmas"))


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    # Reads only file footers; no rows are scanned.
    return spark.read.parquet(path).schema


def check_required_fields(stored: StructType, required, table: str) -> None:
    """Fail by name when the stored data lacks a required column."""
    names = set(stored.fieldNames())
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{table}: required column(s) missing from the stored data: {', '.join(missing)}")


def read_profile_snapshots(
    spark: SparkSession,
    path: str,
    schema: StructType = PROFILE_SCHEMA,
    quarantine_path: str | None = None,
) -> DataFrame:
    """All profile snapshots that carry an ``id`` and a ``timestamp``.

    Rows missing either cannot be attributed to a person or ordered in
    time; they are left out, and written to ``quarantine_path`` when given.
    """
    check_required_fields(_stored_schema(spark, path), REQUIRED_PROFILE_FIELDS, "profiles")
    check_required_fields(schema, REQUIRED_PROFILE_FIELDS + ("timestamp",), "profile schema")
    raw = spark.read.schema(schema).parquet(path)
    keyed = F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    if quarantine_path is not None:
        raw.where(~keyed).write.mode("append").parquet(quarantine_path)
    return raw.where(keyed)


def read_profiles(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per person: the latest snapshot, every column unchanged."""
    return latest_per_key(read_profile_snapshots(spark, path, quarantine_path=quarantine_path), "id", ["timestamp"])


def read_company_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPANY_SCHEMA).parquet(path)


def read_companies(spark: SparkSession, path: str) -> DataFrame:
    """One row per company: the snapshot with the latest ``updated_at``."""
    return latest_per_key(read_company_snapshots(spark, path), "company_id", ["updated_at"])


def read_institutions(spark: SparkSession, path: str) -> DataFrame:
    """Collected school statistics, every row as written.

    Accepts the Parquet table (snake-case columns) or a headed CSV export
    whose headers are ``University``, ``Avg Cost After Aid``,
    ``Graduation Rate`` and ``Acceptance Rate``; both map onto
    ``INSTITUTION_SCHEMA``.  Repeated rows are kept because the education
    means weight them.
    """
    if _is_csv(path):
        from staywise.sources.institution_csv import read_institution_csv

        return read_institution_csv(spark, path)
    return spark.read.schema(INSTITUTION_SCHEMA).parquet(path)


def read_institution_names(spark: SparkSession, path: str) -> DataFrame:
    """The school names to look up, one row per listed name."""
    if _is_csv(path):
        return spark.read.schema(INSTITUTION_NAME_SCHEMA).option("header", True).option("escape", '"').csv(path)
    return spark.read.schema(INSTITUTION_NAME_SCHEMA).parquet(path)


def read_institution_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INSTITUTION_PAGE_SCHEMA).parquet(path)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORD_VECTOR_SCHEMA).parquet(path)


def read_lemmas(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEMMA_SCHEMA).parquet(path)


def streamed_path(path: str) -> str:
    """``path`` as a pattern that only it matches, for a file stream.

    A stream over a plain path must be given a folder.  A pattern may match a single
    file as well, so a table can be streamed whether it is one file or a folder.
    """
    plain = path.rstrip("/")
    return f"{plain[:-1]}[{plain[-1]}]"


def _is_csv(path: str) -> bool:
    return os.path.splitext(path.rstrip("/"))[1].lower() == ".csv"


__all__ = [
    "INSTITUTION_CSV_HEADERS",
    "TableFolder",
    "check_required_fields",
    "read_companies",
    "read_company_snapshots",
    "read_institution_names",
    "read_institution_pages",
    "read_institutions",
    "read_lemmas",
    "read_profile_snapshots",
    "read_profiles",
    "read_word_vectors",
    "streamed_path",
]
