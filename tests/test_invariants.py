"""Invariants that hold for any input, checked on a regular and an irregular folder."""

import os

import pytest
from pyspark.sql import functions as F

from staywise.operators import model as mdl
from staywise.operators import reports as rep
from staywise.plans.features import build_job_features, eligible_careers, job_features_from_folder, model_rows
from staywise.sources.tables import TableFolder
from tests.oracle import canon


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, root, request):
    return TableFolder(spark, os.path.join(root, request.param))


def test_one_row_per_eligible_job(tables):
    features = build_job_features(tables.profile_snapshots(), tables.institutions())
    jobs = eligible_careers(tables.profile_snapshots()).agg(F.sum(F.size("jobs"))).first()[0]
    assert features.count() == jobs
    assert features.select("id", "pos").distinct().count() == jobs
    assert features.where(F.col("num_past_experience") != F.col("pos")).count() == 0


def test_weights_times_rows_sum_to_total(spark, tables):
    rows = model_rows(job_features_from_folder(spark, tables.folder))
    weights = mdl.class_weights(rows).collect()
    assert len(weights) == 2
    assert sum(r.rows * r.weight for r in weights) == pytest.approx(rows.count())


def test_histogram_counts_sum_to_non_null_rows(spark, tables):
    features = job_features_from_folder(spark, tables.folder)
    for shared in (False, True):
        hist = rep.histogram_by_label(features, shared_edges=shared)
        sums = {(r.feature, r.retained): r.n for r in hist.groupBy("feature", "retained").agg(F.sum("count").alias("n")).collect()}
        for feature in rep.HISTOGRAM_FEATURES:
            per_class = features.where(F.col(feature).isNotNull()).groupBy("retained").count().collect()
            for r in per_class:
                assert sums[(feature, r.retained)] == r["count"]


def test_features_survive_repartitioning(spark, tables):
    a = build_job_features(tables.profile_snapshots(), tables.institutions())
    b = build_job_features(tables.profile_snapshots().repartition(7, "timestamp"), tables.institutions().repartition(3))
    assert canon(a.collect(), 9) == canon(b.collect(), 9)


def test_approx_medians_are_column_values_near_the_middle_rank(spark, tables):
    from staywise.operators.features import IMPUTED_COLUMNS, approx_column_medians
    from staywise.plans.features import build_feature_rows

    rows = build_feature_rows(tables.profile_snapshots(), tables.institutions())
    approx = approx_column_medians(rows).first()
    pdf = rows.select(*IMPUTED_COLUMNS).toPandas()
    for c in IMPUTED_COLUMNS:
        values = pdf[c].dropna().astype(float)
        v = approx[f"median_{c}"]
        k = len(values)
        assert v in set(values)
        assert (values < v).sum() <= 0.501 * k
        assert (values <= v).sum() >= 0.499 * k
