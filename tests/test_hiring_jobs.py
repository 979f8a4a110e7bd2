"""Models used on hires: nothing from the test period is learned, and ranks and scores match plain ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.operators import hiring as hir
from staywise.operators import text as txt
from staywise.operators.features import NUMERIC_FEATURES, drop_blank_text
from staywise.operators.logistic import LogisticModel, score_logistic
from staywise.plans import hiring as jobs
from staywise.plans.features import job_features_from_folder
from staywise.plans.modeling import TEXT_COLUMNS, build_embedded_features, feature_names
from staywise.sources.tables import TableFolder
from staywise.workspace import materialize


@pytest.fixture(scope="module")
def dated(spark, sf001):
    t = TableFolder(spark, sf001)
    return t, jobs.dated_job_features(t.profile_snapshots(), t.institutions())


def test_history_and_ages_follow_start_dates(spark, dated, sf001):
    from staywise.plans.insights import run_chronological_prior_tenure

    rows = dated[1].join(run_chronological_prior_tenure(spark, sf001).withColumnsRenamed({"num_past_experience": "n", "avg_past_months": "months"}), ["id", "pos"])
    assert rows.count() == dated[1].count() > 0
    assert rows.where("not (n <=> num_past_experience) or abs(coalesce(months, -1) - coalesce(avg_past_months, -1)) > 1e-9").count() == 0


def test_the_test_period_does_not_change_the_fit(dated):
    t, rows = dated
    model, metrics = jobs.retention_backtest(rows, t.word_vectors(), t.lemmas())
    later = F.col("start") >= 2023 * 12
    changed = rows.withColumns({"retained": F.when(later, 1 - F.col("retained")).otherwise(F.col("retained")), "avg_past_months": F.when(later, 999.0).otherwise(F.col("avg_past_months"))})
    again, other = jobs.retention_backtest(changed, t.word_vectors(), t.lemmas())
    assert np.allclose(model.coefficients, again.coefficients, atol=1e-9) and model.loss == pytest.approx(again.loss)
    found, other = metrics.first(), other.first()
    assert (found.n_train, found.n_test) == (other.n_train, other.n_test) == (rows.where("age >= 12 and start < 24264").count(), rows.where("age >= 12 and start >= 24276").count())
    assert found.auc != other.auc


def test_no_model_without_both_classes(dated):
    t, rows = dated
    model, metrics = jobs.retention_backtest(rows.where("retained = 1"), t.word_vectors(), t.lemmas())
    assert model is None and metrics.first().n_train > 0 and metrics.first().auc is None


def test_scores_by_terms_equal_scores_of_vectors(spark, dated, sf001):
    t = dated[0]
    rows = materialize(drop_blank_text(job_features_from_folder(spark, sf001)), "rows")
    names = feature_names()
    model = LogisticModel(np.random.default_rng(3).normal(size=len(names)) / 50, 0.3, names=names)
    want = score_logistic(model, build_embedded_features(rows, t.word_vectors(), t.lemmas()), "features").select("id", "pos", F.col("probability").alias("p"))
    found = hir.score_by_terms(model, rows, txt.text_vectors(rows, t.word_vectors(), t.lemmas()), TEXT_COLUMNS, NUMERIC_FEATURES)
    joined = found.join(want, ["id", "pos"])
    assert joined.count() == rows.count() and joined.where("abs(p - probability) > 1e-9").count() == 0


def test_candidates_and_recent_hires_are_ranked(spark, sf001):
    people = jobs.run_rank_candidates(spark, sf001).toPandas()
    assert people["rank"].sort_values().tolist() == list(range(1, len(people) + 1))
    assert people.sort_values("rank")["id"].tolist() == people.sort_values(["probability", "id"], ascending=[False, True])["id"].tolist()
    hires = jobs.run_early_leaver_risk(spark, sf001).toPandas()
    for _, group in hires.groupby("company_id", dropna=False):
        order = group.sort_values(["leave_probability", "id", "pos"], ascending=[False, True, True])
        assert order["rank"].tolist() == list(range(1, len(group) + 1))
    assert hires["months"].between(0, 11).all()
