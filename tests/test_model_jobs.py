"""Model jobs against brute-force NumPy computations on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.operators import logistic
from staywise.operators import model as mdl
from staywise.operators.features import NUMERIC_FEATURES
from staywise.plans import modeling as jobs
from staywise.plans.features import job_features_from_folder, model_rows


def _newton(X, y, w, iters=50, ridge=0.0):
    """Weighted logistic regression by Newton's method (intercept last)."""
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(Xb @ beta)))
        g = Xb.T @ (w * (p - y))
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + ridge * np.eye(Xb.shape[1])
        step = np.linalg.lstsq(H, g, rcond=None)[0]
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _newton_standardized(X, y, w, iters=60):
    """Newton with a pseudo-inverse and step halving in standardised coordinates."""
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1
    Z = np.hstack([(X - mu) / sd, np.ones((len(y), 1))])

    def loss(b):
        m = Z @ b
        return np.sum(w * (y * np.logaddexp(0, -m) + (1 - y) * np.logaddexp(0, m))) / w.sum()

    b = np.zeros(Z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(Z @ b)))
        g = Z.T @ (w * (p - y)) / w.sum()
        H = (Z * (w * p * (1 - p))[:, None]).T @ Z / w.sum()
        step = np.linalg.pinv(H, rcond=1e-12) @ g
        t = 1.0
        while loss(b - t * step) > loss(b) and t > 1e-8:
            t /= 2
        b = b - t * step
    coefs = b[:-1] / sd
    return np.append(coefs, b[-1] - np.sum(b[:-1] * mu / sd))


def _loss(X, y, w, beta):
    m = np.hstack([X, np.ones((X.shape[0], 1))]) @ beta
    nll = y * np.logaddexp(0, -m) + (1 - y) * np.logaddexp(0, m)
    return float(np.sum(w * nll) / np.sum(w))


@pytest.fixture(scope="module")
def numeric_input(spark, sf001):
    rows = jobs.numeric_features(model_rows(job_features_from_folder(spark, sf001)))
    prepared = jobs.prepare_model_input(rows)
    return prepared


def _arrays(df):
    pdf = df.select(F.col("features").alias("x"), "retained", "class_weight", "id", "pos").toPandas()
    X = np.vstack(pdf["x"].to_numpy())
    return X, pdf["retained"].to_numpy(float), pdf["class_weight"].to_numpy(float), pdf


def test_numeric_coefficients_match_newton(spark, numeric_input):
    model = jobs.fit_on_train(numeric_input)
    X, y, w, _ = _arrays(numeric_input.where("split = 'train'"))
    beta = _newton(X, y, w)
    got = np.append(model.coefficients, model.intercept)
    assert _loss(X, y, w, got) == pytest.approx(_loss(X, y, w, beta), abs=1e-9)
    assert np.allclose(got, beta, rtol=2e-3, atol=1e-6)
    coefs = {r.feature: r.coefficient for r in mdl.coefficients(spark, model, list(NUMERIC_FEATURES)).collect()}
    assert list(coefs) == list(NUMERIC_FEATURES) + ["intercept"]


def test_score_matches_formula(spark, numeric_input):
    model = jobs.fit_on_train(numeric_input)
    test = numeric_input.where("split = 'test'")
    scored = jobs.score_rows(model, test).select(F.col("features").alias("x"), "margin", "probability", "prediction").toPandas()
    X = np.vstack(scored["x"].to_numpy())
    margin = X @ model.coefficients + model.intercept
    assert np.allclose(scored["margin"], margin)
    assert np.allclose(scored["probability"], 1 / (1 + np.exp(-margin)))
    assert np.array_equal(scored["prediction"].to_numpy(), (1 / (1 + np.exp(-margin)) > 0.5).astype(float))


def test_numeric_evaluation_matches_brute_force(spark, numeric_input):
    model = jobs.fit_on_train(numeric_input)
    got = jobs.evaluate(spark, model, numeric_input).first()
    X, y, _, _ = _arrays(numeric_input.where("split = 'test'"))
    p = 1 / (1 + np.exp(-(X @ model.coefficients + model.intercept)))
    pos, neg = p[y == 1], p[y == 0]
    auc = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    pred = p > 0.5
    tp, fn = int(np.sum(pred & (y == 1))), int(np.sum(~pred & (y == 1)))
    fp, tn = int(np.sum(pred & (y == 0))), int(np.sum(~pred & (y == 0)))
    assert (got.tp, got.fn, got.fp, got.tn) == (tp, fn, fp, tn)
    assert got.auc == pytest.approx(auc, abs=1e-9)
    assert got.accuracy == pytest.approx((tp + tn) / len(y))
    assert got.n_train == numeric_input.where("split = 'train'").count()


def test_full_width_fit_reaches_the_minimum(spark, sf001):
    result = jobs.run_fit_classifier(spark, sf001).first()
    rows = jobs._embedded(spark, sf001)
    prepared = jobs.prepare_model_input(rows)
    X, y, w, _ = _arrays(prepared.where("split = 'train'"))
    assert result.n_train == len(y)
    beta = _newton_standardized(X, y, w)
    assert result.weighted_log_loss == pytest.approx(_loss(X, y, w, beta), abs=1e-7)
    assert result.weighted_log_loss >= _loss(X, y, w, beta) - 1e-9


def test_splits_are_disjoint_complete_and_partition_free(spark, sf001):
    rows = model_rows(job_features_from_folder(spark, sf001))
    a = {(r.id, r.pos): r.split for r in mdl.with_split(rows).collect()}
    b = {(r.id, r.pos): r.split for r in mdl.with_split(rows.repartition(3)).collect()}
    assert a == b and len(a) == rows.count()
    train_share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < train_share < 0.85
    people = {}
    for r in mdl.with_split(rows, keys=("id",)).collect():
        people.setdefault(r.id, set()).add(r.split)
    assert all(len(s) == 1 for s in people.values())


def test_rank_coefficients_orders_by_magnitude(spark):
    coefs = spark.createDataFrame([("a", 0.5), ("b", -2.0), ("c", 0.0), ("d", 2.0), ("intercept", 9.0)], "feature string, coefficient double")
    got = [tuple(r) for r in mdl.rank_coefficients(coefs).collect()]
    assert got == [(1, "b", -2.0, 2.0, -1), (2, "d", 2.0, 2.0, 1), (3, "a", 0.5, 0.5, 1), (4, "c", 0.0, 0.0, 0)]


def test_end_to_end_writes_metrics(spark, sf001):
    metrics = jobs.run_retention_end_to_end(spark, sf001).first()
    assert metrics.n_train + metrics.n_test == model_rows(job_features_from_folder(spark, sf001)).count()
    assert metrics.tp + metrics.fn + metrics.fp + metrics.tn == metrics.n_test
    assert 0.5 < metrics.auc < 1.0


def test_calibration_matches_pandas(spark, sf001):
    got = {r.bin: r for r in jobs.run_score_calibration(spark, sf001).collect()}
    prepared = jobs.prepare_model_input(jobs._embedded(spark, sf001))
    model = jobs.fit_on_train(prepared)
    test = jobs.score_rows(model, prepared.where("split = 'test'")).select("probability", "retained").toPandas()
    test["bin"] = np.minimum(10, np.floor(test["probability"] * 10) + 1).astype(int)
    assert sorted(got) == list(range(1, 11))
    for b in range(1, 11):
        part = test[test["bin"] == b]
        assert got[b].rows == len(part)
        if len(part):
            assert got[b].mean_probability == pytest.approx(part["probability"].mean(), abs=1e-9)
            assert got[b].observed_share == pytest.approx(part["retained"].mean())


def test_mllib_alternative_lands_near_the_newton_optimum(spark, numeric_input):
    from pyspark.ml.functions import array_to_vector

    newton = jobs.fit_on_train(numeric_input)
    train = numeric_input.where("split = 'train'").withColumn("vec", array_to_vector("features"))
    lbfgs = mdl.fit_classifier(train, "vec", "retained", mdl.WEIGHT)
    scored = mdl.score(lbfgs, train)
    loss = mdl.weighted_log_loss(scored).first()["weighted_log_loss"]
    assert loss >= newton.loss - 1e-9
    assert loss == pytest.approx(newton.loss, abs=1e-4)


def test_empty_training_set_fails_clearly(spark):
    from staywise.operators.logistic import fit_weighted_logistic

    empty = spark.createDataFrame([], "features array<double>, retained int, class_weight double")
    with pytest.raises(ValueError, match="no training rows"):
        fit_weighted_logistic(empty, "features", "retained", "class_weight")


def test_text_model_coefficients_are_named_in_vector_order(spark, sf0001):
    rows = jobs.run_text_model_coefficients(spark, sf0001).orderBy("position").collect()
    names = [r["feature"] for r in rows]
    assert len(rows) == 208 and [r["position"] for r in rows] == list(range(208))
    assert names[:2] == ["intercept", "title_1"] and names[101] == "subtitle_1" and names[201] == "mean_acceptance_rate" and names[207] == "avg_past_months"


def test_more_features_never_raise_the_training_loss(spark, sf001):
    rows = {r["feature_set"]: r for r in jobs.run_compare_feature_sets(spark, sf001).collect()}
    assert {k: r["width"] for k, r in rows.items()} == {"numeric": 7, "title": 100, "subtitle": 100, "text": 200, "all": 207}
    loss = {k: r["weighted_log_loss"] for k, r in rows.items()}
    assert loss["all"] <= min(loss["text"], loss["numeric"]) + 1e-6 and loss["text"] <= min(loss["title"], loss["subtitle"]) + 1e-6


def test_unfinished_fit_is_an_error(spark):
    from staywise.operators.logistic import fit_weighted_logistic

    rows = spark.createDataFrame([([float(i)], i % 3 % 2, 1.0) for i in range(20)], "x array<double>, y int, w double")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_weighted_logistic(rows.withColumn("y", (F.col("x")[0] > 8).cast("int")), "x", "y", "w", max_iter=1)


def test_fit_streams_the_training_rows_instead_of_caching_them(spark, monkeypatch):
    """A cached block would hold a whole file split unpacked."""
    rows = spark.range(200).selectExpr("array(cast(id % 7 as double), cast(id % 5 as double)) as x", "cast(id % 3 = 0 as int) as y", "1.0 as w")
    levels, partials = [], logistic._partials

    def watched(df, *rest):
        levels.append(df.storageLevel)
        return partials(df, *rest)

    monkeypatch.setattr(logistic, "_partials", watched)
    logistic.fit_weighted_logistic(rows, "x", "y", "w")
    assert levels and not any(level.useMemory or level.useDisk for level in levels)
