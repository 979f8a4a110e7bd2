"""Margins of error against plain NumPy computations, with people who have several rows."""

import numpy as np
import pytest

from staywise.operators.intervals import coefficient_intervals, metric_intervals
from staywise.operators.logistic import fit_weighted_logistic


@pytest.mark.parametrize("collinear", [False, True])
def test_errors_equal_the_sandwich_estimate(spark, collinear):
    draw = np.random.default_rng(4)
    n = 600
    x = np.column_stack([draw.normal(3, 1, n), draw.normal(20_000, 4000, n)])
    if collinear:
        x[:, 1] = 2 * x[:, 0]
    y = (draw.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 3)))).astype(int)
    w, person = draw.choice([0.7, 1.6], n), draw.integers(0, 150, n)
    rows = [(int(p), v.tolist(), int(label), float(weight)) for p, v, label, weight in zip(person, x, y, w)]
    df = spark.createDataFrame(rows, "id long, features array<double>, retained int, weight double").repartition(3)
    model = fit_weighted_logistic(df, "features", "retained", "weight", ["a", "b"])
    found = {r.feature: r for r in coefficient_intervals(model, df, "features", "retained", "weight").collect()}
    if collinear:
        assert all(r.standard_error is None and r.lower is None for r in found.values())
        return
    z = np.column_stack([x, np.ones(n)])
    p = 1 / (1 + np.exp(-(x @ model.coefficients + model.intercept)))
    inverse = np.linalg.inv((z * (w * p * (1 - p))[:, None]).T @ z)
    slopes = np.stack([(z * (w * (y - p))[:, None])[person == i].sum(axis=0) for i in range(150)])
    want = np.sqrt(np.diag(inverse @ slopes.T @ slopes @ inverse))
    assert [found[f].standard_error for f in ("a", "b", "intercept")] == pytest.approx(want.tolist(), rel=1e-6)
    assert found["b"].upper - found["b"].lower == pytest.approx(2 * 1.96 * want[1])


def plain_metrics(y, p):
    """AUC by comparing all pairs, and the metrics of ``p > 0.5``."""
    hit, yes, predicted = ((p > 0.5) & (y == 1)).sum(), (y == 1).sum(), (p > 0.5).sum()
    ranks = np.searchsorted(np.sort(p[y == 0]), p[y == 1]), np.searchsorted(np.sort(p[y == 0]), p[y == 1], side="right")
    auc = (ranks[0] + ranks[1]).mean() / 2 / (y == 0).sum()
    return {"auc": auc, "precision": hit / predicted, "recall": hit / yes, "f1": 2 * hit / (yes + predicted), "accuracy": ((p > 0.5) == y).mean()}


def test_metrics_vary_as_in_a_plain_bootstrap(spark):
    draw = np.random.default_rng(8)
    jobs = draw.integers(1, 9, 1200)
    person = np.repeat(np.arange(1200), jobs)
    p = np.clip(np.repeat(draw.normal(0.55, 0.2, 1200), jobs) + draw.normal(0, 0.1, len(person)), 0, 1)
    y = (draw.random(len(p)) < np.repeat(draw.random(1200), jobs) * 0.5 + p * 0.5).astype(int)
    scored = spark.createDataFrame([(f"p{i}", int(a), float(b)) for i, a, b in zip(person, y, p)], "id string, retained int, probability double")
    estimates = plain_metrics(y, p)
    found = {r.metric: r for r in metric_intervals(scored.repartition(5), estimates).collect()}
    rows = np.split(np.arange(len(p)), np.cumsum(jobs)[:-1])
    sets = [np.concatenate([rows[i] for i in draw.integers(0, 1200, 1200)]) for _ in range(3000)]
    plain = [plain_metrics(y[s], p[s]) for s in sets]
    for name, r in found.items():
        low, high = np.quantile([m[name] for m in plain], [0.025, 0.975])
        assert r.people == 1200 and r.estimate == estimates[name]
        assert max(abs(r.lower - low), abs(r.upper - high)) < 0.1 * (high - low), name
    again = {r.metric: r for r in metric_intervals(scored.coalesce(1), estimates).collect()}
    assert again == found


def test_metrics_without_rows_or_a_class(spark):
    scored = spark.createDataFrame([("a", 1, 0.7), ("b", 1, 0.2)], "id string, retained int, probability double")
    found = {r.metric: tuple(r)[1:] for r in metric_intervals(scored, {"auc": None, "precision": 1.0}).collect()}
    assert found["auc"] == (2, None, None, None) and found["precision"][:2] == (2, 1.0)
    assert [tuple(r) for r in metric_intervals(scored.limit(0), {"accuracy": None}).collect()] == [("accuracy", 0, None, None, None)]
