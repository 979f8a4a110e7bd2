"""Weighted, unregularised logistic regression fitted by distributed Newton steps.

The feature vectors here are dense and moderately wide (a few hundred
columns), and word vectors make them nearly collinear.  First-order
optimisers crawl along such valleys and stop visibly above the minimum of
the weighted log-loss, so the fit uses Newton's method instead:

* each pass over the training rows computes, per partition with NumPy on
  Arrow batches, the weighted log-loss, gradient and Hessian at the
  current coefficients (in standardised coordinates);
* the per-partition partials (one vector of about d^2 numbers each) are
  summed in two levels, so no task receives a vector from every partition;
  the driver gets one small vector per pass and solves a d x d system
  (pseudo-inverse, so collinear directions are left at zero);
* a step that does not lower the loss is halved, and dropped if that does
  not help;
* the fit stops when half the Newton decrement (the predicted remaining
  loss reduction) falls below ``tol``, and fails if ``max_iter`` steps
  don't get there.

The loss is convex, so this reaches the minimum in a few tens of passes.
Where a few rows are almost separable the infimum is approached only
linearly; the default ``tol`` stops within about 1e-9 of it.
For very wide inputs (thousands of columns) the d^2 partials grow large;
``model.fit_classifier`` (MLlib L-BFGS) is the alternative there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LogisticModel:
    """Coefficients on the raw feature scale, intercept and fit diagnostics."""

    coefficients: np.ndarray
    intercept: float
    loss: float = float("nan")
    iterations: int = 0
    names: list = field(default_factory=list)

    def margin(self, features: Column) -> Column:
        """``intercept + coefficients . features`` for a double-array column."""
        coefs = F.array(*[F.lit(float(c)) for c in self.coefficients])
        dot = F.aggregate(F.zip_with(features, coefs, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        return dot + F.lit(float(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        doc = {
            "coefficients": [float(c) for c in self.coefficients],
            "intercept": float(self.intercept),
            "loss": float(self.loss),
            "iterations": int(self.iterations),
            "names": list(self.names),
        }
        spark.createDataFrame([(json.dumps(doc),)], "model string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LogisticModel:
        doc = json.loads(spark.read.text(path).first()[0])
        return LogisticModel(np.array(doc["coefficients"]), doc["intercept"], doc["loss"], doc["iterations"], doc["names"])


def _column_moments(df: DataFrame, features: str, weight: str):
    row = df.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector(F.col(features)), F.col(weight).cast("double")).alias("s")
    ).first()
    mean = row["s"]["mean"].toArray()
    std = row["s"]["std"].toArray()
    std = np.where(std > 0, std, 1.0)
    return mean, std


# Up to this many coefficients the sums are plain SQL aggregates on the JVM;
# wider models use per-partition NumPy (the number of sums grows as k^2).
MAX_SQL_COEFFICIENTS = 24

# Groups in which the partitions' sums are added up before they meet.
SUM_GROUPS = 200


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _partials_sql(df: DataFrame, beta: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    k = beta.size
    z = [(F.col("x")[j] - F.lit(float(mean[j]))) / F.lit(float(std[j])) for j in range(k - 1)] + [F.lit(1.0)]
    margin = F.lit(0.0)
    for j in range(k):
        margin = margin + F.lit(float(beta[j])) * z[j]
    rows = df.select("y", "w", *[zj.alias(f"z{j}") for j, zj in enumerate(z)], margin.alias("m"))
    rows = rows.withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m"))))
    w, y, p, m = F.col("w"), F.col("y"), F.col("p"), F.col("m")
    aggs = [F.sum(w).alias("ws"), F.sum(w * (y * _softplus(-m) + (F.lit(1.0) - y) * _softplus(m))).alias("ls")]
    aggs += [F.sum(w * (p - y) * F.col(f"z{j}")).alias(f"g{j}") for j in range(k)]
    curv = w * p * (F.lit(1.0) - p)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    aggs += [F.sum(curv * F.col(f"z{i}") * F.col(f"z{j}")).alias(f"h{i}_{j}") for i, j in pairs]
    row = rows.agg(*aggs).first()
    hess = np.zeros((k, k))
    for i, j in pairs:
        hess[i, j] = hess[j, i] = row[f"h{i}_{j}"] or 0.0
    grad = np.array([row[f"g{j}"] or 0.0 for j in range(k)])
    return np.concatenate([[row["ws"] or 0.0, row["ls"] or 0.0], grad, hess.ravel()])


def _partials(df: DataFrame, beta: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Summed ``[w_sum, loss_sum, gradient (d+1), Hessian ((d+1)^2)]`` at ``beta``."""
    k = beta.size
    if k <= MAX_SQL_COEFFICIENTS:
        return _partials_sql(df, beta, mean, std)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(2 + k + k * k)
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf["x"].to_numpy())
            Z = np.hstack([(X - mean) / std, np.ones((X.shape[0], 1))])
            y = pdf["y"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            m = Z @ beta
            p = 1.0 / (1.0 + np.exp(-m))
            acc[0] += w.sum()
            acc[1] += np.sum(w * (y * np.logaddexp(0.0, -m) + (1.0 - y) * np.logaddexp(0.0, m)))
            acc[2 : 2 + k] += Z.T @ (w * (p - y))
            acc[2 + k :] += ((Z * (w * p * (1.0 - p))[:, None]).T @ Z).ravel()
        yield pd.DataFrame({"part": [acc.tolist()]})

    parts = df.mapInPandas(per_partition, "part array<double>").groupBy((F.spark_partition_id() % SUM_GROUPS).alias("group"))
    parts = parts.agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("part"))
    total = parts.agg(Summarizer.sum(array_to_vector("part")).alias("t")).select(vector_to_array("t").alias("t")).first()
    return np.array(total["t"]) if total["t"] is not None else np.zeros(2 + k + k * k)


def fit_weighted_logistic(
    train: DataFrame,
    features: str,
    label: str,
    weight: str,
    names: Sequence[str] | None = None,
    max_iter: int = 50,
    tol: float = 1e-9,
) -> LogisticModel:
    """Minimise ``-sum w (y log p + (1-y) log(1-p)) / sum w`` with an intercept.

    ``features`` is a double-array column of fixed width.  Every pass reads ``train``
    again, so an expensive table should be written out first (``workspace.materialize``).
    """
    # Not persisted: the copy on disk is compressed and streams through a task, while a
    # cached block holds a whole split of it unpacked, which is many times larger.
    rows = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), F.col(weight).cast("double").alias("w"))
    return _fit(rows, max_iter, tol, names)


def _fit(rows: DataFrame, max_iter: int, tol: float, names) -> LogisticModel:
    features, label, weight = "x", "y", "w"
    sample = rows.select(features).first()
    if sample is None:
        raise ValueError("no training rows to fit")
    width = len(sample[0])
    mean, std = _column_moments(rows, features, weight)
    k = width + 1
    beta = np.zeros(k)
    parts = _partials(rows, beta, mean, std)
    w_sum = parts[0]
    if w_sum <= 0:
        raise ValueError("no training rows with positive weight")
    loss = parts[1] / w_sum
    iterations = 0
    for iterations in range(1, max_iter + 1):
        grad = parts[2 : 2 + k] / w_sum
        hess = parts[2 + k :].reshape(k, k) / w_sum
        step = np.linalg.pinv(hess, rcond=1e-12, hermitian=True) @ grad
        # Half the Newton decrement estimates the remaining gap to the minimum;
        # unlike the step length it ignores flat (collinear) directions.
        if not np.all(np.isfinite(step)) or float(grad @ step) / 2.0 < tol:
            break
        t = 1.0
        while True:
            candidate = beta - t * step
            cand_parts = _partials(rows, candidate, mean, std)
            cand_loss = cand_parts[1] / w_sum
            if cand_loss <= loss + 1e-15 or t < 1e-6:
                break
            t /= 2.0
        if cand_loss > loss + 1e-15:  # rounding leaves nothing to gain
            break
        beta, parts, loss = candidate, cand_parts, cand_loss
    else:
        raise RuntimeError(f"the fit has not converged after {max_iter} steps; raise max_iter or tol")
    coefs = beta[:width] / std
    intercept = beta[width] - float(np.sum(beta[:width] * mean / std))
    return LogisticModel(coefs, intercept, float(loss), iterations, list(names or []))


def score_logistic(model: LogisticModel, df: DataFrame, features: str, threshold: float = 0.5) -> DataFrame:
    """Add ``margin``, ``probability`` (of label 1) and ``prediction``."""
    margin = model.margin(F.col(features))
    out = df.withColumn("margin", margin)
    out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    return out.withColumn("prediction", F.when(F.col("probability") > threshold, 1.0).otherwise(0.0))
