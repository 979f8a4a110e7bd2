"""Document quality that learns from the site a document comes from.

A logistic model of simple text measures gives each document evidence of its own.
Hosts, and the paths below them, get posteriors from the evidence of all their
documents.  Each is shrunk towards the level above with a strength estimated from
how much the groups really differ (empirical Bayes): a site with few documents
counts almost as the average site, a large one as itself.  A document's score joins
its own evidence with that of its path's other documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staywise.workspace import materialize

#: Labelled documents that the text model is fitted on, about.
SAMPLE_DOCUMENTS = 20_000
MEASURES = 9

#: Columns that ``with_quality`` adds.
ADDED = ("host_quality", "path_quality", "quality_score")


def measures(text: str | None) -> list[float]:
    """Size, letters, case, digits, signs, word length, repeated words and lines."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if not len(data):
        return [1.0] + [0.0] * (MEASURES - 1)
    kinds = np.bincount(data, minlength=256) / len(data)
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    return [
        1.0, math.log1p(len(words)), float(kinds[65:91].sum()), float(kinds[48:58].sum()),
        float(kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()),
        min(40.0, len(text) / count) / 10, len(set(words)) / count, len(set(lines)) / len(lines), float(kinds[128:].sum()),
    ]


def fit(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the measures; ``labels`` holds ``doc_id, quality``, 1 for good.

    Without labels of both kinds the weights are zero but for the constant.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    below = int(min(1.0, SAMPLE_DOCUMENTS / max(1, labels.count())) * (1 << 30))
    sample = documents.select("doc_id", "text").join(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < below), "doc_id")

    def measure(batches):
        for batch in batches:
            rows = pa.array([measures(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.record_batch([rows, batch["quality"]], ["measures", "quality"])

    rows = sample.select("text", "quality").mapInArrow(measure, "measures array<double>, quality int").toPandas()
    weights = np.zeros(MEASURES)
    good = (rows["quality"] > 0).to_numpy(float)
    if not 0 < good.sum() < len(good):
        weights[0] = math.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
        return weights
    inputs = np.stack(rows["measures"])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (good - p) - 0.1 * weights
        weights += np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.1 * np.eye(MEASURES), slope)
    return weights


def with_quality(documents: DataFrame, weights: np.ndarray, host: str, path: str) -> DataFrame:
    """Add ``host_quality, path_quality`` and ``quality_score``, all from 0 to 1, and leave out the text.

    A null host or path is a group of its own; a null text counts as empty.  Columns
    of the added names are replaced; all others are kept, whatever they are called.
    """
    own = documents.drop(*ADDED)
    rows = own.select(F.col(host).alias("of_host"), F.col(path).alias("of_path"), F.struct(*[c for c in own.columns if c != "text"]).alias("row"), "text")

    def weigh(batches):
        for batch in batches:
            odds = np.array([measures(t.as_py()) for t in batch["text"]]).reshape(-1, MEASURES) @ weights
            yield pa.record_batch([*batch.columns[:3], pa.array(1 / (1 + np.exp(-np.clip(odds, -8, 8))))], ["of_host", "of_path", "row", "evidence"])

    scored = rows.mapInArrow(weigh, StructType([*rows.schema.fields[:3], StructField("evidence", DoubleType())]))
    scored = materialize(scored, "quality-evidence")
    paths = scored.groupBy("of_host", "of_path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares"))
    paths = materialize(paths, "path-evidence")
    hosts = paths.groupBy("of_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"), F.sum("squares").alias("host_squares"))
    overall, host_strength = prior(hosts, "host_n", "host_good", "host_squares")
    _, path_strength = prior(paths, "n", "good", "squares")
    hosts = hosts.withColumn("host_quality", (F.col("host_good") + host_strength * overall) / (F.col("host_n") + host_strength))
    groups = paths.join(hosts.select(F.col("of_host").alias("host_name"), "host_quality"), F.col("of_host").eqNullSafe(F.col("host_name")))
    groups = groups.select("host_name", F.col("of_path").alias("path_name"), "n", "good", "host_quality")
    joined = scored.join(groups, F.col("of_host").eqNullSafe(F.col("host_name")) & F.col("of_path").eqNullSafe(F.col("path_name")))
    others = (F.col("good") - F.col("evidence") + path_strength * F.col("host_quality")) / (F.col("n") - 1 + path_strength)
    logit = lambda p: F.log(p / (1 - p))
    odds = logit(F.col("evidence")) + logit(others) - logit(F.lit(overall))
    out = joined.withColumns({"path_quality": (F.col("good") + path_strength * F.col("host_quality")) / (F.col("n") + path_strength), "quality_score": 1 / (1 + F.exp(-odds))})
    return out.select("row.*", *ADDED)


def prior(groups: DataFrame, n: str, good: str, squares: str) -> tuple[float, float]:
    """Mean over all documents, and how many documents the prior counts for.

    That is the variance within groups over the variance between their true means.
    """
    mean = F.col(good) / F.col(n)
    row = groups.agg(
        F.count("*").alias("groups"), F.sum(n).alias("n"), F.sum(good).alias("good"),
        F.sum(F.col(squares) - mean * F.col(good)).alias("within"), F.sum(mean * F.col(good)).alias("between"), F.sum(F.col(n) * F.col(n)).alias("n2"),
    ).first()
    if not row["n"]:
        return 0.5, 1.0
    overall = min(max(row["good"] / row["n"], 1e-3), 1 - 1e-3)
    if row["groups"] < 2 or row["n"] <= row["groups"]:
        return overall, 1000.0
    within = row["within"] / (row["n"] - row["groups"])
    spread = row["between"] - row["n"] * (row["good"] / row["n"]) ** 2 - (row["groups"] - 1) * within
    between = max(spread / (row["n"] - row["n2"] / row["n"]), 1e-9)
    return overall, float(min(max(within / between, 1.0), 1e6))
