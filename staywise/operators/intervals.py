"""Margins of error of a fitted model's coefficients and of its held-out metrics."""

from __future__ import annotations

from collections.abc import Mapping
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.logistic import LogisticModel, score_logistic

#: Redrawn test sets, slices of the scores in which their rows are counted, and people drawn at a time.
REDRAWN_SETS, SCORE_SLICES, DRAWN_TOGETHER = 1000, 100, 256

#: Steps between the least and the greatest score at which a slice may end.
GRID = 10_000


def coefficient_intervals(model: LogisticModel, train: DataFrame, features: str, label: str, weight: str, person: str = "id") -> DataFrame:
    """``feature, coefficient, standard_error, lower, upper``, the last two for 95 %.

    The errors allow for people with several training rows, whose jobs are not
    independent evidence: each person's slopes are summed before they are squared (the
    sandwich estimate).  They are NULL if the rows don't determine the coefficients.
    Both sums are aggregates that combine before the shuffle; the driver gets one matrix of each.
    """
    names = [*model.names, "intercept"]
    scored = score_logistic(model, train, features)
    spread = scored.agg(*[F.sqrt(F.avg(F.col(features)[i] ** 2)) for i in range(len(names) - 1)]).first()
    scale = np.array([x if x else 1.0 for x in spread] + [1.0])
    x = [F.col(features)[i] / F.lit(float(s)) for i, s in enumerate(scale[:-1])] + [F.lit(1.0)]
    w, y, p = F.col(weight), F.col(label).cast("double"), F.col("probability")
    rows = scored.select(person, *[v.alias(f"x{i}") for i, v in enumerate(x)], (w * p * (1 - p)).alias("bend"), (w * (y - p)).alias("slope"))
    bend = summed_products(rows, [f"x{i}" for i in range(len(x))], F.col("bend"))
    slopes = rows.groupBy(person).agg(*[F.sum(F.col("slope") * F.col(f"x{i}")).alias(f"s{i}") for i in range(len(x))])
    spread_of_slopes = summed_products(slopes, [f"s{i}" for i in range(len(x))], F.lit(1.0))
    errors = [None] * len(x)
    size = np.sqrt(np.maximum(np.diag(bend), 0))
    if (size > 0).all() and np.linalg.matrix_rank(bend / np.outer(size, size), tol=1e-10, hermitian=True) == len(x):
        inverse = np.linalg.inv(bend / np.outer(size, size)) / np.outer(size, size)
        errors = (np.sqrt(np.diag(inverse @ spread_of_slopes @ inverse)) / scale).tolist()
    found = [(name, float(c), e, *((c - 1.96 * e, c + 1.96 * e) if e is not None else (None, None))) for name, c, e in zip(names, [*map(float, model.coefficients), float(model.intercept)], errors)]
    return train.sparkSession.createDataFrame(found, "feature string, coefficient double, standard_error double, lower double, upper double")


def summed_products(rows: DataFrame, columns: list[str], weight) -> np.ndarray:
    """Matrix of the weighted sums of all products of two columns."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.agg(*[F.sum(weight * F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).first()
    out = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        out[i, j] = out[j, i] = value or 0.0
    return out


def metric_intervals(scored: DataFrame, estimates: Mapping[str, float | None], label: str = "retained", person: str = "id", threshold: float = 0.5) -> DataFrame:
    """``metric, people, estimate, lower, upper``, the last two for 95 %, by redrawing the people.

    ``scored`` are the test rows with their ``probability``; ``estimates`` are their metrics
    ``auc``, ``precision``, ``recall``, ``f1`` and ``accuracy``.  How often each redrawn set takes
    a person follows from a hash of the id (Poisson draws with a mean of one).  So rows need no
    shuffle, a person's rows are always drawn together, and reruns agree.  All sets are
    counted in one pass, by slice of the score and class, and the driver gets those counts.
    """
    edges = np.unique([*slice_edges(scored, "probability"), threshold])
    width = 2 * (len(edges) + 1)

    def count(batches):
        total = np.zeros((REDRAWN_SETS + 1, width))
        for rows in batches:
            people, owner = np.unique(rows["person"].to_numpy(), return_inverse=True)
            held = np.zeros((len(people), width))
            np.add.at(held, (owner, 2 * np.searchsorted(edges, rows["probability"].to_numpy()) + rows["label"].to_numpy()), 1)
            for at in range(0, len(people), DRAWN_TOGETHER):
                part = slice(at, at + DRAWN_TOGETHER)
                total[1:] += times_drawn(people[part]).T @ held[part]
            total[0] += held.sum(axis=0)
        yield pd.DataFrame({"drawn": np.arange(len(total)), "counts": list(total)})

    rows = scored.select(F.xxhash64(person).alias("person"), F.col(label).cast("int").alias("label"), F.col("probability").cast("double").alias("probability"))
    sets = rows.mapInPandas(count, "drawn int, counts array<double>").groupBy("drawn").agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts"))
    counts = np.zeros((REDRAWN_SETS + 1, width))
    for r in sets.collect():  # a row for each redrawn set
        counts[r["drawn"]] = r["counts"]
    found = sliced_metrics(counts, int(np.searchsorted(edges, threshold)))
    people = scored.select(person).distinct().count()
    out = []
    for name, estimate in estimates.items():
        drawn = found[name][1:][~np.isnan(found[name][1:])]
        if estimate is None or not len(drawn):
            out.append((name, people, estimate, None, None))
            continue
        # Scores within a slice count as ties; the exact estimate tells what that leaves out.
        low, high = np.quantile(drawn, [0.025, 0.975]) + estimate - found[name][0]
        out.append((name, people, float(estimate), float(low), float(high)))
    return scored.sparkSession.createDataFrame(out, "metric string, people long, estimate double, lower double, upper double")


def slice_edges(rows: DataFrame, score: str) -> np.ndarray:
    """Edges between ``SCORE_SLICES`` parts of about equal size, whatever the partitioning.

    They lie on a grid of ``GRID`` steps, whose counts the driver gets.
    """
    low, high = rows.agg(F.min(score), F.max(score)).first()
    if low is None or low == high:
        return np.array([])
    step = (high - low) / GRID
    counts = rows.groupBy(F.floor((F.col(score) - low) / step).alias("slot")).count().collect()
    slots, sizes = np.array(sorted(tuple(r) for r in counts)).T
    part = np.cumsum(sizes) * SCORE_SLICES // sizes.sum()
    return low + step * (slots[:-1][part[1:] > part[:-1]] + 1)


def times_drawn(people: np.ndarray) -> np.ndarray:
    """How often each redrawn set takes each person, a row for each hashed person."""
    x = people.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, REDRAWN_SETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    return np.searchsorted(np.cumsum([np.exp(-1) / factorial(n) for n in range(16)]), chance).astype(float)


def sliced_metrics(counts: np.ndarray, last_negative: int) -> dict[str, np.ndarray]:
    """Metrics of each row of ``counts``, which hold classes 0 and 1 by rising slice of the score.

    Slices after ``last_negative`` are predicted as 1.  A metric without a value is NaN.
    """
    no, yes = counts[:, 0::2], counts[:, 1::2]
    tp, fp = yes[:, last_negative + 1 :].sum(axis=1), no[:, last_negative + 1 :].sum(axis=1)
    positives, negatives = yes.sum(axis=1), no.sum(axis=1)
    ordered = (yes * (np.cumsum(no, axis=1) - no / 2)).sum(axis=1)
    drawn = positives + negatives > 0

    def share(part, whole, empty):
        return np.where(whole > 0, part / np.where(whole > 0, whole, 1), np.where(drawn, empty, np.nan))

    return {
        "auc": share(ordered, positives * negatives, np.nan),
        "precision": share(tp, tp + fp, 0.0),
        "recall": share(tp, positives, 0.0),
        "f1": share(2 * tp, positives + tp + fp, 0.0),
        "accuracy": share(tp + negatives - fp, positives + negatives, np.nan),
    }
