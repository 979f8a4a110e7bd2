"""Approximate nearest neighbours through learned partitions.

A bounded sample is joined into a neighbour graph, and the graph is cut into
parts of equal size with few edges between them.  A softmax classifier learns in
which parts a vector's neighbours lie.  It places every vector of the table in
its most probable part, and sends a query to the several most probable ones,
where all candidates are ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.vector_blocks import best_in_blocks, block_of, blocks_in, bounded_sample, list_column, matrix, ranked
from staywise.workspace import materialize

#: Rows of the fitted sample, parts, and neighbours of a sample row in the graph.
SAMPLE_ROWS, PARTS, NEIGHBOURS = 4000, 32, 20


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.97) -> DataFrame:
    """About the ``k`` nearest rows of every query by inner product.

    Both inputs hold ``vec_id long, vector array<double>`` of one length (see
    ``valid_vectors``); zero vectors have no direction and take no part.  A
    query visits as many parts as reach ``target_recall`` on the sample.  Its
    own id is no candidate.  Returns ``query_id, rank, vec_id, score`` with the
    exact products, ties to the smaller id; no vectors give no rows.
    """
    nonzero = "exists(vector, x -> x != 0)"
    vectors, queries = vectors.where(nonzero), queries.where(nonzero)
    sample = bounded_sample(vectors, SAMPLE_ROWS)[1]
    if not len(sample):
        return ranked(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    weights, probes = fit_router(sample, k, target_recall)

    def placed(batches):
        for batch in batches:
            part = probabilities(matrix(batch["vector"]), weights).argmax(axis=1) if batch.num_rows else np.zeros(0)
            yield pa.record_batch([pa.array(part.astype(np.int32)), batch["vec_id"], batch["vector"]], ["cell", "vec_id", "vector"])

    index = materialize(vectors.mapInArrow(placed, "cell int, vec_id long, vector array<double>"), "partition-index")
    sizes = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}
    index = index.withColumn("block", block_of(F.col("cell"), sizes))

    def routed(batches):
        for batch in batches:
            rows = matrix(batch["vector"])
            if not len(rows):
                continue
            cells = np.argsort(-probabilities(rows, weights), axis=1, kind="stable")[:, :probes]
            row, cell = np.repeat(np.arange(len(rows)), cells.shape[1]), cells.ravel()
            times = np.array([blocks_in(sizes[c]) if c in sizes else 0 for c in cell], dtype=int)
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            for i in range(0, len(row), 10_000):
                part = slice(i, i + 10_000)
                yield pa.record_batch(
                    [pa.array(batch["vec_id"].to_numpy()[row[part]]), pa.array(cell[part].astype(np.int32)), pa.array(block[part].astype(np.int32)), list_column(rows[row[part]], pa.float64())],
                    ["query_id", "cell", "block", "vector"],
                )

    routes = queries.mapInArrow(routed, "query_id long, cell int, block int, vector array<double>")
    return ranked(best_in_blocks(index, routes, queries.count(), k, False), k)


def fit_router(sample: np.ndarray, k: int, target_recall: float) -> tuple[np.ndarray, int]:
    """Classifier weights, and how many parts a query has to visit."""
    near = neighbours(sample, NEIGHBOURS)
    parts = balanced_parts(sample, near, min(PARTS, len(sample)))
    count = parts.max() + 1
    wanted = np.zeros((len(sample), count))
    np.add.at(wanted, (np.arange(len(sample)), parts), 1.0)
    for column in near.T:
        np.add.at(wanted, (np.arange(len(sample)), parts[column]), 1.0)
    wanted /= wanted.sum(axis=1, keepdims=True)
    weights = fit_softmax(sample, wanted)
    guessed = probabilities(sample, weights)
    home = guessed.argmax(axis=1)
    if near.shape[1] == 0:
        return weights, count
    place = np.argsort(np.argsort(-guessed, axis=1, kind="stable"), axis=1)
    visited = place[np.arange(len(sample))[:, None], home[near]]
    recall = np.array([(visited < probes).mean() for probes in range(1, count + 1)])
    return weights, int(np.argmax(recall >= min(target_recall, recall[-1]))) + 1


def neighbours(sample: np.ndarray, count: int) -> np.ndarray:
    """The rows with the largest inner products with each row, itself left out."""
    count = min(count, len(sample) - 1)
    out = np.zeros((len(sample), count), dtype=int)
    for start in range(0, len(sample), 500):
        scores = sample[start : start + 500] @ sample.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        if count:
            out[start : start + 500] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(sample: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Cut the neighbour graph into parts of about equal size.

    Starts from the nearest of ``count`` sample rows.  Then rows move to the
    part of most of their neighbours, those with the clearest preference first,
    as long as that part has room.
    """
    rows, room = len(sample), int(np.ceil(1.05 * len(sample) / count))
    centres = sample[np.linspace(0, rows - 1, count).astype(int)]
    wish = sample @ centres.T
    parts = np.zeros(rows, dtype=int)
    for _ in range(12):
        order = np.argsort(-(wish.max(axis=1) - wish.mean(axis=1)), kind="stable")
        left, ranks = np.full(count, room), np.argsort(-wish, axis=1, kind="stable")
        for row in order:
            choice = ranks[row][left[ranks[row]] > 0][0]
            parts[row] = choice
            left[choice] -= 1
        wish = np.zeros((rows, count))
        np.add.at(wish, (np.arange(rows), parts), 0.5)
        for column in near.T:
            np.add.at(wish, (np.arange(rows), parts[column]), 1.0)  # edges out
            np.add.at(wish, (column, parts), 1.0)  # and in
    return parts


def fit_softmax(sample: np.ndarray, wanted: np.ndarray, steps: int = 300) -> np.ndarray:
    """Softmax regression by Adam on all sample rows."""
    inputs = _inputs(sample)
    weights = np.zeros((inputs.shape[1], wanted.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = inputs.T @ (_softmax(inputs @ weights) - wanted) / len(sample) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def probabilities(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _softmax(_inputs(rows) @ weights)


def _inputs(rows: np.ndarray) -> np.ndarray:
    """Directions and a constant; lengths don't change which rows are nearest."""
    length = np.sqrt((rows**2).sum(axis=1, keepdims=True))
    return np.column_stack([rows / np.where(length > 0, length, 1), np.ones(len(rows))])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)
