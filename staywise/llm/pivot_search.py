"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it; the
distances of a pivot are cut into rings.  A query first scores the rings that
look closest.  Its k-th best score then bounds, by the triangle inequality, how
far from each pivot a better vector can lie, and only the rings inside that
bound are scored as well.

Inner products become distances by one more coordinate: with M the largest norm,
``v' = (v, sqrt(M^2 - |v|^2))`` and ``q' = (q, 0)`` give
``|q' - v'|^2 = |q|^2 + M^2 - 2 q.v``, so the nearest vector has the largest
product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.vector_blocks import (
    best_in_blocks,
    block_of,
    blocks_in,
    bounded_sample,
    list_column,
    matrix,
    ranked,
    valid_vectors,
)
from staywise.workspace import materialize

#: Pivots, rings of each, and the rows that both are fitted on.
PIVOTS, RINGS, SAMPLE_ROWS = 16, 8, 2000


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Components as the integers ``floor(scale * x)``."""
    return vectors.withColumn("vector", F.expr(f"transform(vector, x -> cast(floor({scale}D * x) as bigint))"))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest integer inner products of every query.

    Both inputs hold ``vec_id long, vector array<bigint>`` of one length (see
    ``valid_vectors`` and ``quantized``).  A query's own id is no candidate.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, a
    query with fewer than ``k`` candidates gets all of them, and no vectors give
    no rows.
    """
    norm = float(vectors.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)"))).first()[0] or 0)
    pivots, edges = fit_pivots(bounded_sample(vectors, SAMPLE_ROWS)[1], norm)

    def keyed(batches):
        for batch in batches:
            rows = matrix(batch["vector"])
            distance = distances(rows, norm, pivots)
            nearest = distance.argmin(axis=1) if len(rows) else np.zeros(0, int)
            distance = distance[np.arange(len(rows)), nearest]
            ring = (edges[nearest] < distance[:, None]).sum(axis=1)
            yield pa.record_batch(
                [pa.array((nearest * RINGS + ring).astype(np.int32)), pa.array(distance), batch["vec_id"], batch["vector"]],
                ["cell", "distance", "vec_id", "vector"],
            )

    index = materialize(vectors.mapInArrow(keyed, "cell int, distance double, vec_id long, vector array<bigint>"), "pivot-index")
    rings = sorted(map(tuple, index.groupBy("cell").agg(F.count("*"), F.min("distance"), F.max("distance")).collect()))
    if not rings:
        return ranked(index.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")), k)
    index = index.withColumn("block", block_of(F.col("cell"), {c: n for c, n, *_ in rings}))
    query_rows = queries.count()
    first = materialize(ranked(best_in_blocks(index, routed(queries, rings, pivots, norm, k, first=True), query_rows, k, True), k), "pivot-first")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = routed(queries.join(floors, "vec_id", "left"), rings, pivots, norm, k, first=False)
    return ranked(first.select("query_id", "vec_id", "score").unionByName(best_in_blocks(index, rest, query_rows, k, True)), k)


def routed(queries: DataFrame, rings: list[tuple], pivots: np.ndarray, norm: float, k: int, first: bool) -> DataFrame:
    """The blocks that each query has to visit.

    First the rings with the best bounds that together hold over ``k`` vectors,
    then those of the rest whose bound reaches the query's k-th best score.
    """
    cells = np.array([r[0] for r in rings])
    sizes = np.array([r[1] for r in rings])
    low, high = np.array([r[2] for r in rings]), np.array([r[3] for r in rings])
    blocks = np.array([blocks_in(n) for n in sizes])

    def route(batches):
        for batch in batches:
            rows = matrix(batch["vector"])
            if not len(rows):
                continue
            own = (rows.astype(float) ** 2).sum(axis=1)
            apart = distances(rows, norm, pivots, query=True)[:, cells // RINGS]
            gap = np.maximum(0, np.maximum(low - apart, apart - high))
            bound = (own[:, None] + norm - gap**2) / 2
            bound += 1e-6 * (own[:, None] + norm) + 1e-6  # rounding of the distances
            order = np.argsort(-bound, axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            seen = np.zeros(bound.shape, bool)
            np.put_along_axis(seen, order, before <= k, axis=1)
            if not first:
                floor = batch["floor"].cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                seen = ~seen & (bound >= floor[:, None])
            row, cell = np.nonzero(seen)
            times = blocks[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            for i in range(0, len(row), 10_000):
                part = slice(i, i + 10_000)
                yield pa.record_batch(
                    [pa.array(batch["vec_id"].to_numpy()[row[part]]), pa.array(cells[cell[part]].astype(np.int32)), pa.array(block[part].astype(np.int32)), list_column(rows[row[part]], pa.int64())],
                    ["query_id", "cell", "block", "vector"],
                )

    return queries.mapInArrow(route, "query_id long, cell int, block int, vector array<bigint>")


def fit_pivots(sample: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Pivots by a few k-means steps, and the ring edges of each by quantiles."""
    if not len(sample):
        return np.zeros((1, 1)), np.zeros((1, RINGS - 1))
    points = lifted(sample, norm)
    pivots = points[np.linspace(0, len(points) - 1, min(PIVOTS, len(points))).astype(int)]
    for _ in range(8):
        nearest = _apart(points, pivots).argmin(axis=1)
        pivots = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    apart = _apart(points, pivots)
    nearest = apart.argmin(axis=1)
    shares = np.linspace(0, 1, RINGS + 1)[1:-1]
    edges = [np.quantile(apart[nearest == i, i] if (nearest == i).any() else apart[:, i], shares) for i in range(len(pivots))]
    return pivots, np.stack(edges)


def lifted(rows: np.ndarray, norm: float, query: bool = False) -> np.ndarray:
    rows = rows.astype(float)
    rest = np.zeros(len(rows)) if query else np.sqrt(np.maximum(0, norm - (rows**2).sum(axis=1)))
    return np.column_stack([rows, rest])


def distances(rows: np.ndarray, norm: float, pivots: np.ndarray, query: bool = False) -> np.ndarray:
    return _apart(lifted(rows, norm, query), pivots) if len(rows) else np.zeros((0, len(pivots)))


def _apart(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(0, squares))
