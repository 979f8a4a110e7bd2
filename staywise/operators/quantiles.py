"""Exact medians by counted slices.

Spark's exact ``median`` merges all distinct values of a column in one final task.  Here
the middle value is closed in on instead.  A bounded random sample gives the edges of a
few hundred slices, and one pass counts the values in each slice and on each edge.  If the
middle rank falls on an edge, as it does when one value dominates, that is the median.
Otherwise only its slice is looked at again, until it holds few enough values to count
them one by one.  Each pass shrinks the slice several hundredfold.

A task returns at most a row for each slice, and the last pass at most ``max_collect``
values.  NULLs are skipped; NaN counts as larger than any other value, as in Spark's ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A column's index and the values that its middle ranks lie between, both excluded; None is open.
Interval = tuple[int, float | None, float | None]


def exact_medians(df: DataFrame, cols: Sequence[str], slices: int = 500, max_collect: int = 100_000) -> dict:
    """Exact median (middle pair averaged) of each column; None when all NULL.

    ``df`` is read several times, so it should be stored rather than computed anew.
    """
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    rows = values.count()
    ranks: dict[int, tuple[int, int]] = {}
    found: dict[tuple[int, int], float] = {}
    open_: dict[Interval, tuple[int, int]] = {(i, None, None): (0, rows) for i in range(len(cols))}  # values below, and within at most
    seed = 0
    while open_:
        few = [x for x, (_, size) in open_.items() if size <= max_collect]
        many = {x: size for x, (_, size) in open_.items() if size > max_collect}
        seed += 1
        edges = sampled_edges(values, many, slices, seed) if many else {}
        parts = counted_parts(values, few, edges)
        narrower = {}
        for interval, (below, _) in open_.items():
            i, counts = interval[0], parts.get(interval, [])
            if i not in ranks:
                n = sum(size for *_, size in counts)
                ranks[i] = ((n + 1) // 2, n // 2 + 1) if n else ()
            for low, high, size in counts:
                for rank in ranks[i]:
                    if below < rank <= below + size and (i, rank) not in found:
                        if low is not None and (low == high or low != low):
                            found[i, rank] = low
                        else:
                            narrower[i, low, high] = (below, size)
                below += size
        open_ = narrower
    return {c: sum(found[i, r] for r in ranks[i]) / 2 if ranks[i] else None for i, c in enumerate(cols)}


def within(batch: pa.RecordBatch, interval: Interval) -> np.ndarray:
    """The values of a batch that lie in an interval, NaN above all others."""
    i, low, high = interval
    x = batch.column(i).drop_null().to_numpy()
    if low is not None:
        x = x[~(x <= low)]
    return x if high is None else x[x < high]


def sampled_edges(values: DataFrame, sizes: dict[Interval, int], slices: int, seed: int) -> dict[Interval, np.ndarray]:
    """About ``slices`` values of each interval, drawn at random."""
    intervals = list(sizes)

    def draw(batches):
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for k, interval in enumerate(intervals):
                x = within(batch, interval)
                x = x[random.random(len(x)) < slices / sizes[interval]]
                x = x[~np.isnan(x)]
                yield pa.record_batch([pa.array(np.full(len(x), k)), pa.array(x)], ["interval", "edge"])

    drawn = values.mapInArrow(draw, "interval long, edge double").toArrow()
    of, edge = drawn["interval"].to_numpy(), drawn["edge"].to_numpy()
    return {interval: np.unique(edge[of == k]) for k, interval in enumerate(intervals)}


def counted_parts(values: DataFrame, few: list[Interval], edges: dict[Interval, np.ndarray]) -> dict[Interval, list[tuple]]:
    """Ascending ``(low, high, count)`` parts of each interval; a single value has two equal bounds.

    Intervals in ``few`` are split into all their values, the others at their edges.
    """
    intervals = [*few, *edges]

    def count(batches):
        for batch in batches:
            for k, interval in enumerate(intervals):
                x = within(batch, interval)
                if k < len(few):
                    x, n = np.unique(x, return_counts=True)
                    part = np.zeros(len(n), np.int64)
                else:  # odd numbers are edges, even ones the gaps between them
                    known = edges[interval]
                    part, n = np.unique(np.searchsorted(known, x, side="left") + np.searchsorted(known, x, side="right"), return_counts=True)
                    x = np.zeros(len(n))
                yield pa.record_batch([pa.array(np.full(len(n), k)), pa.array(part), pa.array(x), pa.array(n)], ["interval", "part", "value", "n"])

    rows = values.mapInArrow(count, "interval long, part long, value double, n long").groupBy("interval", "part", "value").agg(F.sum("n").alias("n")).collect()
    out: dict[Interval, list[tuple]] = {interval: [] for interval in intervals}
    for r in sorted(rows, key=lambda r: (r["interval"], r["part"], r["value"] != r["value"], r["value"])):
        interval = intervals[r["interval"]]
        low = high = r["value"]
        if r["interval"] >= len(few):
            known, (at, is_edge) = edges[interval], divmod(r["part"], 2)
            low = float(known[at]) if is_edge else float(known[at - 1]) if at else interval[1]
            high = low if is_edge else float(known[at]) if at < len(known) else interval[2]
        out[interval].append((low, high, r["n"]))
    return out
