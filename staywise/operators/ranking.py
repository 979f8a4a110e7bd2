"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices that are ranked side by side, and rows looked at for each to find where it ends.
SLICES, SAMPLED = 200, 50


def with_rank(df: DataFrame, order: Column, name: str = "rank", slices: int = SLICES) -> DataFrame:
    """Add the place of each row by ``order``, a struct that no two rows share, from 1 without gaps.

    A bounded sample of the keys gives the ends of slices of about equal size.  Rows are
    ranked within their slice, each starting after the rows of the slices before.
    The key should end in an id, so that rows with equal leading values still spread over
    slices.  ``df`` is read three times, so it should be stored rather than computed anew.
    """
    keyed = df.withColumn("_order", order)
    sample = sorted(tuple(r["_order"]) for r in keyed.select("_order").orderBy(F.xxhash64("_order")).limit(slices * SAMPLED).collect())
    fields = keyed.schema["_order"].dataType.fields
    ends = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, fields)]) for key in sample[SAMPLED::SAMPLED]]
    place = F.size(F.filter(F.array(*ends), lambda end: end <= F.col("_order"))) if ends else F.lit(0)
    keyed = keyed.withColumn("_slice", place)
    sizes = keyed.groupBy("_slice").agg(F.count("*").alias("_size"))  # a row for each slice
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_slice", before.alias("_before")))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_slice").orderBy("_order"))
    return keyed.join(starts, "_slice").withColumn(name, rank.cast("long")).drop("_order", "_slice", "_before")
