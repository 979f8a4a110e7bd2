"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` holds pairs of longs ``a, b``.  Every round hangs each node's larger
    neighbours, then its smaller ones, onto its smallest neighbour, until every
    component is a star around its smallest id.  That takes about the logarithm
    of the longest path.  Each round is written out, so lost executors cost no
    more than the round.  Returns ``id, component`` for every id with a link.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (now := _fingerprint(stars)):
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = materialize(_hung(_hung(both, larger=True), larger=False), "links")
    own = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(own)


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node ``a`` onto the smallest of its neighbours and itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = edges.where("b > a" if larger else "b < a").join(least, "a")
    hung = near.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        hung = hung.unionByName(least.select("a", F.col("least").alias("b")))
    return hung.where("a > b").distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
