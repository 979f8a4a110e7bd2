"""Keep the latest snapshot per key.

Scraped tables hold several snapshots of one entity.  The latest one is
picked with a ``max_by`` aggregate rather than a ranking window: the
aggregate combines map-side, so an entity that was scraped very many times
(a hot key) is reduced to one row per input partition before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_by``.

    Rows with a NULL key or NULL ordering columns are dropped.  Ties on the
    ordering columns must be exact copies for the result to be
    deterministic (the scraped tables promise this for their snapshot keys).
    Column order is preserved.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    cond = F.col(key).isNotNull()
    for c in order_by:
        cond = cond & F.col(c).isNotNull()
    order = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    picked = (
        df.where(cond)
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_latest"))
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in cols])
