"""Deterministic, partition-independent row splits.

``randomSplit`` depends on how rows are partitioned, so the same seed can
put a row on different sides in two runs.  Hashing a row key instead gives
the same side everywhere (and in any other engine that has ``md5``): the
first 8 hex digits of ``md5('<seed>:<key parts joined by :>')``, read as an
unsigned 32-bit integer and divided by 2^32, give a number in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fraction(seed: int, *parts: Column) -> Column:
    """Uniform number in [0, 1) derived from ``seed`` and the key ``parts``."""
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(key), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))


def is_train(seed: int, train_ratio: float, *parts: Column) -> Column:
    """True for the training side of a ``train_ratio`` split."""
    return split_fraction(seed, *parts) < F.lit(train_ratio)
