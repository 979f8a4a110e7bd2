"""Normalise displayed statistics into numbers, and validate numeric features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker a search panel shows for a missing value: two U+2013 dashes.
MISSING_MARKER = "––"

_PLAIN_UNSIGNED = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_PLAIN_SIGNED = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(MISSING_MARKER))


def parse_amount(text: Column) -> Column:
    """Currency text to a number: ``$18K`` -> 18000, ``$9,500`` -> 9500.

    Every character other than an ASCII digit or ``.`` is dropped; what is
    left must hold a digit and at most one dot.  An upper-case ``K``
    anywhere multiplies by 1000.  Other suffixes are not expanded, so
    ``$1.2M`` reads as 1.2.  The missing marker, NULL and unparsable text
    give NULL.
    """
    digits = F.regexp_replace(text, r"[^0-9.]", "")
    value = digits.try_cast("double")
    scaled = F.when(text.contains("K"), value * F.lit(1000.0)).otherwise(value)
    return F.when(_present(text) & digits.rlike(_PLAIN_UNSIGNED), scaled).cast("double")


def parse_percent(text: Column) -> Column:
    """Percentage text to a fraction: ``87%`` -> 0.87.

    The last character is dropped whatever it is (so ``45`` reads as 0.04),
    surrounding white space is removed, and the rest must be a plain decimal
    number with an optional sign.  ``<1%``, ``5d%``, empty text, the missing
    marker and NULL give NULL.
    """
    without_last = F.substring(text, F.lit(1), F.greatest(F.length(text) - 1, F.lit(0)))
    body = F.regexp_replace(without_last, _EDGE_SPACE, "")
    return F.when(_present(text) & body.rlike(_PLAIN_SIGNED), body.try_cast("double") / F.lit(100.0)).cast("double")


def finite_non_negative(value: Column, dtype: str = "double") -> Column:
    """``value`` cast to ``dtype`` when it is finite and >= 0, else NULL."""
    as_double = value.try_cast("double")
    ok = as_double.isNotNull() & ~F.isnan(as_double) & (as_double >= 0) & (as_double < F.lit(float("inf")))
    return F.when(ok, as_double).cast(dtype)
