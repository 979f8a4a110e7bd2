"""Read text that people typed by hand: names, month dates and size bands.

White space means Unicode white space throughout, no-break spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"(?U)\s+"
_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def trimmed_lower(text: Column) -> Column:
    """Lower case without outer white space; inner white space stays."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+\z", "")


def cleaned_name(text: Column) -> Column:
    """Lower case, no outer white space, and one space for each inner run."""
    return F.trim(F.regexp_replace(F.lower(text), _SPACE, " "))


def month_number(text: Column) -> Column:
    """Months since year 0 of a date such as ``Mar 2021``; NULL for any other text."""
    date = trimmed_lower(text)
    pattern = f"^({'|'.join(_MONTHS)}) ([0-9]{{4}})\\z"
    month = F.array_position(F.array(*map(F.lit, _MONTHS)), F.regexp_extract(date, pattern, 1))
    year = F.regexp_extract(date, pattern, 2).try_cast("int")
    return (year * 12 + month - 1).cast("int")


def size_bounds(band: Column) -> tuple[Column, Column]:
    """Lower and upper bound of ``51-200 employees`` or ``10,001+``; NULL for any other text."""
    text = F.regexp_replace(F.lower(band), r"(?U)[\s,]+", "")
    pattern = r"^([0-9]+)(?:-([0-9]+)|\+)(?:employees)?\z"
    return tuple(F.regexp_extract(text, pattern, group).try_cast("bigint") for group in (1, 2))
