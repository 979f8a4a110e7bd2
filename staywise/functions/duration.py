"""Parse tenure out of free-text job durations.

Profiles show tenure as text such as ``Jan 2024 - Present · 1 year 7 months``
or ``2 years 3 months``.  A unit counts only when a run of ASCII digits is
followed by ASCII white space and the lower-case unit word; the first such
run wins.  So ``1.5 years`` reads as 5 years, while ``1 yr``, ``2 Years``,
``less than a year`` and a no-break space before the unit read as 0.  These
rules are deliberately literal: the retention label depends on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space only; a no-break space does not separate a number from its unit.
_ASCII_SPACE = r"[ \t\n\x0B\f\r]+"
YEARS_PATTERN = r"([0-9]+)" + _ASCII_SPACE + "year"
MONTHS_PATTERN = r"([0-9]+)" + _ASCII_SPACE + "month"


def _first_number(text: Column, pattern: str) -> Column:
    # regexp_extract yields '' when nothing matches; try_cast turns that into
    # NULL without failing under ANSI mode, and NULL counts as 0.
    found = F.regexp_extract(text, pattern, 1)
    return F.coalesce(found.try_cast("int"), F.lit(0))


def years_in(text: Column) -> Column:
    """Whole years stated in ``text``; 0 when absent or NULL."""
    return _first_number(text, YEARS_PATTERN)


def months_in(text: Column) -> Column:
    """Months stated in ``text``; 0 when absent or NULL."""
    return _first_number(text, MONTHS_PATTERN)


def total_months_in(text: Column) -> Column:
    """``12 * years + months`` as a bigint."""
    return years_in(text).cast("bigint") * 12 + months_in(text).cast("bigint")


def retained_label(text: Column, rule: str = "years") -> Column:
    """1 when the duration shows at least a year, else 0; never NULL.

    ``rule='years'`` looks at whole years only (``14 months`` is 0);
    ``rule='months'`` adds the months (``14 months`` is 1).
    """
    if rule == "years":
        return F.when(years_in(text) >= 1, 1).otherwise(0).cast("int")
    if rule == "months":
        return F.when(total_months_in(text) >= 12, 1).otherwise(0).cast("int")
    raise ValueError(f"unknown label rule {rule!r}; use 'years' or 'months'")
