"""School statistics from stored search pages.

Collection runs look schools up by name and append one statistics row per
school.  A run works only on the schools that have no row yet (compared by
exact name), so a stopped run resumes where it left off and a rerun adds
nothing.  Values are parsed out of the latest successful page per school.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.html_stats import PAGE_LABELS, page_values
from staywise.functions.numbers import parse_amount, parse_percent

VALUE_FIELDS = tuple(PAGE_LABELS)


def pending_institutions(names: DataFrame, done: DataFrame) -> DataFrame:
    """Distinct listed names that equal no ``university`` of ``done``."""
    listed = names.select("title").where(F.col("title").isNotNull()).distinct()
    have = done.select(F.col("university").alias("title")).where(F.col("title").isNotNull())
    return listed.join(have, "title", "left_anti")


def successful_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def extract_page_stats(pages: DataFrame) -> DataFrame:
    """``page_id, query`` and the three value texts of each successful page."""
    good = successful_pages(pages)
    return good.select("page_id", "query", page_values(F.col("html")).alias("v")).select(
        "page_id", "query", *[F.col(f"v.{f}").alias(f) for f in VALUE_FIELDS]
    )


def normalize_amounts(stats: DataFrame) -> DataFrame:
    return stats.select("page_id", "cost_text", parse_amount(F.col("cost_text")).alias("avg_cost_after_aid"))


def normalize_percents(stats: DataFrame) -> DataFrame:
    return stats.select(
        "page_id",
        "graduation_text",
        parse_percent(F.col("graduation_text")).alias("graduation_rate"),
        "acceptance_text",
        parse_percent(F.col("acceptance_text")).alias("acceptance_rate"),
    )


def statistics_columns() -> list:
    return [
        parse_amount(F.col("cost_text")).alias("avg_cost_after_aid"),
        parse_percent(F.col("graduation_text")).alias("graduation_rate"),
        parse_percent(F.col("acceptance_text")).alias("acceptance_rate"),
    ]


def latest_page_values(pages: DataFrame, pending: DataFrame) -> DataFrame:
    """Per pending school with a successful page, the texts of its latest page.

    The latest page by ``(fetched_at, page_id)`` is chosen without reading any
    ``html``; only the chosen pages are then read and parsed.
    """
    wanted = pending.select(F.col("title").alias("query"))
    candidates = successful_pages(pages).select("query", "page_id", "fetched_at").join(wanted, "query", "left_semi")
    latest = candidates.groupBy("query").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
    parsed = pages.select("page_id", "html").join(latest, "page_id").select("query", "page_id", page_values(F.col("html")).alias("v"))
    return parsed.select(F.col("query").alias("university"), "page_id", *[F.col(f"v.{f}").alias(f) for f in VALUE_FIELDS])


def institution_stats(names: DataFrame, done: DataFrame, pages: DataFrame) -> DataFrame:
    """One statistics row per pending school; schools without a page get NULLs."""
    pending = pending_institutions(names, done)
    values = latest_page_values(pages, pending)
    joined = pending.join(values, pending["title"] == values["university"], "left")
    return joined.select(F.col("title").alias("university"), *statistics_columns())
