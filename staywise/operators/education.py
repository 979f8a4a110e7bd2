"""School statistics per education entry and per person.

A person's education means weight every pairing of an education entry with
a statistics row of the same (exactly spelled) school: a school listed
twice counts twice, and a school written twice in the statistics counts
twice.  NULL statistics and unknown schools are skipped.

The statistics table is first reduced to per-school sums and counts, which
is exact for these means and makes the lookup key unique, so the lookup
join cannot multiply rows.  No broadcast is forced: Spark broadcasts the
totals when their size (estimated, and measured at run time by adaptive
execution) is under the broadcast threshold, and otherwise plans a shuffle
join in which adaptive execution splits a hot school.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


STAT_COLUMNS = {
    "acceptance_rate": "mean_acceptance_rate",
    "graduation_rate": "mean_graduation_rate",
    "avg_cost_after_aid": "mean_avg_cost_after_aid",
}


def explode_education(eligible: DataFrame) -> DataFrame:
    """One ``(id, school)`` row per education entry, names as typed."""
    return eligible.select("id", F.explode("schools").alias("school"))


def enrich_education(education: DataFrame, institutions: DataFrame) -> DataFrame:
    """Each entry paired with every statistics row of the same school.

    Unknown schools (and NULL names) keep one row with NULL statistics.
    """
    stats = institutions.select(
        F.col("university").alias("school"), "avg_cost_after_aid", "graduation_rate", "acceptance_rate"
    ).where(F.col("school").isNotNull())
    return education.join(stats, "school", "left").select(
        "id", "school", "avg_cost_after_aid", "graduation_rate", "acceptance_rate"
    )


def institution_totals(institutions: DataFrame) -> DataFrame:
    """Per school: sum and count of each non-NULL statistic."""
    aggs = []
    for stat in STAT_COLUMNS:
        aggs.append(F.sum(stat).alias(f"{stat}_sum"))
        aggs.append(F.count(stat).alias(f"{stat}_n"))
    return institutions.where(F.col("university").isNotNull()).groupBy(F.col("university").alias("school")).agg(*aggs)


def education_features(education: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per person, the three school means (NULL when nothing matched)."""
    totals = institution_totals(institutions)
    matched = education.join(totals, "school", "left")
    aggs = [
        F.try_divide(F.sum(f"{stat}_sum"), F.sum(f"{stat}_n")).cast("double").alias(out)
        for stat, out in STAT_COLUMNS.items()
    ]
    return matched.groupBy("id").agg(*aggs)


def attach_education(jobs: DataFrame, education_means: DataFrame) -> DataFrame:
    """Copy each person's education means onto every one of their jobs."""
    return jobs.join(education_means, "id", "left").select("id", "pos", *STAT_COLUMNS.values())
