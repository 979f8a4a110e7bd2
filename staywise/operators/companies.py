"""Company-size filter for job rows.

Jobs at small or unknown companies give unreliable tenure signals.  A
company's size is the employee count of its latest snapshot.  The size
table has one row per company; Spark broadcasts it when its estimated or
run-time size is under the broadcast threshold, so one very large employer
costs nothing extra.  Beyond it a shuffle join is used, where adaptive
execution splits the hot employer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_company_sizes(company_snapshots: DataFrame) -> DataFrame:
    """``company_id, employee_count`` of each company's latest snapshot."""
    return (
        company_snapshots.where(F.col("company_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("company_id")
        .agg(F.max_by("employee_count", "updated_at").alias("employee_count"))
    )


def filter_by_company_size(jobs: DataFrame, company_snapshots: DataFrame, min_size: int = 50) -> DataFrame:
    """Keep job rows whose company's latest employee count is >= ``min_size``.

    Adds ``company_id`` and ``employee_count``.  Jobs without a company id,
    with an unknown company or with a NULL count are dropped.
    """
    sizes = latest_company_sizes(company_snapshots).where(F.col("employee_count") >= F.lit(min_size))
    keyed = jobs.withColumn("company_id", F.col("job.company_id"))
    return keyed.join(sizes, "company_id", "inner")
