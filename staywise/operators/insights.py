"""What goes along with staying in a job, and how typed text is brought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.duration import total_months_in
from staywise.functions.typed_text import cleaned_name, month_number, size_bounds, trimmed_lower
from staywise.workspace import materialize

#: Slices of a factor's values that are ranked side by side.
RANK_SLICES = 200


def normalized_value_counts(df: DataFrame, col: str = "title") -> DataFrame:
    """Rows and distinct spellings per value, regardless of case and outer white space."""
    spelled = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    return spelled.groupBy(trimmed_lower(F.col(col)).alias(col)).agg(F.sum("n").alias("count"), F.count("*").alias("spellings"))


def company_size_bands(companies: DataFrame) -> DataFrame:
    """Bounds of each company's size band, and the least size it is known to have."""
    lower, upper = size_bounds(F.col("company_size"))
    bands = companies.select("company_id", "company_size", "employee_count", lower.alias("size_lower"), upper.alias("size_upper"))
    return bands.withColumn("min_employees", F.coalesce("employee_count", "size_lower"))


def match_school_names(careers: DataFrame, institutions: DataFrame) -> DataFrame:
    """The school with statistics that each typed name means: ``typed, university, entries``.

    An equal name comes first, then the first one that is equal after cleaning.
    Names that are empty after cleaning match nothing.
    """
    typed = careers.select(F.explode("schools").alias("typed")).where("typed is not null").groupBy("typed").agg(F.count("*").alias("entries"))
    typed = typed.withColumn("name", cleaned_name(F.col("typed")))
    known = institutions.select("university", cleaned_name(F.col("university")).alias("name")).where("name <> ''").distinct()
    exact = known.select(F.col("university").alias("typed"), F.col("university").alias("equal"))
    close = known.groupBy("name").agg(F.min("university").alias("close"))
    return typed.join(exact, "typed", "left").join(close, "name", "left").select("typed", F.coalesce("equal", "close").alias("university"), "entries")


def chronological_prior_tenure(eligible: DataFrame) -> DataFrame:
    """Count and mean tenure of the jobs that began in an earlier month than each job.

    Undated jobs have NULL in both columns and are prior to none.  The window runs
    within a person, over rows that the snapshot shuffle already brought together.
    """
    jobs = eligible.select("id", F.posexplode("jobs").alias("pos", "job"))
    dated = jobs.select("id", F.col("pos").cast("int").alias("pos"), month_number(F.col("job.start_date")).alias("start"), total_months_in(F.col("job.duration_short")).alias("months"))
    earlier = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    count = F.count("start").over(earlier)
    total = F.sum(F.when(F.col("start").isNotNull(), F.col("months"))).over(earlier)
    known = F.col("start").isNotNull()
    return dated.select("id", "pos", F.when(known, count).cast("int").alias("num_past_experience"), F.when(known, F.try_divide(total, count)).cast("double").alias("avg_past_months"))


def tenure_survival(careers: DataFrame, companies: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate by industry of the share of jobs that last beyond each month.

    Jobs that still go on count as at risk up to the snapshot's month (UTC).  Jobs are
    counted per company and tenure before they meet the company table, so that a large
    employer is a few rows there.
    """
    seen = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    jobs = careers.select((F.year(seen) * 12 + F.month(seen) - 1).alias("seen"), F.explode("jobs").alias("job"))
    ongoing = F.coalesce(trimmed_lower(F.col("job.end_date")) == "present", F.lit(False))
    end = F.when(ongoing, F.col("seen")).otherwise(month_number(F.col("job.end_date")))
    spans = jobs.select(F.col("job.company_id").alias("company_id"), (end - month_number(F.col("job.start_date"))).alias("month"), ongoing.alias("ongoing")).where("month >= 0")
    counts = spans.groupBy("company_id", "month").agg(F.count("*").alias("jobs"), F.count_if(~F.col("ongoing")).alias("ended"))
    named = counts.join(companies.select("company_id", "industry"), "company_id", "left")
    months = named.groupBy(F.coalesce("industry", F.lit("")).alias("industry"), "month").agg(F.sum("jobs").alias("jobs"), F.sum("ended").alias("ended"))
    by_month = Window.partitionBy("industry").orderBy("month")  # a row for each month
    at_risk = months.withColumn("at_risk", F.sum("jobs").over(by_month.rowsBetween(0, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("survival", lasting).where("ended > 0").select("industry", "month", "at_risk", "ended", "survival")


def retention_by_band(df: DataFrame, factors: Sequence[str], label: str = "retained", bands: int = 5) -> DataFrame:
    """Share of ``label`` in bands of equal size of each factor, from low to high.

    Equal values share a band; rows without a value form band 0.  Rows are counted per
    value first.  The values are then ranked in slices side by side, each starting at
    the number of rows in the slices below, so no task holds all values.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in factors])
    long = df.select(F.col(label).alias("label"), F.explode(pairs).alias("f")).select("label", "f.factor", "f.value")
    counts = materialize(long.groupBy("factor", "value").agg(F.count("*").alias("jobs"), F.sum("label").alias("kept")), "factor-values")
    cuts = F.percentile_approx("value", [i / RANK_SLICES for i in range(1, RANK_SLICES)], 10_000)
    edges = counts.groupBy("factor").agg(cuts.alias("edges"))  # a row for each factor
    known = counts.where("value is not null").join(F.broadcast(edges), "factor")
    known = known.withColumn("slice", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    slices = known.groupBy("factor", "slice").agg(F.sum("jobs").alias("in_slice"))  # at most RANK_SLICES rows a factor
    lower = Window.partitionBy("factor").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("factor", "slice", F.coalesce(F.sum("in_slice").over(lower), F.lit(0)).alias("below_slice"), F.sum("in_slice").over(Window.partitionBy("factor")).alias("n"))
    within = Window.partitionBy("factor", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("below_slice") + F.coalesce(F.sum("jobs").over(within), F.lit(0))
    ranked = known.join(F.broadcast(slices), ["factor", "slice"]).withColumn("below", below)
    banded = ranked.select("factor", "value", "jobs", "kept", F.expr(f"cast(1 + ({bands} * below) div n as int)").alias("band"))
    banded = banded.unionByName(counts.where("value is null").withColumn("band", F.lit(0)))
    out = banded.groupBy("factor", "band").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("jobs").alias("jobs"), F.sum("kept").alias("retained_jobs"))
    return out.withColumn("share", F.col("retained_jobs") / F.col("jobs"))
