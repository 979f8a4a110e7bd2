"""From profile snapshots to one row per job.

A career is the latest snapshot of a person narrowed to what the retention
features read: the jobs (title, employer text, durations, company) and the
school names.  Narrowing happens before the snapshot shuffle through
``arrays_zip`` over the wanted struct fields, which Spark prunes down to the
Parquet scan, so the shuffle carries a few strings per job instead of whole
profiles.

Everything that depends on a person's job history (prior jobs, prior tenure)
is computed inside the person's row from the ordered job array, so it needs
neither a self-join nor a window: array order alone decides what is prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.duration import months_in, retained_label, total_months_in, years_in
from staywise.operators.snapshots import latest_per_key

CAREER_JOB_FIELDS = ("title", "subtitle", "company_id", "duration", "duration_short")


def careers(snapshots: DataFrame, job_fields=CAREER_JOB_FIELDS) -> DataFrame:
    """Latest snapshot per person, narrowed to ``jobs`` and ``schools``.

    Output: ``id, timestamp, recommendations_count, jobs, schools`` where
    ``jobs`` is an array of structs with ``job_fields`` in profile order
    and ``schools`` the education titles as typed (NULL entries kept).
    """
    narrow = snapshots.select(
        "id",
        "timestamp",
        "recommendations_count",
        F.arrays_zip(*[F.col(f"experience.{f}").alias(f) for f in job_fields]).alias("jobs"),
        F.col("education.title").alias("schools"),
    )
    return latest_per_key(narrow, "id", ["timestamp"])


def eligible_profiles(df: DataFrame, array_cols=("jobs", "schools")) -> DataFrame:
    """Keep people whose job and school lists are both present and non-empty."""
    cond = F.lit(True)
    for c in array_cols:
        cond = cond & F.col(c).isNotNull() & (F.size(c) > 0)
    return df.where(cond)


def _prefix_sums(values: Column) -> Column:
    """``[0, v0, v0+v1, ...]`` (length n + 1) in a single pass over the array."""
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("bigint")),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def job_rows(eligible: DataFrame) -> DataFrame:
    """One row per job of each eligible person.

    Columns: ``id, pos`` (0-based index in the profile's list), ``job``
    (the entry struct), the person's ``recommendations_count`` as stored,
    ``num_jobs``, ``num_education`` (entries with NULL names count),
    ``tenure_months`` of the job's ``duration_short``, ``prior_months``
    and ``later_months`` (sums over the entries before and after it).
    Any other person-level columns of ``eligible`` are carried along.
    """
    carried = [c for c in eligible.columns if c not in ("id", "timestamp", "jobs", "schools", "recommendations_count")]
    months = F.transform("jobs", lambda j: total_months_in(j["duration_short"]))
    with_months = eligible.select(
        "id",
        "recommendations_count",
        *carried,
        F.size("jobs").alias("num_jobs"),
        F.size("schools").alias("num_education"),
        "jobs",
        months.alias("months"),
    )
    with_sums = with_months.select(
        "id",
        "recommendations_count",
        *carried,
        "num_jobs",
        "num_education",
        F.arrays_zip(
            F.col("jobs").alias("job"),
            F.col("months").alias("tenure_months"),
            F.slice(_prefix_sums(F.col("months")), 1, F.col("num_jobs")).alias("prior_months"),
        ).alias("entries"),
        F.aggregate("months", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("all_months"),
    )
    return with_sums.select(
        "id",
        "recommendations_count",
        *carried,
        "num_jobs",
        "num_education",
        "all_months",
        F.posexplode("entries").alias("pos", "e"),
    ).select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.job").alias("job"),
        "recommendations_count",
        *carried,
        "num_jobs",
        "num_education",
        F.col("e.tenure_months").alias("tenure_months"),
        F.col("e.prior_months").alias("prior_months"),
        (F.col("all_months") - F.col("e.prior_months") - F.col("e.tenure_months")).alias("later_months"),
    )


def explode_jobs(eligible: DataFrame) -> DataFrame:
    """``id, pos, recommendations_count, num_jobs`` per job."""
    return eligible.select(
        "id", "recommendations_count", F.size("jobs").alias("num_jobs"), F.posexplode("jobs").alias("pos", "job")
    ).select("id", F.col("pos").cast("int").alias("pos"), "recommendations_count", "num_jobs")


def job_fields(jobs: DataFrame) -> DataFrame:
    """Lift the text fields out of each job entry, unchanged."""
    return jobs.select(
        "id",
        "pos",
        F.col("job.title").alias("title"),
        F.col("job.subtitle").alias("subtitle"),
        F.col("job.duration").alias("duration"),
        F.col("job.duration_short").alias("duration_short"),
    )


def parse_duration(jobs: DataFrame, col: str = "duration") -> DataFrame:
    """Whole years and months stated in each job's ``duration`` text."""
    text = F.col(f"job.{col}")
    return jobs.select("id", "pos", text.alias(col), years_in(text).alias("years"), months_in(text).alias("months"))


def total_months(jobs: DataFrame) -> DataFrame:
    """Tenure in months of each job's ``duration_short`` text."""
    return jobs.select("id", "pos", F.col("job.duration_short").alias("duration_short"), F.col("tenure_months").alias("total_months"))


def label_retention(jobs: DataFrame, rule: str = "years") -> DataFrame:
    """``retained`` = 1 when the job's duration shows at least a year."""
    return jobs.select("id", "pos", retained_label(F.col("job.duration"), rule).alias("retained"))


def fill_defaults(jobs: DataFrame) -> DataFrame:
    """Parsed years and months and the recommendation count, NULL as 0."""
    text = F.col("job.duration")
    return jobs.select(
        "id",
        "pos",
        years_in(text).alias("years"),
        months_in(text).alias("months"),
        F.coalesce(F.col("recommendations_count"), F.lit(0).cast("bigint")).alias("recommendations_count"),
    )


def history_counts(jobs: DataFrame) -> DataFrame:
    """Education entries of the person and prior jobs of each job."""
    return jobs.select("id", "pos", "num_education", F.col("pos").alias("num_past_experience"))


def prior_tenure(jobs: DataFrame, order: str = "array") -> DataFrame:
    """Mean tenure in months of the jobs listed before each job.

    ``order='array'`` treats earlier array entries as prior (NULL at the
    first entry).  ``order='reversed'`` treats later entries as prior, for
    profiles that list the newest job first (NULL at the last entry).
    Unparsed durations count as 0 months.
    """
    if order == "array":
        count = F.col("pos")
        total = F.col("prior_months")
    elif order == "reversed":
        count = F.col("num_jobs") - 1 - F.col("pos")
        total = F.col("later_months")
    else:
        raise ValueError(f"unknown order {order!r}; use 'array' or 'reversed'")
    return jobs.select(
        "id",
        "pos",
        count.cast("int").alias("num_past_experience"),
        F.try_divide(total, count).cast("double").alias("avg_past_months"),
    )


def attach_history(jobs: DataFrame) -> DataFrame:
    """Title, prior-job count and mean prior tenure per job."""
    return jobs.select(
        "id",
        "pos",
        F.col("job.title").alias("title"),
        F.col("pos").alias("num_past_experience"),
        F.try_divide(F.col("prior_months"), F.col("pos")).cast("double").alias("avg_past_months"),
    )


def prior_jobs(eligible: DataFrame, order: str = "array") -> DataFrame:
    """The ordered ``duration_short`` texts of the jobs before each job.

    ``order='array'`` takes the entries listed before the job (empty at the
    first entry); ``order='reversed'`` takes those listed after it, nearest
    first, for profiles that list the newest job first.
    """
    base = eligible.select("id", F.col("jobs.duration_short").alias("durations"), F.posexplode("jobs").alias("pos", "job"))
    pos = F.col("pos").cast("int")
    if order == "array":
        prior = F.slice("durations", 1, pos)
    elif order == "reversed":
        later = F.slice("durations", pos + 2, F.greatest(F.size("durations") - pos - 1, F.lit(0)))
        prior = F.coalesce(later, F.array().cast("array<string>"))
    else:
        raise ValueError(f"unknown order {order!r}; use 'array' or 'reversed'")
    return base.select("id", pos.alias("pos"), prior.alias("prior_durations"))


def explode_prior_jobs(eligible: DataFrame) -> DataFrame:
    """One row per (job, earlier job) pair of a person, with the earlier job's text.

    The output itself has n(n-1)/2 rows for a person with n jobs; it is
    generated inside each person's row (n is bounded by the profile), with
    no join.  The feature pipeline does not need it: it uses prefix sums.
    """
    per_job = prior_jobs(eligible)
    return per_job.select("id", "pos", F.posexplode("prior_durations").alias("prior_pos", "duration_short")).select(
        "id", "pos", F.col("prior_pos").cast("int").alias("prior_pos"), "duration_short"
    )
