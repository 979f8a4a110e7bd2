"""Job rows in time order, for models that predict hires that are still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.duration import retained_label
from staywise.functions.typed_text import month_number, trimmed_lower
from staywise.operators.education import STAT_COLUMNS
from staywise.operators.features import LABEL
from staywise.operators.logistic import LogisticModel


def month_of(timestamp: Column) -> Column:
    """Months since year 0 of a time, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def dated_features(jobs: DataFrame) -> DataFrame:
    """Model columns of each job whose start month is known, before imputation.

    ``jobs`` are job rows with the person's education means, ``start_date`` and ``end_date`` in
    the job entry, and the month ``seen`` of the snapshot.  A job's history is what
    began in an earlier month, wherever it stands in the profile's list.  ``start`` is the
    month it began, ``age`` the months from then until the snapshot, and ``ongoing`` tells whether it
    had no end yet.  The window runs within a person, over rows that are together already.
    """
    earlier = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    dated = jobs.withColumn("start", month_number(F.col("job.start_date"))).where("start is not null")
    return dated.select(
        "id",
        "pos",
        retained_label(F.col("job.duration")).alias(LABEL),
        F.col("job.title").alias("title"),
        F.col("job.subtitle").alias("subtitle"),
        *STAT_COLUMNS.values(),
        F.avg("tenure_months").over(earlier).alias("avg_past_months"),
        F.coalesce(F.col("recommendations_count"), F.lit(0).cast("bigint")).alias("recommendations_count"),
        F.col("num_education").cast("int").alias("num_education"),
        F.count("*").over(earlier).cast("int").alias("num_past_experience"),
        F.col("job.company_id").alias("company_id"),
        "start",
        (F.col("seen") - F.col("start")).alias("age"),
        F.coalesce(trimmed_lower(F.col("job.end_date")) == "present", F.lit(False)).alias("ongoing"),
    )


def candidates(jobs: DataFrame) -> DataFrame:
    """One row per person who might be hired next, when all listed jobs are past ones."""
    months = F.col("prior_months") + F.col("tenure_months") + F.col("later_months")
    return jobs.where("pos = 0").select(
        "id",
        *STAT_COLUMNS.values(),
        F.col("num_jobs").alias("num_past_experience"),
        "num_education",
        F.coalesce(F.col("recommendations_count"), F.lit(0).cast("bigint")).alias("recommendations_count"),
        (months / F.col("num_jobs")).alias("avg_past_months"),
    )


def text_terms(model: LogisticModel, vectors: DataFrame, text_cols: tuple[str, ...]) -> DataFrame:
    """What each distinct text adds to the model's margin in each text column.

    ``vectors`` holds ``text, vector``.  Returns ``text`` and ``<column>_term``, one number
    in place of the vector, so that scoring joins no vectors to the rows.
    """
    weights = dict(zip(model.names, model.coefficients))

    def term(column: str) -> Column:
        own = [float(weights[name]) for name in model.names if name.rpartition("_")[0] == column and name.rpartition("_")[2].isdigit()]
        products = F.zip_with("vector", F.array(*map(F.lit, own)), lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias(f"{column}_term")

    return vectors.select("text", *[term(c) for c in text_cols])


def numeric_term(model: LogisticModel, numeric_cols: tuple[str, ...]) -> Column:
    """What the numeric columns and the intercept add to the model's margin."""
    weights = dict(zip(model.names, model.coefficients))
    total = F.lit(float(model.intercept))
    for name in numeric_cols:
        total = total + F.lit(float(weights[name])) * F.col(name).cast("double")
    return total


def score_by_terms(model: LogisticModel, rows: DataFrame, vectors: DataFrame, text_cols: tuple[str, ...], numeric_cols: tuple[str, ...]) -> DataFrame:
    """Add ``probability`` of label 1, as the model gives it for the assembled feature vector.

    A text without a vector counts as zeros.
    """
    terms, margin = text_terms(model, vectors, text_cols), numeric_term(model, numeric_cols)
    for column in text_cols:
        own = terms.select(F.col("text").alias(column), f"{column}_term")
        rows, margin = rows.join(own, column, "left"), margin + F.coalesce(f"{column}_term", F.lit(0.0))
    return rows.withColumn("probability", 1 / (1 + F.exp(-margin))).drop(*[f"{c}_term" for c in text_cols])


def hire_sources(eligible: DataFrame, companies: DataFrame) -> DataFrame:
    """From which companies each company's hires came, and the share of them that stayed a year.

    A hire is a job whose person came straight from another company: the previous job is
    the one with the latest start month before its own, and the first listed of several.
    Undated jobs take no part.  Hires are counted before they meet the company table.
    """
    jobs = eligible.select("id", F.posexplode("jobs").alias("pos", "job"))
    dated = jobs.select(
        "id", "pos", F.col("job.company_id").alias("company_id"), retained_label(F.col("job.duration")).alias(LABEL), month_number(F.col("job.start_date")).alias("start")
    ).where("start is not null")
    earlier = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.max_by("company_id", F.struct("start", -F.col("pos"))).over(earlier)
    hires = dated.withColumn("previous_company_id", previous).where("company_id <> previous_company_id")
    counts = hires.groupBy("company_id", "previous_company_id").agg(F.count("*").alias("hires"), F.sum(F.col(LABEL).cast("long")).alias("retained_hires"))
    names = companies.select("company_id", "name")
    out = counts.join(names, "company_id", "left").join(names.select(F.col("company_id").alias("previous_company_id"), F.col("name").alias("previous_name")), "previous_company_id", "left")
    return out.select("company_id", "previous_company_id", "name", "previous_name", "hires", "retained_hires", (F.col("retained_hires") / F.col("hires")).alias("share"))
