"""Feature rows: projection, validation, median imputation and text filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staywise.functions.duration import retained_label
from staywise.functions.numbers import finite_non_negative
from staywise.functions.text import has_text
from staywise.operators.education import STAT_COLUMNS
from staywise.operators.quantiles import exact_medians

# The six feature columns whose gaps are filled with medians, in report order.
IMPUTED_COLUMNS = (
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "num_past_experience",
    "num_education",
    "avg_past_months",
)

# The seven numeric model inputs, in feature-vector order.
NUMERIC_FEATURES = (
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "num_past_experience",
    "num_education",
    "recommendations_count",
    "avg_past_months",
)

FEATURE_COLUMNS = (
    "id",
    "pos",
    "retained",
    "title",
    "subtitle",
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "avg_past_months",
    "recommendations_count",
    "num_education",
    "num_past_experience",
)

LABEL = "retained"


def select_features(jobs: DataFrame, label_rule: str = "years") -> DataFrame:
    """Label, texts and the seven numeric features per job, before imputation.

    ``jobs`` are job rows (see ``careers.job_rows``) that already carry the
    person's education means.
    """
    return jobs.select(
        "id",
        "pos",
        retained_label(F.col("job.duration"), label_rule).alias(LABEL),
        F.col("job.title").alias("title"),
        F.col("job.subtitle").alias("subtitle"),
        *[F.col(c) for c in STAT_COLUMNS.values()],
        F.try_divide(F.col("prior_months"), F.col("pos")).cast("double").alias("avg_past_months"),
        F.coalesce(F.col("recommendations_count"), F.lit(0).cast("bigint")).alias("recommendations_count"),
        F.col("num_education").cast("int").alias("num_education"),
        F.col("pos").alias("num_past_experience"),
    )


def sanitize_numeric(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS, dtype: str = "double") -> DataFrame:
    """Replace non-finite or negative values by NULL and cast to ``dtype``."""
    wanted = set(cols)
    return df.select(*[finite_non_negative(F.col(c), dtype).alias(c) if c in wanted else F.col(c) for c in df.columns])


def column_medians(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """One row of exact medians (middle pair averaged); NULL for an all-NULL column.

    Computed with ``quantiles.exact_medians`` (a few bounded passes), and
    returned as a one-row DataFrame ``median_<col>``.
    """
    values = exact_medians(df, cols)
    schema = StructType([StructField(f"median_{c}", DoubleType()) for c in cols])
    return df.sparkSession.createDataFrame([tuple(values[c] for c in cols)], schema)


def approx_column_medians(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """One row of approximate medians with rank error at most ``1/accuracy``.

    Uses bounded-memory quantile sketches that merge map-side, for inputs
    whose distinct values would not fit one task.
    """
    return df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"median_{c}") for c in cols]
    )


def impute_median(
    df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Fill NULL and NaN in ``cols`` with the column medians, as doubles.

    ``medians`` maps column to value; when omitted they are computed over
    ``df`` with ``quantiles.exact_medians``.
    Pass medians taken from training rows to keep held-out rows out of the
    imputation.  A column without a median stays NULL.
    """
    if medians is None:
        medians = exact_medians(df, cols)
    wanted = set(cols)
    out = []
    for c in df.columns:
        if c in wanted:
            value = F.col(c).cast("double")
            fill = F.lit(medians.get(c)).cast("double")
            out.append(F.coalesce(F.nanvl(value, fill), fill).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_blank_text(df: DataFrame, cols: Sequence[str] = ("title", "subtitle")) -> DataFrame:
    """Keep rows whose text columns are non-NULL and not blank (U+0020 trimmed)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_text(F.col(c))
    return df.where(cond)
