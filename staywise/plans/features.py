"""Jobs that build the per-job retention feature table and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.hashing import is_train
from staywise.operators import careers as car
from staywise.operators import education as edu
from staywise.operators.companies import filter_by_company_size
from staywise.operators.quantiles import exact_medians
from staywise.operators.features import (
    FEATURE_COLUMNS,
    IMPUTED_COLUMNS,
    column_medians,
    approx_column_medians,
    drop_blank_text,
    impute_median,
    sanitize_numeric,
    select_features,
)
from staywise.sources.tables import TableFolder, read_profiles
from staywise.workspace import materialize, scratch_path

SPLIT_SEED = 42
TRAIN_RATIO = 0.8


# ---------------------------------------------------------------- builders


def eligible_careers(snapshots: DataFrame) -> DataFrame:
    """Latest narrowed snapshot per person, kept when jobs and schools exist."""
    return car.eligible_profiles(car.careers(snapshots))


def enriched_jobs(eligible: DataFrame, institutions: DataFrame) -> DataFrame:
    """Job rows carrying the person's education means.

    The means are joined per person before the jobs are exploded.  Both
    sides descend from the same snapshot shuffle on ``id``, so the join adds
    no exchange of its own.
    """
    means = edu.education_features(edu.explode_education(eligible), institutions)
    return car.job_rows(eligible.join(means, "id", "left"))


def build_feature_rows(
    snapshots: DataFrame,
    institutions: DataFrame,
    company_snapshots: DataFrame | None = None,
    min_company_size: int = 50,
    label_rule: str = "years",
) -> DataFrame:
    """Per-job features before imputation (``select_features`` columns).

    With ``company_snapshots`` only jobs at companies whose latest employee
    count reaches ``min_company_size`` are kept; prior tenure still covers
    every earlier job in the profile.
    """
    jobs = enriched_jobs(eligible_careers(snapshots), institutions)
    if company_snapshots is not None:
        jobs = filter_by_company_size(jobs, company_snapshots, min_company_size)
    return select_features(jobs, label_rule)


def build_job_features(
    snapshots: DataFrame,
    institutions: DataFrame,
    company_snapshots: DataFrame | None = None,
    min_company_size: int = 50,
    label_rule: str = "years",
    keep: bool = True,
) -> DataFrame:
    """The imputed per-job feature table (``FEATURE_COLUMNS``).

    Medians are exact and taken over all job rows.  With ``keep`` the
    pre-imputation rows are checkpointed first, so the median pass and the
    final table read one copy instead of repeating the snapshot shuffle.
    """
    rows = build_feature_rows(snapshots, institutions, company_snapshots, min_company_size, label_rule)
    if keep:
        rows = materialize(rows, "feature_rows")
    return impute_median(rows).select(*FEATURE_COLUMNS)


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows a model trains on: title and employer text present."""
    return drop_blank_text(features)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table; rows stay clustered by person (``id``)."""
    features.sortWithinPartitions("id", "pos").write.mode("errorifexists").parquet(path)


# ----------------------------------------------------------------- readers


def run_read_profiles(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Latest snapshot per person; rows without id or time go to ``quarantine_path``.

    That is a new folder in the shared storage unless it is given.
    """
    path = quarantine_path or scratch_path(spark, "quarantined_profiles")
    return read_profiles(spark, TableFolder(spark, folder).path("profiles"), path)


def run_read_companies(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).companies()


def run_read_institutions(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).institutions()


def run_read_institution_names(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).institution_names()


# ------------------------------------------------------------ career parts


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_careers(TableFolder(spark, folder).profile_snapshots())


def _jobs(spark: SparkSession, folder: str) -> DataFrame:
    return car.job_rows(_eligible(spark, folder))


def run_eligible_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _eligible(spark, folder).select(
        "id", F.size("jobs").alias("num_jobs"), F.size("schools").alias("num_education")
    )


def run_explode_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return car.explode_jobs(_eligible(spark, folder))


def run_job_fields(spark: SparkSession, folder: str) -> DataFrame:
    return car.job_fields(_jobs(spark, folder))


def run_explode_education(spark: SparkSession, folder: str) -> DataFrame:
    return edu.explode_education(_eligible(spark, folder))


def run_explode_prior_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return car.explode_prior_jobs(_eligible(spark, folder))


def run_prior_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return car.prior_jobs(_eligible(spark, folder))


def run_history_counts(spark: SparkSession, folder: str) -> DataFrame:
    return car.history_counts(_jobs(spark, folder))


def run_parse_duration(spark: SparkSession, folder: str) -> DataFrame:
    return car.parse_duration(_jobs(spark, folder))


def run_total_months(spark: SparkSession, folder: str) -> DataFrame:
    return car.total_months(_jobs(spark, folder))


def run_label_retention(spark: SparkSession, folder: str) -> DataFrame:
    return car.label_retention(_jobs(spark, folder), "years")


def run_label_retention_months(spark: SparkSession, folder: str) -> DataFrame:
    return car.label_retention(_jobs(spark, folder), "months")


def run_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return car.fill_defaults(_jobs(spark, folder))


def run_prior_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return car.prior_tenure(_jobs(spark, folder), "array").select("id", "pos", "avg_past_months")


def run_prior_tenure_reversed(spark: SparkSession, folder: str) -> DataFrame:
    return car.prior_tenure(_jobs(spark, folder), "reversed")


def run_attach_history(spark: SparkSession, folder: str) -> DataFrame:
    return car.attach_history(_jobs(spark, folder))


# --------------------------------------------------------------- education


def run_enrich_education(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return edu.enrich_education(edu.explode_education(eligible_careers(tables.profile_snapshots())), tables.institutions())


def run_education_features(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return edu.education_features(edu.explode_education(eligible_careers(tables.profile_snapshots())), tables.institutions())


def run_attach_education(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return enriched_jobs(eligible_careers(tables.profile_snapshots()), tables.institutions()).select(
        "id", "pos", *edu.STAT_COLUMNS.values()
    )


# ------------------------------------------------------------ feature table


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-job features before imputation, for jobs that use no imputed column."""
    tables = TableFolder(spark, folder)
    return build_feature_rows(tables.profile_snapshots(), tables.institutions())


def run_select_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_rows(spark, folder)


def run_sanitize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["mean_acceptance_rate", "mean_graduation_rate", "mean_avg_cost_after_aid", "avg_past_months", "num_education", "num_past_experience"]
    return sanitize_numeric(feature_rows(spark, folder), cols).select("id", "pos", *cols)


def run_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return column_medians(feature_rows(spark, folder))


def run_approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return approx_column_medians(feature_rows(spark, folder))


def run_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    rows = materialize(feature_rows(spark, folder), "feature_rows")
    return impute_median(rows).select("id", "pos", *IMPUTED_COLUMNS)


def run_impute_train_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Medians from the training side only fill gaps on both sides."""
    rows = feature_rows(spark, folder).withColumn(
        "is_train", is_train(SPLIT_SEED, TRAIN_RATIO, F.col("id"), F.col("pos"))
    )
    rows = materialize(rows, "feature_rows")
    medians = exact_medians(rows.where("is_train"), IMPUTED_COLUMNS)
    return impute_median(rows, medians=medians).select("id", "pos", "is_train", *IMPUTED_COLUMNS)


def job_features_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The imputed feature table built from the tables in ``folder``."""
    tables = TableFolder(spark, folder)
    return build_job_features(tables.profile_snapshots(), tables.institutions())


def run_job_features(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Build and write the feature table, then return it as written."""
    path = output_path or scratch_path(spark, "job_features")
    features = job_features_from_folder(spark, folder)
    write_feature_table(features, path)
    return spark.read.schema(features.schema).parquet(path)


def run_drop_blank_text(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(feature_rows(spark, folder)).select("id", "pos", "title", "subtitle")


# ---------------------------------------------------------------- companies


def run_filter_by_company_size(spark: SparkSession, folder: str, min_size: int = 50) -> DataFrame:
    tables = TableFolder(spark, folder)
    jobs = car.job_rows(eligible_careers(tables.profile_snapshots()))
    return filter_by_company_size(jobs, tables.company_snapshots(), min_size).select(
        "id", "pos", "company_id", "employee_count"
    )


def run_company_filtered_features(spark: SparkSession, folder: str, min_size: int = 50) -> DataFrame:
    tables = TableFolder(spark, folder)
    return build_job_features(
        tables.profile_snapshots(), tables.institutions(), tables.company_snapshots(), min_company_size=min_size
    )
