"""Jobs that show what goes along with staying, and tidy hand-typed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators import insights as ins
from staywise.operators.careers import CAREER_JOB_FIELDS, careers, eligible_profiles
from staywise.operators.employer_names import match_employer_names
from staywise.operators.hiring import hire_sources
from staywise.plans.features import feature_rows
from staywise.sources.tables import TableFolder


def run_normalized_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Job titles counted regardless of case and outer white space."""
    return ins.normalized_value_counts(feature_rows(spark, folder), "title")


def run_company_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Companies sized by their band where the employee count is missing."""
    return ins.company_size_bands(TableFolder(spark, folder).companies())


def run_match_school_names(spark: SparkSession, folder: str) -> DataFrame:
    """Typed school names with the school whose statistics belong to them."""
    tables = TableFolder(spark, folder)
    return ins.match_school_names(careers(tables.profile_snapshots()), tables.institutions())


def run_chronological_prior_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Prior jobs by start date, whatever the order of a profile's list."""
    people = careers(TableFolder(spark, folder).profile_snapshots(), (*CAREER_JOB_FIELDS, "start_date"))
    return ins.chronological_prior_tenure(eligible_profiles(people))


def run_tenure_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long people stay, by industry, with jobs that go on counted as unfinished."""
    tables = TableFolder(spark, folder)
    people = careers(tables.profile_snapshots(), ("company_id", "start_date", "end_date"))
    return ins.tenure_survival(people, tables.companies())


def run_retention_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Share of jobs kept a year by recommendations, graduation rate and cost of the schools."""
    means = ("mean_graduation_rate", "mean_avg_cost_after_aid")
    rows = feature_rows(spark, folder).withColumns({c: F.round(c, 8) for c in means})
    return ins.retention_by_band(rows, ("recommendations_count", *means))


def run_match_employer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Employer texts of jobs without a company id, with the company that they mean."""
    tables = TableFolder(spark, folder)
    return match_employer_names(careers(tables.profile_snapshots(), ("subtitle", "company_id")), tables.companies())


def run_hire_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Former employers of each company's hires, with the share that stayed a year."""
    tables = TableFolder(spark, folder)
    people = eligible_profiles(careers(tables.profile_snapshots(), ("company_id", "duration", "start_date")))
    return hire_sources(people, tables.companies())
