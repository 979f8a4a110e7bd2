"""Insight jobs against their expected-result SQL, and hand-typed text by example."""

import os

import pytest
from pyspark.sql import functions as F

from staywise.functions import typed_text
from staywise.plans import insight_sql as sql
from staywise.plans import insights as jobs
from tests.oracle import assert_same

CASES = {
    "normalized_title_counts": (jobs.run_normalized_title_counts, sql.NORMALIZED_TITLE_COUNTS_SQL),
    "company_size_bands": (jobs.run_company_size_bands, sql.COMPANY_SIZE_BANDS_SQL),
    "match_school_names": (jobs.run_match_school_names, sql.MATCH_SCHOOL_NAMES_SQL),
    "chronological_prior_tenure": (jobs.run_chronological_prior_tenure, sql.CHRONOLOGICAL_PRIOR_TENURE_SQL),
    "tenure_survival": (jobs.run_tenure_survival, sql.TENURE_SURVIVAL_SQL),
    "retention_insights": (jobs.run_retention_insights, sql.RETENTION_INSIGHTS_SQL),
    "match_employer_names": (jobs.run_match_employer_names, sql.MATCH_EMPLOYER_NAMES_SQL),
    "hire_sources": (jobs.run_hire_sources, sql.HIRE_SOURCES_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, root, folder_name, name):
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    run, statement = CASES[name]
    assert_same(run(spark, folder), folder, statement)


def test_months(spark):
    texts = ["Mar 2021", "  mAR 2021\t", "March 2021", "Mar  2021", "2021", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(typed_text.month_number(F.col("t")).alias("m")).collect()
    assert [r["m"] for r in rows] == [2021 * 12 + 2] * 2 + [None] * 5


def test_size_bands(spark):
    texts = {"1,001-5,000 employees": (1001, 5000), " 51 - 200": (51, 200), "10,001+ Employees": (10001, None), "about 50": (None, None), "50": (None, None), "": (None, None)}
    lower, upper = typed_text.size_bounds(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lower.alias("a"), upper.alias("b")).collect()
    assert [tuple(r) for r in rows] == list(texts.values())
