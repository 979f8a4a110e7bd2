"""Feature jobs against their expected-result SQL, on a regular and an irregular folder."""

import os

import pytest

from staywise.plans import feature_sql as sql
from staywise.plans import features as jobs
from tests.oracle import assert_same

CASES = {
    "read_profiles": (jobs.run_read_profiles, sql.READ_PROFILES_SQL),
    "read_companies": (jobs.run_read_companies, sql.READ_COMPANIES_SQL),
    "read_institutions": (jobs.run_read_institutions, sql.READ_INSTITUTIONS_SQL),
    "read_institution_names": (jobs.run_read_institution_names, sql.READ_INSTITUTION_NAMES_SQL),
    "eligible_profiles": (jobs.run_eligible_profiles, sql.ELIGIBLE_PROFILES_SQL),
    "explode_jobs": (jobs.run_explode_jobs, sql.EXPLODE_JOBS_SQL),
    "job_fields": (jobs.run_job_fields, sql.JOB_FIELDS_SQL),
    "explode_education": (jobs.run_explode_education, sql.EXPLODE_EDUCATION_SQL),
    "explode_prior_jobs": (jobs.run_explode_prior_jobs, sql.EXPLODE_PRIOR_JOBS_SQL),
    "prior_jobs": (jobs.run_prior_jobs, sql.PRIOR_JOBS_SQL),
    "history_counts": (jobs.run_history_counts, sql.HISTORY_COUNTS_SQL),
    "parse_duration": (jobs.run_parse_duration, sql.PARSE_DURATION_SQL),
    "total_months": (jobs.run_total_months, sql.TOTAL_MONTHS_SQL),
    "label_retention": (jobs.run_label_retention, sql.LABEL_RETENTION_SQL),
    "label_retention_months": (jobs.run_label_retention_months, sql.LABEL_RETENTION_MONTHS_SQL),
    "fill_defaults": (jobs.run_fill_defaults, sql.FILL_DEFAULTS_SQL),
    "prior_tenure": (jobs.run_prior_tenure, sql.PRIOR_TENURE_SQL),
    "prior_tenure_reversed": (jobs.run_prior_tenure_reversed, sql.PRIOR_TENURE_REVERSED_SQL),
    "attach_history": (jobs.run_attach_history, sql.ATTACH_HISTORY_SQL),
    "enrich_education": (jobs.run_enrich_education, sql.ENRICH_EDUCATION_SQL),
    "education_features": (jobs.run_education_features, sql.EDUCATION_FEATURES_SQL),
    "attach_education": (jobs.run_attach_education, sql.ATTACH_EDUCATION_SQL),
    "select_features": (jobs.run_select_features, sql.SELECT_FEATURES_SQL),
    "sanitize_numeric": (jobs.run_sanitize_numeric, sql.SANITIZE_NUMERIC_SQL),
    "column_medians": (jobs.run_column_medians, sql.COLUMN_MEDIANS_SQL),
    "impute_median": (jobs.run_impute_median, sql.IMPUTE_MEDIAN_SQL),
    "impute_train_medians": (jobs.run_impute_train_medians, sql.IMPUTE_TRAIN_MEDIANS_SQL),
    "job_features": (jobs.run_job_features, sql.JOB_FEATURES_SQL),
    "drop_blank_text": (jobs.run_drop_blank_text, sql.DROP_BLANK_TEXT_SQL),
    "filter_by_company_size": (jobs.run_filter_by_company_size, sql.FILTER_BY_COMPANY_SIZE_SQL),
    "company_filtered_features": (jobs.run_company_filtered_features, sql.COMPANY_FILTERED_FEATURES_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, root, folder_name, name):
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    run, statement = CASES[name]
    assert_same(run(spark, folder), folder, statement)
