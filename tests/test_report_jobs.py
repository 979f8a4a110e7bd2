"""Report and baseline-metric jobs against their expected-result SQL."""

import os

import pytest

from staywise.plans import report_sql as sql
from staywise.plans import reports as jobs
from tests.oracle import assert_same

CASES = {
    "value_counts": (jobs.run_value_counts, sql.VALUE_COUNTS_SQL),
    "top_values": (jobs.run_top_values, sql.TOP_VALUES_SQL),
    "keep_top_values": (jobs.run_keep_top_values, sql.KEEP_TOP_VALUES_SQL),
    "retention_by_top_value": (jobs.run_retention_by_top_value, sql.RETENTION_BY_TOP_VALUE_SQL),
    "top_title_retention": (jobs.run_top_title_retention, sql.TOP_TITLE_RETENTION_SQL),
    "histogram_by_label": (jobs.run_histogram_by_label, sql.HISTOGRAM_BY_LABEL_SQL),
    "histogram_shared_edges": (jobs.run_histogram_shared_edges, sql.HISTOGRAM_SHARED_EDGES_SQL),
    "correlation_matrix": (jobs.run_correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    "label_distribution": (jobs.run_label_distribution, sql.LABEL_DISTRIBUTION_SQL),
    "class_weights": (jobs.run_class_weights, sql.CLASS_WEIGHTS_SQL),
    "with_class_weights": (jobs.run_with_class_weights, sql.WITH_CLASS_WEIGHTS_SQL),
    "split_train_test": (jobs.run_split_train_test, sql.SPLIT_TRAIN_TEST_SQL),
    "split_by_person": (jobs.run_split_by_person, sql.SPLIT_BY_PERSON_SQL),
    "confusion_matrix": (jobs.run_confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    "precision_recall_f1": (jobs.run_precision_recall_f1, sql.PRECISION_RECALL_F1_SQL),
    "accuracy": (jobs.run_accuracy, sql.ACCURACY_SQL),
    "roc_auc_exact": (jobs.run_roc_auc_exact, sql.ROC_AUC_EXACT_SQL),
    "retention_by_prior_jobs": (jobs.run_retention_by_prior_jobs, sql.RETENTION_BY_PRIOR_JOBS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, root, folder_name, name):
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    run, statement = CASES[name]
    assert_same(run(spark, folder), folder, statement)


def test_downsampled_auc_is_close_to_exact(spark, sf001):
    approx = jobs.run_roc_auc(spark, sf001).first()["auc"]
    exact = jobs.run_roc_auc_exact(spark, sf001).first()["auc"]
    assert abs(approx - exact) < 0.005
