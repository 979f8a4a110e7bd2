"""Report and baseline-metric jobs over the feature table.

The metric jobs score model rows with the tenure baseline
(``m / (m + 12)`` of the mean prior tenure), which needs no fitted model
and so gives the metrics an exactly checkable input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.operators import metrics as met
from staywise.operators import model as mdl
from staywise.operators import reports as rep
from staywise.plans.features import feature_rows, job_features_from_folder, model_rows
from staywise.workspace import materialize


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return job_features_from_folder(spark, folder)


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(_features(spark, folder))


def run_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.value_counts(feature_rows(spark, folder), "title")


def run_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_values(feature_rows(spark, folder), "title", 10)


def run_keep_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return rep.keep_top_values(feature_rows(spark, folder), "title", 10).select("id", "pos", "title", "retained")


def run_retention_by_top_value(spark: SparkSession, folder: str) -> DataFrame:
    return rep.retention_by_top_value(feature_rows(spark, folder), "title", "retained", 10)


def run_top_title_retention(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_value_retention(feature_rows(spark, folder), "title", "retained", 10)


def run_histogram_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return rep.histogram_by_label(_features(spark, folder))


def run_histogram_shared_edges(spark: SparkSession, folder: str) -> DataFrame:
    return rep.histogram_by_label(_features(spark, folder), shared_edges=True)


def run_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rep.correlation_matrix(_features(spark, folder))


def run_retention_by_prior_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """How the share of jobs kept a year varies with the number of earlier jobs."""
    return rep.retention_by_value(_features(spark, folder), "num_past_experience")


def run_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rep.label_distribution(model_rows(feature_rows(spark, folder)))


def run_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.class_weights(model_rows(feature_rows(spark, folder)))


def run_with_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.with_class_weights(model_rows(feature_rows(spark, folder))).select("id", "pos", "retained", "class_weight")


def run_split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.with_split(model_rows(feature_rows(spark, folder)), keys=("id", "pos")).select("id", "pos", "split")


def run_split_by_person(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.with_split(model_rows(feature_rows(spark, folder)), keys=("id",)).select("id", "pos", "split")


def _baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return met.with_tenure_prediction(_model_rows(spark, folder))


def run_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return met.confusion_matrix(_baseline_predictions(spark, folder))


def run_precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return met.precision_recall_f1(met.confusion_matrix(_baseline_predictions(spark, folder)))


def run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return met.accuracy(met.confusion_matrix(_baseline_predictions(spark, folder)))


def run_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    pred = materialize(_baseline_predictions(spark, folder).select("score", "retained"), "baseline_scores")
    return met.roc_auc_frame(spark, pred, "score", num_bins=1000)


def run_roc_auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    pred = materialize(_baseline_predictions(spark, folder).select("score", "retained"), "baseline_scores")
    return met.roc_auc_frame(spark, pred, "score", num_bins=0, with_counts=True)
