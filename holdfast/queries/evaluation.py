"""Evaluation metrics for served models, by version and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.times import utc_date, utc_week_start
from holdfast.operators import classification, prediction_metrics
from holdfast.sources.tables import read_deduplicated_log, read_table
from holdfast.telecom import LABEL


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled records by model version, actual class and predicted class."""
    return classification.build_confusion_matrix(
        _count_outcomes_by_version(spark, data_dir), ["model_version"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1 for each model version."""
    return classification.build_classification_report(
        _count_outcomes_by_version(spark, data_dir), ["model_version"]
    )


def performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily accuracy, precision and F1 with the first day to detect model degradation."""
    scored_df = _scored(spark, data_dir, "ts").withColumn(
        "score_date", utc_date(col("ts"))
    )
    counts_df = classification.count_outcomes(
        scored_df, "true_label", "prediction", ["score_date"]
    )
    daily_metrics_df = classification.compute_overall_metrics(
        classification.compute_class_metrics(counts_df, ["score_date"]), ["score_date"]
    )
    change_columns = {
        "accuracy_change": "accuracy",
        "precision_change": "weighted_precision",
        "f1_change": "weighted_f1",
    }
    return classification.with_change_from_first_period(
        daily_metrics_df.drop("weighted_recall"), "score_date", change_columns
    )


def version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions on requests, errors, latency, scored records and accuracy to evaluate a rollout."""
    requests_df = read_deduplicated_log(
        spark, data_dir, "request_log", "model_version", "latency_s", "error_type"
    )
    return prediction_metrics.build_version_scorecard(
        requests_df, _scored(spark, data_dir, "request_id")
    )


def routing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's weekly traffic share, mean latency and predicted churn rate."""
    production_df = read_table(spark, data_dir, "production_records").withColumn(
        "week_start", utc_week_start(col("ts"))
    )
    return prediction_metrics.summarise_outcomes_by_model(
        production_df, "week_start", LABEL
    )


def online_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the cumulative accuracy gauge after each labelled request."""
    return prediction_metrics.compute_online_accuracy(
        _scored(spark, data_dir, "request_id", "ts")
    )


def _scored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_deduplicated_log(
        spark, data_dir, "scored_log", "prediction", "true_label", *columns
    )


def _count_outcomes_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = _scored(spark, data_dir, "model_version")
    return classification.count_outcomes(
        scored_df, "true_label", "prediction", ["model_version"]
    )
