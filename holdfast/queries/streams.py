"""Streaming jobs that maintain serving metrics.

Each job processes all available input and returns its result table. When rerun with the same
``output_dir``, it processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import resolve_output_dir
from holdfast.sources.tables import read_table, read_table_stream
from holdfast.streaming.counters import (
    LatencyHistogram,
    PredictionCounts,
    RequestCounters,
)
from holdfast.streaming.gauges import GaugeAlerts, LatestGauges
from holdfast.streaming.late_requests import MinuteCounts
from holdfast.streaming.notices import AlertNotices
from holdfast.streaming.predictions import OnlineAccuracy, RequestDrift
from holdfast.streaming.windows import ErrorAlert, TailLatency, Throughput


def request_counters_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful requests by model version, and errors by model version and error type."""
    job = RequestCounters(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "request_log"))


def latency_histogram_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a cumulative latency histogram for each model version."""
    job = LatencyHistogram(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "request_log"))


def throughput_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute successful requests per second over a one-minute sliding window."""
    job = Throughput(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(
        read_table_stream(spark, data_dir, "request_log")
    ).withColumnRenamed("tick", "window_end")


def latency_p95_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute p95 latency over a five-minute sliding window."""
    job = TailLatency(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(
        read_table_stream(spark, data_dir, "request_log")
    ).withColumnRenamed("tick", "window_end")


def error_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the sliding-window error ratio and its alert state: inactive, pending or firing."""
    job = ErrorAlert(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "request_log"))


def alert_notices_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one notification each time the latency or error-rate alert fires or resolves."""
    job = AlertNotices(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "request_log"))


def late_request_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute live per-minute counts from on-time log entries, then backfill the late-arriving ones."""
    job = MinuteCounts(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(read_table_stream(spark, data_dir, "request_log"))
    job.backfill()
    return job.result()


def prediction_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count churn and no-churn predictions for each model version."""
    job = PredictionCounts(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "scored_log"))


def online_accuracy_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track cumulative accuracy over labelled requests by hour."""
    job = OnlineAccuracy(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "scored_log"))


def request_drift_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each request's feature means and Kolmogorov-Smirnov distances to the baseline."""
    job = RequestDrift(
        read_table(spark, data_dir, "feature_baseline"),
        resolve_output_dir(spark, output_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "scored_log"))


def latest_gauges_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest value of each instance's drift, mean and accuracy gauges."""
    job = LatestGauges(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "metric_scrapes"))


def gauge_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the current state of each instance's drift and accuracy alerts."""
    job = GaugeAlerts(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "metric_scrapes"))
