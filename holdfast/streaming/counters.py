"""Cumulative counters by model version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.columns import build_ddl_fields
from holdfast.operators.prediction_metrics import count_predictions
from holdfast.operators.request_metrics import (
    BUCKET_COLUMNS,
    unpivot_histogram,
    aggregate_latency_histogram,
    compute_request_counters,
)
from holdfast.streaming.base import SnapshotJob, deduplicate_stream


class RequestCounters(SnapshotJob):
    """Count successful requests by model version, and errors by model version and error type."""

    schema = "model_version string, metric string, error_type string, total bigint"

    def prepare(self, requests: DataFrame) -> DataFrame:
        return compute_request_counters(
            deduplicate_stream(requests, "request_id", "model_version", "error_type")
        )


class LatencyHistogram(SnapshotJob):
    """Maintain a cumulative latency histogram of successful requests per model version."""

    schema = f"model_version string, {build_ddl_fields(BUCKET_COLUMNS, 'bigint')}, latency_sum double"

    def prepare(self, requests: DataFrame) -> DataFrame:
        return aggregate_latency_histogram(
            deduplicate_stream(
                requests, "request_id", "model_version", "error_type", "latency_s"
            )
        )

    def result(self) -> DataFrame:
        return unpivot_histogram(super().result())


class PredictionCounts(SnapshotJob):
    """Count churn and non-churn predictions by model version."""

    schema = "model_version string, outcome string, total bigint"

    def prepare(self, scored: DataFrame) -> DataFrame:
        return count_predictions(
            deduplicate_stream(scored, "row_id", "model_version", "prediction")
        )
