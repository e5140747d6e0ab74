"""Parse raw exports, request payloads, forms and metric scrapes into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators.forms import extract_form_features
from holdfast.plans.preprocessing import ingest_export
from holdfast.plans.requests import explode_batch_requests, validate_single_requests
from holdfast.session import resolve_output_dir
from holdfast.sources.metric_pages import (
    COUNTER_LABELS,
    REQUEST_COUNTER_PATTERN,
    parse_counter_labels,
    read_samples,
)
from holdfast.sources.tables import read_deduplicated_log, read_table
from holdfast.telecom import FEATURE_TYPES, FEATURES


def ingest_billing_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse billing CSV lines into typed subscriber records and quarantine malformed lines."""
    return ingest_export(
        read_table(spark, data_dir, "export_lines"),
        resolve_output_dir(spark, output_dir),
    )


def explode_predict_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode batch requests into one row per record, separating the label from the features."""
    return explode_batch_requests(
        read_deduplicated_log(spark, data_dir, "api_payloads"),
        FEATURES,
        resolve_output_dir(spark, output_dir),
    )


def validate_single_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coerce single-record submissions to the model's schema and list the fields that fail validation."""
    return validate_single_requests(
        read_deduplicated_log(spark, data_dir, "api_payloads"),
        FEATURE_TYPES,
        resolve_output_dir(spark, output_dir),
    )


def form_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each web form and map its fields to the model's features."""
    return (
        extract_form_features(read_table(spark, data_dir, "survey_forms"))
        .drop("ts")
        .distinct()
    )


def parse_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract request counters and their handler, method and status labels from the metric scrapes."""
    samples_df = read_samples(
        read_deduplicated_log(spark, data_dir, "metric_scrapes"),
        REQUEST_COUNTER_PATTERN,
    )
    return samples_df.withColumns(parse_counter_labels(col("series"))).select(
        "scrape_id",
        "line_no",
        "instance_name",
        "ts",
        *COUNTER_LABELS,
        col("value").alias("request_count"),
    )
