"""Schemas and batch and streaming readers for the service's tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import create_small_df
from holdfast.sources import files
from holdfast.sources.datasets import (
    ReadResult,
    try_read_dataset,
    read_dataset_if_exists,
)
from holdfast.telecom import FEATURE_TYPES

FEATURE_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items()
)
_BASELINE_FEATURES_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in {**FEATURE_TYPES, "tenure": "int"}.items()
)

SCHEMAS = {
    "subscribers": """
        row_id bigint, customer_id string, gender string, senior_citizen int, partner string, dependents string,
        tenure int, phone_service string, multiple_lines string, internet_service string, online_security string,
        online_backup string, device_protection string, tech_support string, streaming_tv string,
        streaming_movies string, contract string, paperless_billing string, payment_method string,
        monthly_charges double, total_charges string, churn string""",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "feature_baseline": f"row_id bigint, {_BASELINE_FEATURES_DDL}, churn int",
    "production_records": f"""
        row_id bigint, ts timestamp, model_used string, latency_s double, {FEATURE_FIELDS_DDL}, churn int""",
    "survey_forms": """
        submission_id bigint, ts timestamp, full_name string, email string, tenure double, internet_service string,
        contract string, payment_method string, monthly_charges string, total_charges string, message string,
        paperless_billing boolean, no_internet_service boolean""",
    "api_payloads": "payload_id bigint, ts timestamp, endpoint string, body string",
    "payload_timings": "payload_id bigint, latency_s double",
    "request_log": """
        request_id bigint, ts timestamp, logged_at timestamp, endpoint string, model_version string,
        latency_s double, error_type string""",
    "scored_log": f"""
        row_id bigint, request_id bigint, ts timestamp, model_version string, {FEATURE_FIELDS_DDL},
        prediction int, true_label int""",
    "metric_scrapes": "scrape_id bigint, instance_name string, ts timestamp, body string",
    "training_runs": """
        run_id string, job_id bigint, registry_name string, job_kind string, deploy_stage string, candidate string,
        started_at timestamp, ended_at timestamp, fold_accuracy array<double>, test_accuracy double, test_f1 double,
        params array<struct<k: string, v: string>>, tags array<struct<k: string, v: string>>""",
    "accounts": "account_id bigint, username string, email string, phone string, user_role string",
    "account_changes": """
        change_id bigint, ts timestamp, change_type string, account_id bigint, username string, email string,
        phone string, user_role string, supplied array<string>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it has no data yet."""
    df = read_dataset_if_exists(spark, table_path(data_dir, name), SCHEMAS[name])
    return create_small_df(spark, [], SCHEMAS[name]) if df is None else df


def try_read_table(spark: SparkSession, data_dir: str, name: str) -> ReadResult:
    return try_read_dataset(spark, table_path(data_dir, name), SCHEMAS[name])


def read_deduplicated_log(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a log's ID column and the given columns (all by default), deduplicating redelivered rows.

    Redeliveries are exact duplicates, so only the selected columns are shuffled. The large ``body`` column
    is excluded from the deduplication key. The other columns are included, which allows predicate pushdown on them.
    """
    log_df = read_table(spark, data_dir, name)
    selected_df = log_df.select(log_df.columns[0], *columns) if columns else log_df
    return selected_df.dropDuplicates(
        [col_name for col_name in selected_df.columns if col_name != "body"]
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
