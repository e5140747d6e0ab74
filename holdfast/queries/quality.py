"""Data quality metrics and combined quality and drift reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.columns import union_with_source
from holdfast.functions.times import utc_week_start
from holdfast.operators.quality import (
    duplicate_groups,
    missing_cells,
    numeric_profile,
    quality_checks,
)
from holdfast.plans.reports import Reporter
from holdfast.session import resolve_output_dir, run_concurrently, create_small_df
from holdfast.sources.datasets import ReadResult, try_read_dataset
from holdfast.sources.tables import try_read_table, read_table
from holdfast.telecom import CATEGORY_COLUMNS, CONTINUOUS_FEATURES, FEATURES, KEY, LABEL

_PROFILED_TABLES = ("subscribers", "production_records")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, non-finite and empty cells in each column of the raw and production tables."""
    tables = {
        name: read_table(spark, data_dir, name).drop(KEY) for name in _PROFILED_TABLES
    }
    return union_with_source(
        {name: missing_cells(df, df.columns) for name, df in tables.items()},
        "table_name",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw and production tables: invalid values, range, quartiles, outliers."""
    tables = [read_table(spark, data_dir, name) for name in _PROFILED_TABLES]
    profiles = run_concurrently(
        spark, [partial(numeric_profile, df, CONTINUOUS_FEATURES) for df in tables]
    )
    return union_with_source(dict(zip(_PROFILED_TABLES, profiles)), "table_name")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate production records."""
    return duplicate_groups(
        read_table(spark, data_dir, "production_records"), [*FEATURES, LABEL], KEY, "ts"
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, limit: float = 0.01
) -> DataFrame:
    """Check each production week for missing cells, duplicates and out-of-range values, warning above ``limit``."""
    weekly_df = read_table(spark, data_dir, "production_records").withColumn(
        "week_start", utc_week_start(col("ts"))
    )
    baseline_df = read_table(spark, data_dir, "feature_baseline")
    return quality_checks(
        weekly_df,
        baseline_df,
        "week_start",
        [*FEATURES, LABEL],
        CONTINUOUS_FEATURES,
        limit,
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of row, column and missing cell counts for the production, baseline and subscriber tables."""
    reporter = Reporter(spark, resolve_output_dir(spark, output_dir))

    def build_report(name: str) -> dict:
        return {
            "table_name": name,
            **reporter.quality(try_read_table(spark, data_dir, name), name),
        }

    tables = ("production_records", "feature_baseline", "subscribers")
    schema = """table_name string, status string, reason string, num_rows bigint, num_columns int,
        missing_cells bigint, missing_share double"""
    return create_small_df(
        spark,
        run_concurrently(spark, [partial(build_report, name) for name in tables]),
        schema,
    )


def drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of drifted column and missing cell counts for the production table."""
    report = Reporter(spark, resolve_output_dir(spark, output_dir)).drift(
        try_read_table(spark, data_dir, "feature_baseline"),
        try_read_table(spark, data_dir, "production_records"),
    )
    schema = """status string, reason string, num_columns int, drifted_columns int, drift_share double,
        drift_detected boolean, missing_cells bigint, missing_share double"""
    return create_small_df(spark, [report], schema)


def cohort_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a drift report on raw columns, including categoricals, for tenure up to 12 months versus the rest."""
    raw_df = read_table(spark, data_dir, "subscribers")
    is_recent = (col("tenure") <= 12).eqNullSafe(True)
    columns = [*CATEGORY_COLUMNS, LABEL, "senior_citizen", "monthly_charges"]
    cohorts = [
        raw_df.filter(condition).select(*columns)
        for condition in (~is_recent, is_recent)
    ]
    reporter = Reporter(spark, resolve_output_dir(spark, output_dir))
    report = reporter.drift(*[ReadResult(df, df.count()) for df in cohorts])
    if report["status"] != "completed":
        raise RuntimeError(report["reason"])
    records = [
        report | column_result | {"distance": column_result["score"]}
        for column_result in report["columns"]
    ]
    schema = """column_name string, missing_cells bigint, distance double, statistic double, p_value double,
        drifted boolean, drift_share double, drift_detected boolean"""
    return create_small_df(spark, records, schema)


def monitoring_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the drift and quality summary and its alert, for current production data and for the no-data case."""
    base_dir = resolve_output_dir(spark, output_dir)
    baseline = try_read_table(spark, data_dir, "feature_baseline")
    inputs = {
        "current": try_read_table(spark, data_dir, "production_records"),
        "no_data": try_read_dataset(spark, f"{base_dir}/no_data/production"),
    }
    records = []
    for name, production in inputs.items():
        summary = Reporter(spark, f"{base_dir}/{name}").summary(baseline, production)
        drift = summary["drift_analysis"]
        quality = summary["data_quality"]
        statuses = {
            "run_name": name,
            "drift_status": drift["status"],
            "quality_status": quality["status"],
        }
        records.append(drift | quality | statuses | next(iter(summary["alerts"]), {}))
    schema = """run_name string, drift_status string, drift_share double, quality_status string, num_rows bigint,
        missing_cells bigint, severity string, alert_type string, message string"""
    return create_small_df(spark, records, schema)
