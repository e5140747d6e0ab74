"""Dashboards and alert histories, backfilled from the request log and archived metric scrapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from holdfast.functions.times import TICK, shift_timestamp
from holdfast.operators import alerts
from holdfast.operators.page_metrics import (
    rank_endpoints,
    compute_endpoint_traffic,
    summarise_pages,
)
from holdfast.operators.request_metrics import build_dashboard_series, aggregate_by_step
from holdfast.operators.series import resample_to_ticks, with_trailing_max
from holdfast.session import resolve_output_dir
from holdfast.sources import metric_pages
from holdfast.sources.datasets import write_dataset
from holdfast.sources.metric_pages import (
    DRIFT_METRIC,
    MODEL_GAUGE_PATTERN,
    SERIES_KEY,
    build_series_pattern,
)
from holdfast.sources.result_tables import PeriodTable
from holdfast.sources.tables import read_deduplicated_log, read_table


def serving_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill throughput, error percentage and p95 latency, upserting into the dashboard table by tick."""
    series_df = build_dashboard_series(_read_request_steps(spark, data_dir))
    table = PeriodTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/dashboard",
        series_df.schema.toDDL(),
        "tick",
    )
    table.upsert(series_df, ["tick"])
    return table.read()


def request_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[alerts.RequestRule] = alerts.REQUEST_RULES,
) -> DataFrame:
    """Evaluate the latency and error-rate alert rules and write each episode's pending, firing and resolved times."""
    episodes_df = alerts.compute_request_episodes(
        _read_request_steps(spark, data_dir), rules
    ).select(
        "rule_name",
        "pending_since",
        "severity",
        "firing_since",
        shift_timestamp(col("last_true"), TICK).alias("resolved_at"),
    )
    return write_dataset(
        episodes_df, f"{resolve_output_dir(spark, output_dir)}/request_alerts"
    )


def gauge_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[alerts.GaugeRule] = alerts.GAUGE_RULES,
) -> DataFrame:
    """Evaluate the drift and accuracy alert rules for each instance and write the alert episodes."""
    samples_df = _read_metric_samples(
        spark, data_dir, build_series_pattern(rule.metric for rule in rules)
    )
    episodes_df = alerts.GaugeEvaluation.of(samples_df, SERIES_KEY, rules).episodes()
    return write_dataset(
        episodes_df, f"{resolve_output_dir(spark, output_dir)}/gauge_alerts"
    )


def rolling_max_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drift statistic per instance and feature over a trailing 30-minute window."""
    samples_df = _read_metric_samples(
        spark, data_dir, build_series_pattern([DRIFT_METRIC])
    ).withColumn("feature", split("series", '"')[1])
    max_drift_df = with_trailing_max(
        samples_df, ["instance_name", "feature"], alerts.DATA_DRIFT.window, "max_drift"
    )
    return max_drift_df.withColumnRenamed("value", "drift")


def gauge_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the model gauges to the tick interval, forward-filling values between samples."""
    return resample_to_ticks(
        _read_metric_samples(spark, data_dir, MODEL_GAUGE_PATTERN), SERIES_KEY
    )


def scrape_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request totals, success rate and memory usage for each scrape."""
    return summarise_pages(read_table(spark, data_dir, "metric_scrapes"))


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints by total successes and client errors, using each instance's latest scrape."""
    return rank_endpoints(read_table(spark, data_dir, "metric_scrapes"))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative request counters to hourly increases, accounting for counter resets."""
    traffic_df = compute_endpoint_traffic(read_table(spark, data_dir, "metric_scrapes"))
    return traffic_df.withColumnRenamed("period_start", "hour_start")


def _read_request_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_step(
        read_deduplicated_log(
            spark, data_dir, "request_log", "ts", "latency_s", "error_type"
        )
    )


def _read_metric_samples(
    spark: SparkSession, data_dir: str, series_pattern: str
) -> DataFrame:
    scrapes_df = read_table(spark, data_dir, "metric_scrapes")
    return metric_pages.deduplicate_samples(
        metric_pages.read_samples(scrapes_df, series_pattern)
    )
