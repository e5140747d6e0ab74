"""Traffic and memory summaries of archived metric pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from holdfast.functions.numbers import sum_if
from holdfast.functions.times import HOUR, floor_timestamp
from holdfast.operators.ordering import with_global_row_number
from holdfast.operators.series import with_counter_increase
from holdfast.sources.metric_pages import (
    COUNTER_LABELS,
    REQUEST_COUNTER_PATTERN,
    RESIDENT_MEMORY_METRIC,
    SERIES_KEY,
    parse_counter_labels,
    is_valid_sample,
    parse_series,
    parse_sample_value,
    deduplicate_samples,
    page_lines,
    read_samples,
)

MEMORY_CAPACITY_BYTES = 2_622_000_000


def _extract_sample_lines(series_pattern: str) -> Column:
    return F.filter(
        page_lines(col("body")), lambda line: is_valid_sample(line, series_pattern)
    )


def summarise_pages(
    pages: DataFrame, capacity_bytes: int = MEMORY_CAPACITY_BYTES
) -> DataFrame:
    """Compute each page's 2xx and 4xx totals, success rate and memory usage without shuffling page bodies."""

    def sum_requests(status: str) -> Column:
        lines = F.filter(
            "counters", lambda line: line.contains(f'",status="{status}"}} ')
        )
        return coalesce(
            aggregate(
                lines, lit(0.0), lambda acc, line: acc + parse_sample_value(line)
            ),
            lit(0.0),
        )

    page_columns = ("scrape_id", "instance_name", "ts")
    metrics_df = pages.withColumn(
        "counters", _extract_sample_lines(REQUEST_COUNTER_PATTERN)
    ).select(
        *page_columns,
        sum_requests("2xx").alias("successful"),
        sum_requests("4xx").alias("client_errors"),
        coalesce(
            parse_sample_value(get(_extract_sample_lines(RESIDENT_MEMORY_METRIC), 0)),
            lit(0.0),
        ).alias("memory"),
    )
    successful = col("successful")
    memory = col("memory")
    total_requests = successful + col("client_errors")
    return metrics_df.distinct().select(
        *page_columns,
        "successful",
        "client_errors",
        total_requests.alias("total"),
        when(total_requests > 0, F.round(100 * successful / total_requests, 1))
        .otherwise(0.0)
        .alias("success_percent"),
        F.round(memory / 2**20, 1).alias("memory_mib"),
        F.round(100 * memory / capacity_bytes, 1).alias("memory_percent"),
    )


def rank_endpoints(pages: DataFrame) -> DataFrame:
    """Rank endpoints by request count.

    Counters are cumulative, so only each instance's latest page that contains counters is used.
    """
    counters, line, status, value = map(col, ("counters", "line", "status", "value"))
    recency_key = when(array_size(counters) > 0, struct("ts", "scrape_id"))
    latest_df = (
        pages.withColumn("counters", _extract_sample_lines(REQUEST_COUNTER_PATTERN))
        .groupBy("instance_name")
        .agg(max_by(counters, recency_key).alias("counters"))
    )
    per_endpoint_df = (
        latest_df.select(
            "instance_name", posexplode(counters).alias("line_index", "line")
        )
        .groupBy("instance_name", parse_series(line).alias("series"))
        .agg(max_by(parse_sample_value(line), "line_index").alias("value"))
        .withColumns(parse_counter_labels(col("series")))
        .groupBy("handler", "method")
        .agg(
            sum_if(status == "2xx", value).alias("successes"),
            sum_if(status == "4xx", value).alias("errors"),
        )
        .withColumn("total", col("successes") + col("errors"))
    )
    ranked_df = with_global_row_number(
        per_endpoint_df, [desc("total"), "handler", "method"]
    )
    return ranked_df.withColumn("position", col("position").cast("int"))


def compute_endpoint_traffic(pages: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Sum request counter increases across all instances by period, endpoint and status."""
    increases_df = with_counter_increase(
        deduplicate_samples(read_samples(pages, REQUEST_COUNTER_PATTERN)), SERIES_KEY
    )
    totals_df = increases_df.groupBy(
        floor_timestamp(col("ts"), period).alias("period_start"), "series"
    ).agg(F.sum("increase").alias("increase"), count_if("is_reset").alias("resets"))
    return totals_df.withColumns(parse_counter_labels(col("series"))).select(
        "period_start",
        *COUNTER_LABELS,
        "increase",
        "resets",
        (col("increase") / period.total_seconds()).alias("per_second"),
    )
