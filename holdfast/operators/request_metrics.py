"""Traffic, error and latency metrics of a request log.

Requests are pre-aggregated into additive counts per 15-second step. Sliding windows then explode
those few rows instead of the raw requests, and streaming jobs add each micro-batch's counts to them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from holdfast.functions.numbers import finite_or_null, safe_divide, sum_if
from holdfast.functions.times import (
    MINUTE,
    TICK,
    floor_timestamp,
    to_micros,
    require_whole_ticks,
    shift_timestamp,
)

# The upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)

OUTCOME_COLUMNS = ("successes", "errors")
BUCKET_COLUMNS = tuple(f"bucket_{index}" for index in range(len(LATENCY_BOUNDS)))


def is_success() -> Column:
    return col("error_type").isNull()


def success_latency() -> Column:
    """Return the request latency, or null if the request failed or its latency is not finite."""
    return when(is_success(), finite_or_null(col("latency_s")))


def outcome_count_aggs() -> list[Column]:
    return [
        count_if(is_success()).alias("successes"),
        F.count("error_type").alias("errors"),
    ]


def bucket_count_aggs(latency: Column | None = None) -> list[Column]:
    """Return cumulative histogram aggregates that count the finite latencies at or below each bound.

    ``latency`` defaults to the latency of successful requests.
    """
    latency = success_latency() if latency is None else finite_or_null(latency)
    return [
        count_if(latency <= bound).alias(name)
        for name, bound in zip(BUCKET_COLUMNS, LATENCY_BOUNDS)
    ]


def sum_aggs(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def aggregate_by_step(requests: DataFrame) -> DataFrame:
    """Aggregate outcome and latency bucket counts per step, with ``ts`` set to the start of the step."""
    return requests.groupBy(floor_timestamp(col("ts"), TICK).alias("ts")).agg(
        *outcome_count_aggs(), *bucket_count_aggs()
    )


def aggregate_by_window(
    steps: DataFrame, window: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Sum the step counts over the sliding window [tick - window, tick) for each ``tick`` with data in its window."""
    require_whole_ticks(window)
    tick_offsets = sequence(
        lit(to_micros(TICK)).cast("bigint"),
        lit(to_micros(window)),
        lit(to_micros(TICK)),
    )
    return (
        steps.withColumn("_ahead", explode(tick_offsets))
        .withColumn("tick", timestamp_micros(unix_micros("ts") + col("_ahead")))
        .groupBy("tick")
        .agg(
            *sum_aggs(
                [
                    name
                    for name in OUTCOME_COLUMNS + BUCKET_COLUMNS
                    if name in steps.columns
                ]
            ),
            *extra_aggs,
        )
    )


def error_ratio() -> Column:
    """Return the ratio of errors to successes for a non-empty window, or infinity if every request failed."""
    return safe_divide(col("errors"), col("successes"), math.inf)


def latency_quantile(quantile: float = 0.95) -> Column:
    """Estimate a latency quantile by linear interpolation within the first histogram bucket that reaches it.

    The result is capped at the last finite bound, and is null if no latencies were recorded.
    """
    fraction = Fraction(str(quantile))
    total_count = col(BUCKET_COLUMNS[-1])
    # Multiply before dividing to keep integer ranks exact, so a quantile on a bucket bound does not exceed it.
    rank = total_count * fraction.numerator / fraction.denominator
    result = when(total_count == 0, None)
    lower = 0.0
    lower_count = lit(0)
    for name, upper in zip(BUCKET_COLUMNS, LATENCY_BOUNDS[:-1]):
        count = col(name)
        result = result.when(
            count >= rank,
            upper - (upper - lower) * (count - rank) / (count - lower_count),
        )
        lower, lower_count = upper, count
    return result.otherwise(lower)


def build_dashboard_series(
    steps: DataFrame, window: timedelta = 5 * MINUTE, rate_window: timedelta = MINUTE
) -> DataFrame:
    """Compute outcome counts, error percentage and p95 latency over ``window`` for each tick.

    Throughput is the number of successes per second over ``rate_window``.
    """
    in_rate_window = col("tick") <= shift_timestamp(col("ts"), rate_window)
    return aggregate_by_window(
        steps, window, sum_if(in_rate_window, col("successes")).alias("recent")
    ).select(
        "tick",
        *OUTCOME_COLUMNS,
        (100 * error_ratio()).alias("error_percent"),
        (col("recent") / rate_window.total_seconds()).alias("throughput"),
        latency_quantile().alias("p95_s"),
    )


def compute_request_counters(requests: DataFrame) -> DataFrame:
    """Count successes by version (metric ``requests``) and failures by version and error type (metric ``errors``)."""
    return requests.groupBy(
        "model_version",
        when(is_success(), "requests").otherwise("errors").alias("metric"),
        coalesce("error_type", lit("")).alias("error_type"),
    ).agg(F.count("*").alias("total"))


def aggregate_latency_histogram(requests: DataFrame) -> DataFrame:
    """Aggregate bucket counts and ``latency_sum`` per version over successful requests with a finite latency."""
    timed_df = requests.filter(success_latency().isNotNull())
    return timed_df.groupBy("model_version").agg(
        *bucket_count_aggs(), F.sum("latency_s").alias("latency_sum")
    )


def unpivot_histogram(histogram_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``aggregate_latency_histogram`` to one row per version and upper bound."""
    buckets = [
        struct(lit(bound).alias("upper_bound"), col(name).alias("bucket_count"))
        for name, bound in zip(BUCKET_COLUMNS, LATENCY_BOUNDS)
    ]
    request_count = col(BUCKET_COLUMNS[-1]).alias("request_count")
    return histogram_df.select(
        "model_version", inline(array(*buckets)), request_count, "latency_sum"
    )
