"""Operators that process many time series at once.

Windows are partitioned by series key and time bucket to mitigate skew, so a high-volume series
is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from holdfast.functions.times import (
    DAY,
    HOUR,
    TICK,
    ceil_timestamp,
    floor_timestamp,
    to_micros,
    shift_timestamp,
)


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the series' previous row, or next row if ``following``, regardless of the time gap.

    ``value_col`` must be non-null. Only the first and last row of each hour are needed to look
    across hour boundaries, so only those rows are repartitioned by series.
    """
    sort_order = desc(time_col) if following else asc(time_col)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(sort_order)
    lagged_df = df.withColumn(
        "_hour", floor_timestamp(col(time_col), HOUR)
    ).withColumns(
        {
            output_col: lag(value_col).over(hour_window),
            "_ends_hour": lead(time_col).over(hour_window).isNull(),
        }
    )
    is_boundary = col(output_col).isNull() | col("_ends_hour")
    cross_hour_lag = lag(value_col).over(Window.partitionBy(*keys).orderBy(sort_order))
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        output_col, coalesce(output_col, cross_hour_lag)
    )
    return (
        lagged_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_hour", "_ends_hour")
    )


def with_trailing_max(
    samples: DataFrame, keys: Sequence[str], window: timedelta, output_col: str
) -> DataFrame:
    """Return the samples (``keys``, ``ts``, ``value``) with the series' rolling maximum over (ts - window, ts].

    A sliding frame would rescan the window for every row. Instead, time is split into buckets one
    window long, and each sample also emits an expiry event in the next bucket at ts + window. The
    result is the greater of two running maxima within the bucket: a forward one over the samples
    so far, and a backward one over the upcoming expiry events.
    """
    ts = col("ts")
    value = col("value")
    is_expiry = col("is_expiry")
    events_df = samples.select(
        *keys, value, ts, explode(lit([False, True])).alias("is_expiry")
    )
    events_df = events_df.withColumn(
        "ts", when(is_expiry, shift_timestamp(ts, window)).otherwise(ts)
    )
    bucket_window = Window.partitionBy(*keys, "slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_max = F.max(when(~is_expiry, value)).over(bucket_window.orderBy(ts))
    unexpired_max = F.max(when(is_expiry, value)).over(
        bucket_window.orderBy(ts.desc(), is_expiry)
    )
    return (
        events_df.withColumn("slice", floor_timestamp(ts, window))
        .withColumn(output_col, greatest(running_max, unexpired_max))
        .filter(~is_expiry)
        .select(*keys, ts, value, output_col)
    )


def explode_ticks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per ``tick`` from ``first`` to ``last``, a day at a time to limit array size."""
    start = unix_micros(first)
    end = unix_micros(last)
    day_start = col("_day_start")
    ticks = sequence(
        day_start, least(day_start + (to_micros(DAY) - 1), end), lit(to_micros(TICK))
    )
    return (
        df.withColumn(
            "_day_start",
            explode(when(start <= end, sequence(start, end, lit(to_micros(DAY))))),
        )
        .withColumn("_tick", explode(ticks))
        .withColumn("tick", timestamp_micros("_tick"))
        .drop("_day_start", "_tick")
    )


def resample_to_ticks(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill each series' latest value to every tick between its first and last sample."""
    ts = col("ts")
    intervals_df = with_adjacent_value(
        samples, keys, "ts", "ts", "replaced_at", following=True
    )
    last_tick = coalesce(
        shift_timestamp(ceil_timestamp(col("replaced_at"), TICK), -TICK),
        floor_timestamp(ts, TICK),
    )
    return explode_ticks(intervals_df, ceil_timestamp(ts, TICK), last_tick).select(
        *keys, "tick", "value", ts.alias("sampled_at")
    )


def with_counter_increase(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each counter sample's ``increase`` since the previous sample.

    A decrease is treated as a counter reset (the process restarted from zero) and flagged in ``is_reset``.
    """
    value = col("value")
    previous = col("previous")
    is_reset = (value < previous).eqNullSafe(True)
    increase = when(is_reset, value).otherwise(value - coalesce(previous, value))
    lagged_df = with_adjacent_value(samples, keys, "ts", "value", "previous")
    return lagged_df.withColumns({"increase": increase, "is_reset": is_reset})


def merge_contiguous_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each series' adjacent or overlapping [``first_tick``, ``last_tick``] spans.

    Spans are merged within each hour first, which leaves at most 120 per hour for the per-series merge.
    """
    hourly_df = _merge_spans(
        spans.withColumn("_hour", floor_timestamp(col("first_tick"), HOUR)),
        [*keys, "_hour"],
    )
    return _merge_spans(hourly_df, keys)


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_tick = col("first_tick")
    span_window = Window.partitionBy(*keys).orderBy("first_tick", "last_tick")
    max_previous_end = F.max("last_tick").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_continues",
            (first_tick <= shift_timestamp(max_previous_end, TICK)).eqNullSafe(True),
        )
        .withColumn(
            "_run_start", F.max(when(~col("_continues"), first_tick)).over(span_window)
        )
        .groupBy(*keys, col("_run_start").alias("first_tick"))
        .agg(F.max("last_tick").alias("last_tick"))
    )
