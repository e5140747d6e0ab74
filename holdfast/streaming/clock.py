"""Heartbeats that advance event time while a stream is idle, so that alerts still fire during an outage."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from holdfast.functions.columns import build_ddl_fields
from holdfast.functions.times import TICK, to_micros
from holdfast.kernels.arrivals import EventTimeClock, reduced

_CLOCK_FIELDS = ("earliest", "before", "latest", "now")


def generate_heartbeats(
    stream_df: DataFrame, horizon: timedelta, speed: float = 1.0
) -> DataFrame:
    """Emit one row with a ``clock`` struct per non-empty batch, and one per idle tick up to ``horizon``.

    The clock is kept in the state store and driven by a processing-time timeout, so it survives restarts.
    A heartbeat's ``ts`` is the latest event time before this batch: any results still waiting on the clock
    derive from rows up to that time. A row with a null ``ts`` only triggers a read of the clock, once it
    has started. Each task sends only its minimum and maximum event time to the stateful operator.
    """
    event_time = unix_micros("ts")
    times_df = stream_df.select(
        lit("log").alias("source"), event_time.alias("first"), event_time.alias("last")
    )
    bounds_df = times_df.mapInArrow(
        partial(reduced, keys=["source"], first="min", last="max"),
        times_df.schema.toNullable(),
    )
    heartbeats_df = bounds_df.groupBy("source").applyInPandasWithState(
        partial(
            EventTimeClock.advance,
            EventTimeClock(to_micros(horizon), to_micros(TICK), speed),
        ),
        outputStructType=build_ddl_fields(_CLOCK_FIELDS, "bigint"),
        stateStructType=build_ddl_fields(
            ("earliest", "latest", "heard_at", "now"), "bigint"
        ),
        outputMode="append",
        timeoutConf="ProcessingTimeTimeout",
    )
    clock = struct(
        *[unix_seconds(timestamp_micros(name)).alias(name) for name in _CLOCK_FIELDS]
    )
    return heartbeats_df.select(
        timestamp_micros("before").alias("ts"), clock.alias("clock")
    )


def get_batch_clock(batch_df: DataFrame) -> Row:
    """Return a batch's heartbeat in epoch seconds.

    It holds the ``earliest`` and ``latest`` event times, the latest event time ``before`` this batch, and ``now``.
    """
    return batch_df.where(col("clock").isNotNull()).select("clock").collect()[0].clock
