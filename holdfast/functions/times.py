"""UTC date arithmetic and timestamp rounding that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Dashboards and alert rules are evaluated at every multiple of this interval, called a tick.
TICK = timedelta(seconds=15)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def ceil_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(interval)))
    )


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        (unix_micros(floor_timestamp(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def require_whole_ticks(duration: timedelta) -> None:
    if duration < timedelta(0) or duration % TICK:
        raise ValueError(
            f"{duration} is not a whole number of {TICK.seconds}-second ticks"
        )
