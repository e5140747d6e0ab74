"""Executor-side streaming helpers: per-batch pre-aggregation and an event-time clock that advances while idle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState


def reduced(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], **ways: str
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by ``keys``. ``ways`` maps columns to aggregate functions, such as ``n="sum"``."""
    for batch in batches:
        aggregated = (
            pa.table(batch)
            .group_by(list(keys), use_threads=False)
            .aggregate(list(ways.items()))
        )
        renamed = aggregated.select(
            [*keys, *map("_".join, ways.items())]
        ).rename_columns([*keys, *ways])
        yield from renamed.to_batches()


@dataclass(frozen=True)
class EventTimeClock:
    """Tracks a log's event time in microseconds: the latest event time plus the time since that row arrived.

    The clock stops at ``horizon`` past the latest event, and a timeout fires once per ``step`` until then. It runs
    ``speed`` times as fast as processing time, which Spark records per batch, so replays are deterministic.
    """

    horizon: int
    step: int
    speed: float

    def advance(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        processing_time = state.getCurrentProcessingTimeMs() * 1_000
        event_times = [
            int(ts)
            for pdf in batches
            for ts in (pdf["first"].min(), pdf["last"].max())
            if pd.notna(ts)
        ]
        if not event_times and not state.exists:
            return
        earliest, prev_latest, arrival_time, now = (
            state.get
            if state.exists
            else (min(event_times), min(event_times), processing_time, min(event_times))
        )
        earliest = min([earliest, *event_times])
        latest = max([prev_latest, *event_times])
        arrival_time = processing_time if latest > prev_latest else arrival_time
        now = max(
            now,
            latest
            + min(self.horizon, int((processing_time - arrival_time) * self.speed)),
        )
        state.update((earliest, latest, arrival_time, now))
        if now < latest + self.horizon:
            state.setTimeoutDuration(max(1, int(self.step / self.speed / 1_000)))
        yield pd.DataFrame(
            {
                "earliest": [earliest],
                "before": [prev_latest],
                "latest": [latest],
                "now": [now],
            }
        )
