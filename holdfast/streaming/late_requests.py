"""Per-minute request counts that exclude late-arriving requests until a backfill merges them in."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from holdfast.functions.columns import union_with_source
from holdfast.functions.numbers import sum_if
from holdfast.functions.times import DAY, MINUTE, floor_timestamp, shift_timestamp
from holdfast.operators.request_metrics import (
    OUTCOME_COLUMNS,
    outcome_count_aggs,
    sum_aggs,
)
from holdfast.streaming.base import StreamJob, deduplicate_stream

_LIVE_COUNTS_SCHEMA = (
    "ts timestamp, model_version string, successes bigint, errors bigint"
)
_LATE_REQUESTS_SCHEMA = "request_id bigint, ts timestamp, logged_at timestamp, model_version string, error_type string"
_MINUTE_COUNTS_SCHEMA = """minute_start timestamp, model_version string, live_successes bigint, live_errors bigint,
    successes bigint, errors bigint, corrected boolean"""


class MinuteCounts(StreamJob):
    """Count requests logged within ``allowed_delay``, and store late requests separately for ``backfill``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        allowed_delay: timedelta = 10 * MINUTE,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, period)
        self.allowed_delay = allowed_delay
        self.live = self.period_table("live", _LIVE_COUNTS_SCHEMA)
        self.late = self.journal("late", _LATE_REQUESTS_SCHEMA)
        self.corrections = self.period_table("corrections", _LIVE_COUNTS_SCHEMA)
        self.corrected = self.period_table(
            "corrected", _MINUTE_COUNTS_SCHEMA, "minute_start"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(
            requests, "request_id", "ts", "logged_at", "model_version", "error_type"
        )

    def update(self, requests: DataFrame, batch_id: int) -> None:
        is_late = col("logged_at") > shift_timestamp(col("ts"), self.allowed_delay)
        self.late.append(requests.filter(is_late), batch_id)
        self.live.add(
            _count_per_minute(requests.filter(~is_late)),
            ["ts", "model_version"],
            batch_id,
        )

    def backfill(self, partitions: Collection[int] | None = None) -> None:
        """Merge late requests into the given partitions (all by default) and overwrite their ``corrected`` counts.

        Corrections are recomputed rather than incremented, so the backfill is idempotent.
        """
        partition_filter = (
            lit(True)
            if partitions is None
            else self.live.partition().isin(list(partitions))
        )
        self.corrections.replace(
            _count_per_minute(self.late.read().filter(partition_filter))
        )
        self.corrected.replace(self._counts(partitions))

    def result(self) -> DataFrame:
        return self._counts(None)

    def _counts(self, partitions: Collection[int] | None) -> DataFrame:
        counts = union_with_source(
            {
                "live": self.live.read(partitions),
                "late": self.corrections.read(partitions),
            },
            "origin",
        )
        is_live = col("origin") == "live"
        return counts.groupBy(col("ts").alias("minute_start"), "model_version").agg(
            *[
                sum_if(is_live, col(name)).alias(f"live_{name}")
                for name in OUTCOME_COLUMNS
            ],
            *sum_aggs(OUTCOME_COLUMNS),
            bool_or(~is_live).alias("corrected"),
        )


def _count_per_minute(requests: DataFrame) -> DataFrame:
    return requests.groupBy(
        floor_timestamp(col("ts"), MINUTE).alias("ts"), "model_version"
    ).agg(*outcome_count_aggs())
