"""Sliding-window metrics over the request log, recomputed when late requests arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.columns import build_ddl_fields
from holdfast.functions.times import DAY, MINUTE, TICK
from holdfast.operators.alerts import HIGH_ERROR_RATE, RequestRule, with_alert_state
from holdfast.operators.request_metrics import (
    BUCKET_COLUMNS,
    OUTCOME_COLUMNS,
    error_ratio,
    latency_quantile,
    aggregate_by_step,
    aggregate_by_window,
)
from holdfast.streaming.base import StreamJob, deduplicate_stream


class SlidingWindowJob(StreamJob):
    """Keep per-step counts (``tallies``) in the state store and recompute the partitions affected by changed steps."""

    output_mode = "update"
    tallies: ClassVar[tuple[str, ...]]
    measures: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        window: timedelta,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, period)
        self.window = window
        self.steps = self.period_table(
            "steps", f"ts timestamp, {build_ddl_fields(self.tallies, 'bigint')}"
        )
        self.series = self.period_table(
            "series", f"tick timestamp, {self.measures}", "tick"
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        deduplicated = deduplicate_stream(
            requests, "request_id", "ts", "error_type", "latency_s"
        )
        return aggregate_by_step(deduplicated).select("ts", *self.tallies)

    def update(self, changed_steps: DataFrame, batch_id: int) -> None:
        self.steps.upsert(changed_steps, ["ts"], batch_id)
        self.series.replace(
            self.rebuild(self.series.periods_reached(changed_steps, self.window))
        )

    def result(self) -> DataFrame:
        return self.series.read()

    @abstractmethod
    def rebuild(self, partitions: Sequence[int]) -> DataFrame:
        """Compute the ``measures`` at every ``tick`` of the given partitions and of any that depend on them."""

    def windows_in(self, partitions: Sequence[int]) -> DataFrame:
        windows = aggregate_by_window(
            self.steps.read_leading_to(partitions, self.window), self.window
        )
        return windows.filter(self.series.partition().isin(partitions))


class Throughput(SlidingWindowJob):
    """Compute successful requests per second."""

    tallies = ("successes",)
    measures = "successes bigint, per_second double"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        window: timedelta = MINUTE,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, window, period)

    def rebuild(self, partitions: Sequence[int]) -> DataFrame:
        non_empty_windows = self.windows_in(partitions).filter(col("successes") > 0)
        return non_empty_windows.withColumn(
            "per_second", col("successes") / self.window.total_seconds()
        )


class TailLatency(SlidingWindowJob):
    """Compute p95 latency, interpolated from histogram buckets."""

    tallies = BUCKET_COLUMNS
    measures = "request_count bigint, p95_s double"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        window: timedelta = 5 * MINUTE,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, window, period)

    def rebuild(self, partitions: Sequence[int]) -> DataFrame:
        request_count = col(BUCKET_COLUMNS[-1])
        non_empty_windows = self.windows_in(partitions).filter(request_count > 0)
        return non_empty_windows.select(
            "tick",
            request_count.alias("request_count"),
            latency_quantile().alias("p95_s"),
        )


class ErrorAlert(SlidingWindowJob):
    """Compute the error ratio and its alert state at every tick."""

    tallies = OUTCOME_COLUMNS
    measures = "successes bigint, errors bigint, error_ratio double, state string, active_since timestamp"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rule: RequestRule = HIGH_ERROR_RATE,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, rule.window, period)
        self.rule = rule

    def rebuild(self, partitions: Sequence[int]) -> DataFrame:
        """Recompute from the earliest given partition onward, since a late request can split or merge alert episodes."""
        start = min(partitions)
        windows = aggregate_by_window(
            self.steps.read_span(start - int(self.window.total_seconds())), self.window
        )
        error_ratios = windows.filter(self.series.partition() >= start).withColumn(
            "error_ratio", error_ratio()
        )
        return with_alert_state(
            error_ratios,
            self.rule,
            self.series.read_span(start - TICK.seconds, start - 1),
        )
