"""End-to-end serving pipeline: one stream scores and logs raw API calls, and a second monitors that log.

Results are independent of the arrival order of calls, timings and baseline updates.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    max_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.columns import build_ddl_fields, union_by_name
from holdfast.functions.times import DAY, TICK, floor_timestamp
from holdfast.models.registry import ModelRegistry
from holdfast.operators.baseline_history import (
    compute_baseline_value_counts,
    with_effective_baseline,
)
from holdfast.operators.distributions import ks_per_sample
from holdfast.operators.request_metrics import bucket_count_aggs, sum_aggs
from holdfast.operators.service_health import (
    ACCURACY_COLUMNS,
    COUNT_COLUMNS,
    HealthRules,
)
from holdfast.plans.requests import BAD_INPUT, INFERENCE, OK
from holdfast.session import checkpointed, run_concurrently
from holdfast.sources.result_tables import AppendOnlyTable
from holdfast.streaming.base import StreamJob, deduplicate_stream
from holdfast.streaming.clock import get_batch_clock, generate_heartbeats
from holdfast.streaming.notices import SENT_LOG_SCHEMA, send_due_notifications
from holdfast.streaming.scoring import POSTED, CallScoring

_CALL_STRUCT_TYPE = "struct<ts: timestamp, payload_id: bigint>"
_GAUGES_SCHEMA = f"""ts timestamp, feature string, peak_ks double, last_ks double, last_measured {_CALL_STRUCT_TYPE},
    last_mean double, last_call {_CALL_STRUCT_TYPE}"""


class ServiceMetricsJob(StreamJob):
    """Maintain metrics and alerts over the call log, and write notifications to the ``sent`` log.

    * Calls and timings are matched in a stream-stream join. A call is counted immediately, and its
      latency is added when the timing arrives.
    * Each request is compared with the baseline in effect at its event time. A late baseline causes
      the requests between it and the next baseline to be recomputed, which retracts their old gauges.
    * ``ticks`` is projected past the latest call, assuming no further calls arrive. A heartbeat clock that
      advances while the stream is idle selects the current tick and emits notifications as they become due.
    """

    def __init__(
        self,
        calls: AppendOnlyTable,
        base_dir: str,
        rules: HealthRules = HealthRules(),
        period: timedelta = DAY,
        clock_speed: float = 1.0,
    ) -> None:
        super().__init__(calls.spark, base_dir, period)
        self.calls = calls
        self.rules = rules
        self.clock_speed = clock_speed
        self.steps = self.period_table(
            "steps", f"ts timestamp, {build_ddl_fields(COUNT_COLUMNS, 'bigint')}"
        )
        self.posts = self.period_table(
            "posts",
            "payload_id bigint, ts timestamp, samples map<string, array<double>>",
        )
        self.gauges = self.period_table("gauges", _GAUGES_SCHEMA)
        self.ticks = self.period_table("ticks", rules.schema, "tick")
        self.sent = self.journal("sent", SENT_LOG_SCHEMA)

    def prepare(self, calls: DataFrame, timings: DataFrame) -> DataFrame:
        successes = calls.filter(col("outcome") == OK).select("payload_id", "ts")
        latencies = successes.join(
            deduplicate_stream(timings, "payload_id", "latency_s"), "payload_id"
        )
        heartbeats = generate_heartbeats(
            union_by_name([calls, timings]), self.rules.reach, self.clock_speed
        )
        events = calls.select(
            "payload_id", "ts", "outcome", *ACCURACY_COLUMNS, "numbers", "samples"
        )
        return union_by_name([events, latencies, heartbeats])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        clock = get_batch_clock(batch_df)
        events = batch_df.filter(col("clock").isNull())
        start = self.steps.partitions_of(batch_df)[0]
        if not events.isEmpty():
            updates = [
                partial(self._tally, events, batch_id),
                partial(self._measure_drift, events, batch_id),
            ]
            run_concurrently(self.spark, updates)
            self._evaluate(start, clock)
        notifications = self.ticks.read_span(start).select(
            col("tick").alias("ts"), inline("notices")
        )
        send_due_notifications(
            notifications, unix_seconds("ts") >= start, clock.now, self.sent, batch_id
        )
        current_tick = self.ticks.read_span(clock.now - TICK.seconds + 1, clock.now)
        current_tick.drop("notices", "carried").write.parquet(
            f"{self.folder}/current", mode="overwrite"
        )

    def result(self) -> DataFrame:
        """Return every tick from the first call until the last call leaves the drift window."""
        (last_step,) = self.steps.read().agg(F.max(unix_seconds("ts"))).first()
        end = (last_step or 0) + self.rules.drift.window.total_seconds()
        return (
            self.ticks.read()
            .filter(unix_seconds("tick") <= end)
            .drop("notices", "carried")
        )

    def current(self) -> DataFrame:
        """Return the tick at the current clock time."""
        return self.spark.read.parquet(f"{self.folder}/current")

    def _tally(self, events: DataFrame, batch_id: int) -> None:
        outcome = col("outcome")
        step_counts = events.groupBy(floor_timestamp(col("ts"), TICK).alias("ts")).agg(
            count_if(outcome == OK).alias("successes"),
            count_if(outcome.isin(BAD_INPUT, INFERENCE)).alias("errors"),
            *bucket_count_aggs(col("latency_s")),
            *sum_aggs(ACCURACY_COLUMNS),
        )
        self.steps.add(step_counts, ["ts"], batch_id)

    def _measure_drift(self, events: DataFrame, batch_id: int) -> None:
        baselines = events.filter(col("outcome") == POSTED)
        stale_partitions = []
        requests = events.select("payload_id", "ts", "numbers")
        if not baselines.isEmpty():
            self.posts.upsert(baselines, ["payload_id"], batch_id)
            stale_partitions = self._periods_governed_by(baselines)
        is_stale = self.gauges.partition().isin(stale_partitions)
        if stale_partitions:
            requests = requests.filter(~is_stale).union(
                self.calls.read().filter(is_stale).select(*requests.columns)
            )
        requests = requests.filter(col("numbers").isNotNull())
        if not requests.isEmpty():
            new_gauges = checkpointed(
                _aggregate_gauges_per_step(self._distances(requests))
            )
            self.gauges.merge(
                new_gauges,
                lambda existing: _aggregate_gauges_per_step(
                    existing.filter(~is_stale).unionByName(new_gauges)
                ),
                batch_id,
            )

    def _periods_governed_by(self, baselines: DataFrame) -> list[int]:
        """Return the gauge partitions from the earliest of ``baselines`` to the next baseline after all of them."""
        min_ts, max_ts = baselines.agg(
            F.min(unix_seconds("ts")), F.max(unix_seconds("ts"))
        ).first()
        (superseded_at,) = (
            self.posts.read_span(max_ts + 1).agg(F.min(unix_seconds("ts"))).first()
        )
        return self.gauges.partitions_of(
            self.gauges.read_span(min_ts - TICK.seconds, superseded_at)
        )

    def _distances(self, requests: DataFrame) -> DataFrame:
        """Compute the mean of each numeric feature per request, and its KS distance if the effective baseline has it."""
        epoch_seconds = unix_seconds("ts")
        min_ts, max_ts = requests.agg(
            F.min(epoch_seconds), F.max(epoch_seconds)
        ).first()
        (effective_from,) = (
            self.posts.read()
            .filter(epoch_seconds < min_ts)
            .agg(F.max(epoch_seconds))
            .first()
        )
        baselines = self.posts.read_span(
            min_ts if effective_from is None else effective_from, max_ts
        )

        call = struct("ts", "payload_id").alias("call")
        record = explode("numbers").alias("record")
        records = with_effective_baseline(requests, baselines).select(
            call, "baseline_id", record
        )
        values = records.select(
            "call", "baseline_id", explode("record").alias("feature", "value")
        )
        # Wrap the ID in a struct for a null-safe join key: requests before the first baseline have a null ID.
        sample_counts, baseline_counts = (
            df.withColumn("baseline", struct("baseline_id"))
            for df in (
                values.groupBy(*values.columns).agg(count("*").alias("n")),
                compute_baseline_value_counts(baselines),
            )
        )
        return ks_per_sample(
            baseline_counts,
            checkpointed(sample_counts),
            "call",
            ["feature", "baseline"],
        ).select(
            floor_timestamp(col("call.ts"), TICK).alias("ts"),
            "feature",
            col("ks").alias("peak_ks"),
            col("ks").alias("last_ks"),
            when(col("ks").isNotNull(), col("call")).alias("last_measured"),
            col("sample_mean").alias("last_mean"),
            col("call").alias("last_call"),
        )

    def _evaluate(self, start: int, clock: Row) -> None:
        """Recompute ticks from partition ``start`` onward, resuming from a stored tick one lookback interval earlier."""
        lookback_s = int(self.rules.reach.total_seconds())
        step_s = TICK.seconds
        resumed_at = start - lookback_s
        ticks = range(
            max(resumed_at, clock.earliest // step_s * step_s + step_s),
            clock.latest + lookback_s + 1,
            step_s,
        )
        steps = self.steps.read_span(resumed_at)
        gauges = self.gauges.read_span(resumed_at)
        evaluated = self.rules.evaluate(
            steps, gauges, ticks, self.ticks.read_span(resumed_at, resumed_at)
        )
        self.ticks.replace(evaluated.filter(unix_seconds("tick") >= start))


class ServingMonitor:
    """Run a service's scoring and metrics streams, with their tables in the ``scoring`` and ``watch`` subdirectories."""

    def __init__(
        self, registry: ModelRegistry, base_dir: str, **metrics_kwargs
    ) -> None:
        self.scoring = CallScoring(registry, f"{base_dir}/scoring")
        self.watch = ServiceMetricsJob(
            self.scoring.calls, f"{base_dir}/watch", **metrics_kwargs
        )

    def start(
        self, calls: DataFrame, timings: DataFrame, every: str
    ) -> list[StreamingQuery]:
        scoring_query = self.scoring.start(calls, every=every)
        return [
            scoring_query,
            self.watch.start(self.scoring.calls.follow(), timings, every=every),
        ]

    def catch_up(self, calls: DataFrame, timings: DataFrame) -> DataFrame:
        """Process all available input and return the service health at every tick."""
        self.scoring.start(calls).awaitTermination()
        return self.watch.catch_up(self.scoring.calls.follow(), timings)


def _aggregate_gauges_per_step(gauges: DataFrame) -> DataFrame:
    """Aggregate gauges by step and feature. Duplicate requests do not affect the result."""
    return gauges.groupBy("ts", "feature").agg(
        *[
            F.max(name).alias(name)
            for name in ("peak_ks", "last_measured", "last_call")
        ],
        max_by("last_ks", "last_measured").alias("last_ks"),
        max_by("last_mean", "last_call").alias("last_mean"),
    )
