"""Streaming jobs that compute current gauge values and alert states from scraped metric pages.

Both jobs order samples by event time, so duplicate and late pages need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, max_by, struct

from holdfast.functions.times import DAY, MINUTE, TICK, floor_timestamp, shift_timestamp
from holdfast.operators.alerts import (
    GAUGE_RULES,
    CHECKPOINT_MAP_TYPE,
    GaugeEvaluation,
    GaugeRule,
)
from holdfast.operators.skew import lookup_join
from holdfast.session import checkpointed, run_concurrently
from holdfast.sources.metric_pages import (
    MODEL_GAUGE_PATTERN,
    SERIES_KEY,
    read_samples,
    build_series_pattern,
)
from holdfast.sources.result_tables import BucketedTable
from holdfast.streaming.base import SnapshotJob, StreamJob

_SERIES_KEY_COLUMNS = list(SERIES_KEY)
_SERIES_KEY_DDL = "instance_name string, series string"
_STATE_SNAPSHOT_INTERVAL = 30 * MINUTE
_LOOKBACK_SECONDS = 4 * _STATE_SNAPSHOT_INTERVAL


class LatestGauges(SnapshotJob):
    """Track the latest sample of each model gauge. The state store holds one row per series."""

    schema = f"{_SERIES_KEY_DDL}, value double, sampled_at timestamp"

    def prepare(self, pages: DataFrame) -> DataFrame:
        latest_sample = F.max(struct("ts", "scrape_id", "line_no", "value")).alias(
            "newest"
        )
        latest_df = (
            read_samples(pages, MODEL_GAUGE_PATTERN)
            .groupBy(*SERIES_KEY)
            .agg(latest_sample)
        )
        return latest_df.select(
            *SERIES_KEY, "newest.value", col("newest.ts").alias("sampled_at")
        )


class GaugeAlerts(StreamJob):
    """Track the alert state of each series. A late page can split or merge any earlier alert episodes.

    The state of each series is snapshotted every 30 minutes, and evaluation resumes from the latest
    snapshot before the new samples. A series is fully replayed only if a late sample follows a gap of
    several hours. When an idle series resumes, the job reads its last active partitions and skips the gap.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: Sequence[GaugeRule] = GAUGE_RULES,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, base_dir, period)
        self.rules = rules
        self.window = max(rule.window or TICK for rule in rules)
        self.samples = self.period_table(
            "samples",
            f"{_SERIES_KEY_DDL}, ts timestamp, rank array<bigint>, value double",
        )
        snapshot_ddl = f"ts timestamp, marks {CHECKPOINT_MAP_TYPE}"
        self.bookmarks = self.period_table(
            "bookmarks", f"{_SERIES_KEY_DDL}, slot timestamp, {snapshot_ddl}", "slot"
        )

        def create_series_table(name: str, fields_ddl: str) -> BucketedTable:
            return BucketedTable(
                spark,
                f"{base_dir}/{name}",
                f"{_SERIES_KEY_DDL}, {fields_ddl}",
                F.hash("instance_name"),
            )

        self.lives = create_series_table(
            "lives", f"born timestamp, last_heard timestamp, {snapshot_ddl}"
        )
        state_ddl = "last_tick timestamp, value double, state string, active_since timestamp, times_fired bigint"
        self.states = create_series_table("states", f"rule_name string, {state_ddl}")

    def prepare(self, pages: DataFrame) -> DataFrame:
        samples = read_samples(
            pages, build_series_pattern(rule.metric for rule in self.rules)
        )
        return samples.select(
            *_SERIES_KEY_COLUMNS,
            "ts",
            array("scrape_id", "line_no").alias("rank"),
            "value",
        )

    def update(self, samples: DataFrame, batch_id: int) -> None:
        self.samples.merge(
            samples,
            lambda existing: _deduplicate_by_rank(existing.unionByName(samples)),
            batch_id,
        )
        resume_points = checkpointed(self._starts(samples))
        initial_states = resume_points.select(
            *_SERIES_KEY_COLUMNS, "resumed_at", "marks"
        )
        evaluation = GaugeEvaluation.of(
            self._samples_since(resume_points, samples),
            _SERIES_KEY_COLUMNS,
            self.rules,
            initial_states,
        )
        raw_snapshots = evaluation.bookmarks(_STATE_SNAPSHOT_INTERVAL)
        snapshots = checkpointed(
            raw_snapshots.withColumn(
                "slot", floor_timestamp(col("ts"), _STATE_SNAPSHOT_INTERVAL)
            )
        )
        series_metadata = resume_points.select(
            *_SERIES_KEY_COLUMNS,
            "born",
            greatest("last_heard", "heard").alias("last_heard"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.states.upsert(
                    checkpointed(evaluation.final_states()),
                    [*_SERIES_KEY_COLUMNS, "rule_name"],
                    batch_id,
                ),
                lambda: self.bookmarks.upsert(
                    snapshots, [*_SERIES_KEY_COLUMNS, "slot"], batch_id
                ),
                lambda: self.lives.upsert(
                    series_metadata.join(
                        _get_latest_snapshots(snapshots), _SERIES_KEY_COLUMNS, "left"
                    ),
                    _SERIES_KEY_COLUMNS,
                    batch_id,
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.states.read()

    def _starts(self, samples: DataFrame) -> DataFrame:
        """Return the first/last-seen times, resume tick (``resumed_at``) and saved state (``marks``) of each updated series."""
        changed_at = col("changed_at")
        series_metadata = self.lives.read()
        changed_series = samples.groupBy(*_SERIES_KEY_COLUMNS).agg(
            F.min("ts").alias("changed_at"), F.max("ts").alias("heard")
        )
        recent_partitions = self.bookmarks.periods_between(
            changed_series, shift_timestamp(changed_at, -_LOOKBACK_SECONDS), changed_at
        )
        snapshots = series_metadata.unionByName(
            self.bookmarks.read(recent_partitions), allowMissingColumns=True
        )
        first_seen = least("born", changed_at)
        return (
            changed_series.join(
                series_metadata.drop("ts", "marks"), _SERIES_KEY_COLUMNS, "left"
            )
            .join(
                _get_latest_snapshots(
                    snapshots.join(changed_series, _SERIES_KEY_COLUMNS).filter(
                        col("ts") < changed_at
                    )
                ),
                _SERIES_KEY_COLUMNS,
                "left",
            )
            .withColumns(
                {
                    "born": first_seen,
                    "resumed_at": coalesce("ts", shift_timestamp(first_seen, -TICK)),
                }
            )
        )

    def _samples_since(
        self, resume_points: DataFrame, new_samples: DataFrame
    ) -> DataFrame:
        lookback_start = shift_timestamp(col("resumed_at"), -self.window)
        partitions = self.samples.periods_between(
            resume_points, lookback_start, col("last_heard")
        )
        candidate_samples = self.samples.read(
            {*partitions, *self.samples.partitions_of(new_samples)}
        )
        matched_samples = lookup_join(
            candidate_samples,
            resume_points.select(*_SERIES_KEY_COLUMNS, "resumed_at"),
            _SERIES_KEY_COLUMNS,
            resume_points.count(),
        )
        return matched_samples.filter(col("ts") > lookback_start)


def _deduplicate_by_rank(samples: DataFrame) -> DataFrame:
    """Keep one sample per series and timestamp, choosing the highest scrape ID and then the highest line number."""
    return samples.groupBy(*_SERIES_KEY_COLUMNS, "ts").agg(
        F.max("rank").alias("rank"), max_by("value", "rank").alias("value")
    )


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*_SERIES_KEY_COLUMNS).agg(
        F.max("ts").alias("ts"), max_by("marks", "ts").alias("marks")
    )
