"""Exactly-once paging notifications for alerts that fire or resolve."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from holdfast.functions.columns import build_ddl_fields, melt
from holdfast.functions.times import DAY, TICK, shift_timestamp
from holdfast.operators.alerts import (
    REQUEST_RULES,
    RequestRule,
    compute_request_episodes,
)
from holdfast.operators.request_metrics import (
    BUCKET_COLUMNS,
    OUTCOME_COLUMNS,
    aggregate_by_step,
)
from holdfast.session import checkpointed
from holdfast.sources.result_tables import AppendOnlyTable
from holdfast.streaming.base import StreamJob, deduplicate_stream
from holdfast.streaming.clock import get_batch_clock, generate_heartbeats

NOTIFICATION_COLUMNS = ("ts", "rule_name", "severity", "notice")
SENT_LOG_SCHEMA = (
    f"ts timestamp, {build_ddl_fields(NOTIFICATION_COLUMNS[1:], 'string')}, change int"
)


def send_due_notifications(
    notifications: DataFrame,
    time_filter: Column,
    now: int,
    sent_log: AppendOnlyTable,
    batch_id: int,
) -> None:
    """Reconcile ``sent_log`` with ``notifications``, which must be complete for the times matching ``time_filter``.

    Each notification is appended once, with a ``change`` of 1, when it becomes due. If late data
    invalidates it, it is retracted with a ``change`` of -1.
    """
    due = notifications.filter(unix_seconds("ts") <= now).select(
        *NOTIFICATION_COLUMNS, lit(1).alias("change")
    )
    deltas = due.union(
        sent_log.read().select(*NOTIFICATION_COLUMNS, -col("change"))
    ).filter(time_filter)
    changes = checkpointed(
        deltas.groupBy(*NOTIFICATION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    if not changes.isEmpty():
        sent_log.append(changes, batch_id)


class AlertNotices(StreamJob):
    """Emit a notification for each tick at which a request rule starts or stops firing.

    A pager consumes the ``sent`` log. With a processing-time trigger, the clock advances even without
    requests, so alerts also fire and resolve during an outage. For replays, ``clock_speed`` is the
    log's delivery speed relative to real time. Late requests are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: Sequence[RequestRule] = REQUEST_RULES,
        period: timedelta = DAY,
        clock_speed: float = 1.0,
    ) -> None:
        super().__init__(spark, base_dir, period)
        self.rules, self.clock_speed = rules, clock_speed
        # A notification depends only on the requests within this lookback interval.
        self.reach = max(rule.window + rule.hold for rule in rules) + TICK
        self.steps = self.period_table(
            "steps",
            f"ts timestamp, {build_ddl_fields(OUTCOME_COLUMNS + BUCKET_COLUMNS, 'bigint')}",
        )
        self.sent = self.journal("sent", SENT_LOG_SCHEMA)

    def prepare(self, requests: DataFrame) -> DataFrame:
        heartbeats = generate_heartbeats(
            requests, max(rule.window for rule in self.rules) + TICK, self.clock_speed
        )
        deduplicated = deduplicate_stream(
            requests, "request_id", "ts", "error_type", "latency_s"
        )
        return deduplicated.unionByName(heartbeats, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = batch_df.filter(col("clock").isNull())
        if not requests.isEmpty():
            self.steps.add(aggregate_by_step(requests), ["ts"], batch_id)
        partitions = self.steps.periods_reached(batch_df, self.reach)
        notifications = self._notices(
            self.steps.read_leading_to(partitions, self.reach)
        )
        send_due_notifications(
            notifications,
            self.steps.partition().isin(partitions),
            get_batch_clock(batch_df).now,
            self.sent,
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all unretracted notifications, including those that will become due if no more requests arrive."""
        return self._notices(self.steps.read())

    def _notices(self, steps: DataFrame) -> DataFrame:
        fired_episodes = compute_request_episodes(steps, self.rules).dropna(
            subset="firing_since"
        )
        transition_times = {
            "firing": col("firing_since"),
            "resolved": shift_timestamp(col("last_true"), TICK),
        }
        return melt(
            fired_episodes, transition_times, ["rule_name", "severity"], "notice", "ts"
        ).select(*NOTIFICATION_COLUMNS)
