"""Alert rules evaluated at every tick. A breached rule is pending, and fires after its hold duration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    max_by,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from holdfast.functions.columns import matching_condition_names, translate
from holdfast.functions.times import (
    MINUTE,
    TICK,
    ceil_timestamp,
    floor_timestamp,
    to_micros,
    require_whole_ticks,
    shift_timestamp,
)
from holdfast.operators.request_metrics import (
    error_ratio,
    latency_quantile,
    aggregate_by_window,
)
from holdfast.operators.series import (
    merge_contiguous_spans,
    with_adjacent_value,
    explode_ticks,
)
from holdfast.session import checkpointed
from holdfast.sources.metric_pages import ACCURACY_METRIC, DRIFT_METRIC


@dataclass(frozen=True, kw_only=True)
class AlertRule:
    """A rule breached by values strictly above ``threshold``, or strictly below it if ``is_floor``."""

    name: str
    threshold: float
    hold: timedelta
    severity: str = "warning"
    is_floor: bool = False

    def __post_init__(self) -> None:
        for setting in vars(self).values():
            if isinstance(setting, timedelta):
                require_whole_ticks(setting)

    def is_breached(self, value: Column) -> Column:
        return value < self.threshold if self.is_floor else value > self.threshold


@dataclass(frozen=True, kw_only=True)
class RequestRule(AlertRule):
    """A rule on a ``measure`` of the request aggregates in the ``window`` before each tick."""

    measure: Callable[[], Column]
    window: timedelta = 5 * MINUTE


@dataclass(frozen=True, kw_only=True)
class GaugeRule(AlertRule):
    """A rule on each series of ``metric``: its maximum over the trailing ``window`` if set, else its latest value."""

    metric: str
    window: timedelta | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.window and self.is_floor:
            raise ValueError("a rule on the peak of a window must be a ceiling")


HIGH_LATENCY = RequestRule(
    name="high_latency", measure=latency_quantile, threshold=0.5, hold=5 * MINUTE
)
HIGH_ERROR_RATE = RequestRule(
    name="high_error_rate",
    measure=error_ratio,
    threshold=0.05,
    hold=10 * MINUTE,
    severity="critical",
)
DATA_DRIFT = GaugeRule(
    name="data_drift",
    metric=DRIFT_METRIC,
    threshold=0.2,
    window=30 * MINUTE,
    hold=15 * MINUTE,
)
LOW_ACCURACY = GaugeRule(
    name="low_accuracy",
    metric=ACCURACY_METRIC,
    threshold=0.8,
    is_floor=True,
    hold=10 * MINUTE,
)

REQUEST_RULES = (HIGH_LATENCY, HIGH_ERROR_RATE)
GAUGE_RULES = (DATA_DRIFT, LOW_ACCURACY)

# A series' state at a tick, keyed by rule: the start of the open episode and the number of earlier ones that fired.
CHECKPOINT_MAP_TYPE = "map<string, struct<open_since: timestamp, fired_before: bigint>>"


def get_rule_setting(
    rules: Sequence[AlertRule], getter: Callable[[AlertRule], object]
) -> Column:
    """Look up a rule setting by the row's ``rule_name``."""
    return translate(col("rule_name"), {rule.name: getter(rule) for rule in rules})


def get_breached_rules(rules: Sequence[RequestRule]) -> Column:
    """Return the names of the rules breached by a row of window aggregates."""
    return matching_condition_names(
        {rule.name: rule.is_breached(rule.measure()) for rule in rules}
    )


def _state(tick: Column, pending_since: Column, firing_since: Column) -> Column:
    return (
        when(pending_since.isNull(), "inactive")
        .when(firing_since <= tick, "firing")
        .otherwise("pending")
    )


def _prior_fired_count() -> Column:
    return coalesce("mark.fired_before", lit(0))


def _build_episodes(
    runs: DataFrame, keys: Sequence[str], rules: Sequence[AlertRule]
) -> DataFrame:
    """Convert runs of breached ticks to episodes, which fire if they last for the rule's hold duration."""
    fires_at = timestamp_micros(
        unix_micros("first_tick")
        + get_rule_setting(rules, lambda rule: to_micros(rule.hold))
    )
    return runs.select(
        *keys,
        col("first_tick").alias("pending_since"),
        "rule_name",
        get_rule_setting(rules, lambda rule: rule.severity).alias("severity"),
        when(fires_at <= col("last_tick"), fires_at).alias("firing_since"),
        col("last_tick").alias("last_true"),
    )


def _get_breach_ticks(windows: DataFrame, rules: Sequence[RequestRule]) -> DataFrame:
    tick = col("tick")
    breached_rules = get_breached_rules(rules)
    return windows.select(
        explode(breached_rules).alias("rule_name"),
        tick.alias("first_tick"),
        tick.alias("last_tick"),
    )


def compute_request_episodes(
    steps: DataFrame, rules: Sequence[RequestRule] = REQUEST_RULES
) -> DataFrame:
    """Compute all alert episodes from per-step aggregates. A window with no requests breaches no rule."""
    spans = [
        _get_breach_ticks(
            aggregate_by_window(steps, window),
            [rule for rule in rules if rule.window == window],
        )
        for window in sorted({rule.window for rule in rules})
    ]
    return _build_episodes(
        merge_contiguous_spans(reduce(DataFrame.unionByName, spans), ["rule_name"]),
        [],
        rules,
    )


def with_alert_state(
    windows: DataFrame, rule: RequestRule, previous_states: DataFrame | None = None
) -> DataFrame:
    """Add the rule's ``state`` and ``active_since`` to window aggregates.

    ``previous_states`` is this function's result for the tick just before the first one, which
    lets an open episode continue without rereading its history.
    """
    spans = _get_breach_ticks(windows, [rule])
    if previous_states is not None:
        active_states = previous_states.filter(col("active_since").isNotNull())
        spans = spans.union(
            active_states.select(lit(rule.name), "active_since", "tick")
        )
    pending_since = col("pending_since")
    episodes = explode_ticks(
        _build_episodes(merge_contiguous_spans(spans, ["rule_name"]), [], [rule]),
        pending_since,
        col("last_true"),
    )
    return windows.join(episodes, "tick", "left").select(
        *windows.columns,
        _state(col("tick"), pending_since, col("firing_since")).alias("state"),
        pending_since.alias("active_since"),
    )


@dataclass(frozen=True)
class GaugeEvaluation:
    """Gauge rules evaluated from each series' first sample to its last.

    Ticks are never enumerated. ``readings`` has one row per series, rule and tick with a sample:
    the ``tested`` value, and the span of ticks over which the rule evaluates that value.

    ``resumed`` holds a checkpoint per series: the ``resumed_at`` tick and its ``marks`` from
    ``bookmarks``. With it, only samples from one window before that tick onward are needed.
    """

    readings: DataFrame
    keys: tuple[str, ...]
    rules: tuple[GaugeRule, ...]
    resumed: DataFrame | None = None

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        keys: Sequence[str],
        rules: Sequence[GaugeRule] = GAUGE_RULES,
        resumed: DataFrame | None = None,
    ) -> GaugeEvaluation:
        """Build an evaluation from ``samples`` with one ``value`` per ``ts`` and ``keys``, which include ``series``."""
        tick = col("first_tick")
        per_tick = samples.groupBy(
            *keys, ceil_timestamp(col("ts"), TICK).alias("first_tick")
        ).agg(
            F.max("value").alias("peak"),
            max_by("value", "ts").alias("latest"),
            F.max("ts").alias("ts"),
        )
        applicable_rules = matching_condition_names(
            {
                rule.name: substring_index("series", "{", 1) == rule.metric
                for rule in rules
            }
        )
        valid_until = coalesce(shift_timestamp(col("next_tick"), -TICK), tick)
        last_tick = get_rule_setting(
            rules,
            lambda rule: (
                shift_timestamp(tick, rule.window - TICK)
                if rule.window
                else valid_until
            ),
        )
        tested_value = get_rule_setting(
            rules, lambda rule: col("peak" if rule.window else "latest")
        )
        readings = (
            with_adjacent_value(
                per_tick, keys, "first_tick", "first_tick", "next_tick", following=True
            )
            .withColumn("rule_name", explode(applicable_rules))
            .select(
                *keys,
                "rule_name",
                "ts",
                tick,
                last_tick.alias("last_tick"),
                tested_value.alias("tested"),
            )
        )
        return cls(checkpointed(readings), tuple(keys), tuple(rules), resumed)

    def episodes(self) -> DataFrame:
        """Return one row per series, rule and contiguous run of breached ticks."""
        breaches = self.readings.filter(
            get_rule_setting(self.rules, lambda rule: rule.is_breached(col("tested")))
        )
        runs = self._until_final_tick(merge_contiguous_spans(breaches, self._alert_key))
        runs = runs.withColumn("last_tick", least("last_tick", "final_tick"))
        if self.resumed is not None:
            first_tick = col("first_tick")
            resumed_at = col("resumed_at")
            runs = self._with_mark(runs).filter(col("last_tick") >= resumed_at)
            runs = runs.withColumn(
                "first_tick",
                when(first_tick <= resumed_at, col("mark.open_since")).otherwise(
                    first_tick
                ),
            )
        return _build_episodes(runs, self.keys, self.rules)

    def bookmarks(self, interval: timedelta) -> DataFrame:
        """Return each series' checkpoint state (``marks``) at the ``ts`` of its first reading in each interval."""
        tick, ts = col("first_tick"), col("ts")
        readings = self._with_mark(self._until_final_tick(self.readings)).filter(
            tick >= coalesce("resumed_at", tick)
        )
        bucketed_readings = readings.withColumn(
            "slice", floor_timestamp(tick, interval)
        )
        checkpoint_ticks = bucketed_readings.groupBy(
            *self._alert_key, "mark", "slice"
        ).agg(F.min(tick).alias("ts"))
        timeline = checkpoint_ticks.unionByName(
            self.episodes().withColumn("ts", col("pending_since")),
            allowMissingColumns=True,
        )

        running_window = Window.partitionBy(*self._alert_key).orderBy(ts)
        latest_episode = F.max(
            struct("pending_since", "firing_since", "last_true")
        ).over(running_window)
        open_episode = when(latest_episode.last_true >= ts, latest_episode)
        fired_count = (
            _prior_fired_count()
            + count("firing_since").over(running_window)
            - open_episode.firing_since.isNotNull().cast("int")
        )
        state = struct(
            open_episode.pending_since.alias("open_since"),
            fired_count.alias("fired_before"),
        )
        states = timeline.withColumn("state", state).filter(col("slice").isNotNull())
        state_by_rule = map_from_entries(collect_list(struct("rule_name", "state")))
        return states.groupBy(*self.keys, ts).agg(state_by_rule.alias("marks"))

    def final_states(self) -> DataFrame:
        """Return the tested value, state and firing count of each series and rule at its last tick."""
        covers_final_tick = col("last_tick") >= col("final_tick")
        readings_and_episodes = self._until_final_tick(self.readings).unionByName(
            self.episodes(), allowMissingColumns=True
        )
        summaries = readings_and_episodes.groupBy(*self._alert_key).agg(
            F.max("final_tick").alias("last_tick"),
            F.max(when(covers_final_tick, col("tested"))).alias("value"),
            F.max("pending_since").alias("pending_since"),
            max_by("firing_since", "pending_since").alias("firing_since"),
            F.max("last_true").alias("last_true"),
            count("firing_since").alias("times_fired"),
        )
        active_since = when(col("last_true") == col("last_tick"), col("pending_since"))
        return self._with_mark(summaries).select(
            *self._alert_key,
            "last_tick",
            "value",
            _state(col("last_tick"), active_since, col("firing_since")).alias("state"),
            active_since.alias("active_since"),
            (_prior_fired_count() + col("times_fired")).alias("times_fired"),
        )

    @property
    def _alert_key(self) -> list[str]:
        return [*self.keys, "rule_name"]

    def _with_mark(self, df: DataFrame) -> DataFrame:
        """Add the series' ``resumed_at`` tick and the rule's checkpoint state (``mark``); null if not resuming."""
        if self.resumed is None:
            df = df.withColumns(
                {
                    "resumed_at": lit(None).cast("timestamp"),
                    "marks": lit(None).cast(CHECKPOINT_MAP_TYPE),
                }
            )
        else:
            df = df.join(self.resumed, list(self.keys))
        return df.withColumn("mark", col("marks")[col("rule_name")]).drop("marks")

    def _until_final_tick(self, spans: DataFrame) -> DataFrame:
        """Keep spans that start at or before their series' ``final_tick``. A series has at most one span per tick."""
        final_ticks = self.readings.groupBy(*self._alert_key).agg(
            floor_timestamp(F.max("ts"), TICK).alias("final_tick")
        )
        return spans.join(final_ticks, self._alert_key).filter(
            col("first_tick") <= col("final_tick")
        )
