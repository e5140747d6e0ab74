"""Per-tick health metrics for a prediction service: traffic, latency, drift, accuracy and alert states."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from holdfast.functions.columns import build_ddl_fields, union_by_name
from holdfast.functions.numbers import safe_divide
from holdfast.functions.times import DAY, TICK, floor_timestamp, shift_timestamp
from holdfast.operators.alerts import (
    DATA_DRIFT,
    HIGH_ERROR_RATE,
    HIGH_LATENCY,
    LOW_ACCURACY,
    GaugeRule,
    RequestRule,
    AlertRule,
)
from holdfast.operators.ordering import OrderedRows, Span, highest, total
from holdfast.operators.request_metrics import (
    BUCKET_COLUMNS,
    OUTCOME_COLUMNS,
    latency_quantile,
    sum_aggs,
)
from holdfast.telecom import CONTINUOUS_FEATURES

ACCURACY_COLUMNS = ("records", "correct")
COUNT_COLUMNS = OUTCOME_COLUMNS + BUCKET_COLUMNS + ACCURACY_COLUMNS


@dataclass(frozen=True)
class HealthRules:
    """Alert rules for a prediction service.

    A drift gauge keeps its value until the next request overwrites it, so a feature's drift is the
    maximum KS distance over the rule's window and the last request before that window. Accuracy is
    cumulative, and is 0 until the first label arrives.
    """

    features: Sequence[str] = CONTINUOUS_FEATURES
    latency: RequestRule = HIGH_LATENCY
    errors: RequestRule = HIGH_ERROR_RATE
    drift: GaugeRule = DATA_DRIFT
    accuracy: GaugeRule = LOW_ACCURACY

    def __post_init__(self) -> None:
        if self.latency.window != self.errors.window:
            raise ValueError("the latency and error rules must look at the same window")

    @property
    def alerts(self) -> dict[str, AlertRule]:
        request_rules = {rule.name: rule for rule in (self.latency, self.errors)}
        return (
            request_rules
            | dict.fromkeys(self._drifts, self.drift)
            | {self.accuracy.name: self.accuracy}
        )

    @property
    def reach(self) -> timedelta:
        """Lookback period: how long a request can affect alert states, other than through running totals and gauges."""
        return (
            max((rule.window or TICK) + rule.hold for rule in self.alerts.values())
            + TICK
        )

    @property
    def schema(self) -> str:
        return f"""tick timestamp, successes bigint, errors bigint, p95_s double, {build_ddl_fields(self._drifts, "double")},
            labelled_rows bigint, accuracy double, {build_ddl_fields((f"{name}_state" for name in self.alerts), "string")},
            notices array<struct<rule_name: string, severity: string, notice: string>>,
            carried struct<{", ".join(f"{name}: {kind}" for name, kind in self._carried.items())}>"""

    def evaluate(
        self,
        step_counts: DataFrame,
        gauges: DataFrame,
        ticks: range,
        previous_result: DataFrame,
    ) -> DataFrame:
        """Return one row of ``schema`` per tick (in epoch seconds), using only requests strictly before that tick.

        ``step_counts`` contains ``COUNT_COLUMNS``, and ``gauges`` contains ``peak_ks`` and ``last_ks`` per
        ``feature``. Both are keyed by ``ts``, the start of the step. ``previous_result`` may supply an
        existing result for the first tick in place of the preceding steps. In that case, alert states
        are only correct from ``reach`` after the first tick onwards.
        """
        cumulative = OrderedRows.of(
            self._per_tick(step_counts, gauges, ticks, previous_result), ["tick"]
        ).scan(
            labelled_rows=total(col("records")),
            correct_rows=total(col("correct")),
            **{
                f"{name}_set": highest(
                    _tag_with_tick(col(f"{name}_last")), Span.THROUGH
                )
                for name in self._drifts
            },
        )
        # Partition by day, including the end of the previous day in each partition as lookback.
        day_bounds = [
            unix_seconds(floor_timestamp(shift_timestamp(col("tick"), offset), DAY))
            for offset in (timedelta(0), self.reach)
        ]
        sliced = cumulative.rows.withColumn(
            "slice", explode(sequence(*day_bounds, lit(int(DAY.total_seconds()))))
        )
        return self._with_notices(
            self._with_states(self._with_measures(sliced))
        ).filter(col("slice") == day_bounds[0])

    @property
    def _drifts(self) -> dict[str, str]:
        return {f"{feature}_drift": feature for feature in self.features}

    @property
    def _carried(self) -> dict[str, str]:
        return dict.fromkeys(ACCURACY_COLUMNS, "bigint") | {
            f"{name}_last": "double" for name in self._drifts
        }

    def _per_tick(
        self,
        step_counts: DataFrame,
        gauges: DataFrame,
        ticks: range,
        previous_result: DataFrame,
    ) -> DataFrame:
        pivot_columns = {
            f"{name}_{stat}": when(col("feature") == feature, col(f"{stat}_ks"))
            for name, feature in self._drifts.items()
            for stat in ("peak", "last")
        }
        next_tick = shift_timestamp(col("ts"), TICK).alias("tick")
        time_spine = step_counts.sparkSession.range(ticks.start, ticks.stop, ticks.step)
        dfs = [
            time_spine.select(timestamp_seconds("id").alias("tick")),
            step_counts.select(next_tick, *COUNT_COLUMNS),
            gauges.withColumns(pivot_columns).select(next_tick, *pivot_columns),
            previous_result.select("tick", "carried.*"),
        ]
        per_tick = (
            union_by_name(dfs)
            .filter(unix_seconds("tick").between(ticks[0], ticks[-1]))
            .groupBy("tick")
        )
        return per_tick.agg(
            *sum_aggs(COUNT_COLUMNS),
            *[F.max(name).alias(name) for name in pivot_columns],
        ).fillna(0, list(COUNT_COLUMNS))

    def _with_measures(self, df: DataFrame) -> DataFrame:
        gauges = {name: col(f"{name}_set.value") for name in self._drifts}

        def max_drift(name: str) -> Column:
            before_window = lag(gauges[name], self.drift.window // TICK).over(
                _slice_window()
            )
            return greatest(
                F.max(f"{name}_peak").over(_last(self.drift.window)), before_window
            )

        state_fields = zip(
            self._carried,
            [col("labelled_rows"), col("correct_rows"), *gauges.values()],
            strict=True,
        )
        return df.withColumns(
            {
                name: F.sum(name).over(_last(self.errors.window))
                for name in OUTCOME_COLUMNS + BUCKET_COLUMNS
            }
            | {name: max_drift(name) for name in self._drifts}
            | {"accuracy": safe_divide(col("correct_rows"), col("labelled_rows"))}
            | {"carried": struct(*[value.alias(name) for name, value in state_fields])}
        ).withColumn("p95_s", latency_quantile())

    def _with_states(self, df: DataFrame) -> DataFrame:
        has_requests = col("successes") + col("errors") > 0
        metrics = {
            rule.name: when(has_requests, rule.measure())
            for rule in (self.latency, self.errors)
        }
        metrics |= {name: col(name) for name in self._drifts} | {
            self.accuracy.name: col("accuracy")
        }

        def alert_state(rule: AlertRule, value: Column) -> Column:
            is_breached = rule.is_breached(value).eqNullSafe(True)
            is_sustained = (
                count_if(is_breached).over(_last(rule.hold + TICK)) > rule.hold // TICK
            )
            return (
                when(is_sustained, "firing")
                .when(is_breached, "pending")
                .otherwise("inactive")
            )

        return df.withColumns(
            {
                f"{name}_state": alert_state(rule, metrics[name])
                for name, rule in self.alerts.items()
            }
        )

    def _with_notices(self, df: DataFrame) -> DataFrame:
        def build_notification(name: str, rule: AlertRule) -> Column:
            is_firing = col(f"{name}_state") == "firing"
            fields = struct(
                lit(name),
                lit(rule.severity),
                when(is_firing, "firing").otherwise("resolved"),
            )
            return when(
                is_firing != lag(is_firing, default=False).over(_slice_window()), fields
            )

        return df.withColumn(
            "notices",
            array_compact(
                array(*[build_notification(*alert) for alert in self.alerts.items()])
            ),
        )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("slice").orderBy("tick")


def _last(duration: timedelta) -> WindowSpec:
    return _slice_window().rowsBetween(1 - duration // TICK, Window.currentRow)


def _tag_with_tick(value: Column) -> Column:
    return when(value.isNotNull(), struct("tick", value.alias("value")))
