"""A cascade of quality rules, ordered to minimise the evaluation cost per document.

The ordering follows Babu et al., "Adaptive ordering of pipelined stream filters" (2004). It affects only
how early evaluation short-circuits and which rule is reported, never whether a document is kept.
Everything runs as Spark SQL expressions, and applying a cascade requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, reflect, struct, when

from holdfast.functions.columns import matching_condition_names
from holdfast.functions.draws import SEED
from holdfast.llm.expressions import let, with_struct_fields
from holdfast.llm.quality_rules import DEFAULT_RULES, Measure

BoundMeasures = Mapping[Measure, Column]


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds spent per measure, and row counts per set of failed rules."""

    costs: Mapping[Measure, float]
    outcomes: Mapping[frozenset[str], int]

    @classmethod
    def of(cls, sample: DataFrame, rules: Sequence[Measure]) -> RuleProfile:
        """Evaluate every rule on every sampled row, timing each evaluation on the executor."""
        shared_deps = _get_shared_dependencies(rules)
        timed_measures = [*shared_deps, *rules]

        def profile_row(bindings: BoundMeasures) -> Column:
            timings = array(
                *[
                    _elapsed_nanos(_build_measure_expr(measure, bindings, afresh=True))
                    for measure in timed_measures
                ]
            )
            failed_rules = matching_condition_names(
                {rule.name: _build_measure_expr(rule, bindings) for rule in rules}
            )
            return struct(failed_rules.alias("failed"), timings.alias("runs"))

        profiled = sample.select(
            inline(array(_bind_measures(shared_deps, {}, profile_row)))
        )
        total_nanos = array(
            *[F.sum(col("runs")[i]) for i in range(len(timed_measures))]
        )
        groups = (
            profiled.groupBy("failed")
            .agg(count("*").alias("rows"), total_nanos.alias("spent"))
            .collect()
        )
        costs = {
            measure: 1 + sum(group.spent[i] for group in groups)
            for i, measure in enumerate(timed_measures)
        }
        return cls(costs, {frozenset(group.failed): group.rows for group in groups})

    def rejections_per_cost(
        self, rule: Measure, prior_rules: Collection[Measure]
    ) -> float:
        """Return rejections per unit cost, excluding rows rejected and measures computed by ``prior_rules``."""
        prior_names = {prior.name for prior in prior_rules}
        computed_deps = _get_shared_dependencies(prior_rules)
        num_rejected = sum(
            num_rows
            for failed, num_rows in self.outcomes.items()
            if rule.name in failed and not failed & prior_names
        )
        cost = sum(
            self.costs[measure]
            for measure in [rule, *_get_shared_dependencies([rule])]
            if measure not in computed_deps
        )
        # Smooth by 0.5 so that rules with no rejections are still ordered by cost.
        return (num_rejected + 0.5) / cost

    def best_order(self, rules: Sequence[Measure]) -> tuple[Measure, ...]:
        ordered: list[Measure] = []
        while remaining := [rule for rule in rules if rule not in ordered]:
            ordered.append(
                max(remaining, key=lambda rule: self.rejections_per_cost(rule, ordered))
            )
        return tuple(ordered)


@dataclass(frozen=True)
class RuleCascade:
    rules: Sequence[Measure] = DEFAULT_RULES

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Measure] = DEFAULT_RULES,
        sample_rows: int = 2_000,
    ) -> RuleCascade:
        """Order the rules by profiling about ``sample_rows`` rows. Ties (e.g. on empty input) keep the given order."""
        sample = docs.select("text").sample(
            min(1.0, sample_rows / max(1, docs.count())), seed=SEED
        )
        return cls(RuleProfile.of(sample, rules).best_order(rules))

    def judge(
        self, docs: DataFrame, report_measures: Sequence[Measure] = ()
    ) -> DataFrame:
        """Add a column for each of ``report_measures``, plus ``rejected_by`` (the first failing rule) and ``kept``.

        Reported measures are computed for every row and reused by the rules. A null or empty text
        has no words, so the default rules reject it as too short.
        """

        def build_result(bindings: BoundMeasures, reported: Column) -> Column:
            values = {measure: reported[measure.name] for measure in report_measures}
            columns = [value.alias(measure.name) for measure, value in values.items()]
            failing_rule = _first_failing_rule(self.rules, {**bindings, **values})
            return let(
                failing_rule,
                lambda rule_name: struct(
                    *columns,
                    rule_name.alias("rejected_by"),
                    rule_name.isNull().alias("kept"),
                ),
            )

        def evaluate_row(bindings: BoundMeasures) -> Column:
            values = struct(
                *[
                    _build_measure_expr(measure, bindings).alias(measure.name)
                    for measure in report_measures
                ]
            )
            return let(values, lambda reported: build_result(bindings, reported))

        return with_struct_fields(
            docs,
            _bind_measures(_get_shared_dependencies(report_measures), {}, evaluate_row),
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with the schema unchanged."""
        return docs.filter(_first_failing_rule(self.rules, {}).isNull())


def _first_failing_rule(rules: Sequence[Measure], bindings: BoundMeasures) -> Column:
    """Return the name of the first failing rule, or null if all pass.

    The conditions are nested so that a rule and its dependencies are evaluated only if all earlier rules pass.
    """
    if not rules:
        return lit(None).cast("string")
    first, *rest = rules
    return _bind_measures(
        _get_shared_dependencies([first]),
        bindings,
        lambda bound: when(_build_measure_expr(first, bound), first.name).otherwise(
            _first_failing_rule(rest, bound)
        ),
    )


def _get_shared_dependencies(measures: Iterable[Measure]) -> list[Measure]:
    """Return the transitive shared dependencies of ``measures`` in topological order."""
    dependencies = []
    for measure in measures:
        dependencies += [
            *_get_shared_dependencies(measure.inputs),
            *(dep for dep in measure.inputs if dep.shared),
        ]
    return list(dict.fromkeys(dependencies))


def _bind_measures(
    measures: Sequence[Measure],
    bindings: BoundMeasures,
    body: Callable[[BoundMeasures], Column],
) -> Column:
    """Bind each measure not already in ``bindings`` so it is evaluated once, then call ``body`` with all bindings."""
    for measure in measures:
        if measure not in bindings:
            return let(
                _build_measure_expr(measure, bindings),
                lambda value: _bind_measures(
                    measures, {**bindings, measure: value}, body
                ),
            )
    return body(bindings)


def _build_measure_expr(
    measure: Measure, bindings: BoundMeasures, afresh: bool = False
) -> Column:
    if measure in bindings and not afresh:
        return bindings[measure]
    return measure.formula(
        *[_build_measure_expr(dep, bindings) for dep in measure.inputs]
    )


def _elapsed_nanos(value: Column) -> Column:
    """Return the nanoseconds taken to evaluate ``value``. Relies on struct fields being evaluated in order."""

    def nano_time(name: str) -> Column:
        return (
            reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint").alias(name)
        )

    return let(
        struct(nano_time("began"), value.alias("value"), nano_time("ended")),
        lambda timing: timing.ended - timing.began,
    )
