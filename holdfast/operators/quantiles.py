"""Exact and approximate quantiles of many columns at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, percentile_approx

from holdfast.functions.columns import melt, named
from holdfast.functions.numbers import is_finite
from holdfast.operators.ordering import OrderedRows, Span, total


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one row per ``feature`` and finite ``value``, casting booleans to 0 and 1."""
    return melt(
        df, {name: named(name).cast("double") for name in features}, id_columns
    ).filter(is_finite(col("value")))


def compute_value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each finite value of each feature.

    Repeated values are partially aggregated before the shuffle.
    """
    return (
        unpivot_finite_values(df, features, by)
        .groupBy(*by, "feature", "value")
        .agg(count("*").alias("n"))
    )


@dataclass(frozen=True)
class Quantiles:
    """Evenly spaced quantiles of ``size`` values, with the number of values strictly below each."""

    cuts: list[float]
    below: list[int]
    size: int


def compute_exact_quantiles(
    counts_df: DataFrame, num_bins: int
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles at 0, 1/num_bins, ..., 1 for each feature that has values.

    Spark's ``percentile`` holds all of a feature's distinct values in one buffer. This instead
    ranks the value counts on the executors and collects only the two values around each quantile.
    """
    cumulative_counts = OrderedRows.of(counts_df, ["value"], by=["feature"]).scan(
        below=total(col("n"), Span.BEFORE), size=total(col("n"), Span.ALL)
    )
    rank_expr = f"part * (size - 1) div {num_bins}"
    is_quantile_neighbour = f"exists(sequence(0, {num_bins}), part -> {rank_expr} BETWEEN below - 1 AND below + n - 1)"
    rows_by_feature = defaultdict(list)
    for row in cumulative_counts.rows.filter(is_quantile_neighbour).collect():
        rows_by_feature[row.feature].append(row)
    return {
        feature: _interpolate_quantiles(rows, num_bins)
        for feature, rows in rows_by_feature.items()
    }


def _interpolate_quantiles(rows: list[Row], num_bins: int) -> Quantiles:
    def get_row_at_rank(rank: int) -> Row:
        return next(row for row in rows if row.below <= rank < row.below + row.n)

    size, cuts, counts_below = rows[0].size, [], []
    for index in range(num_bins + 1):
        rank, remainder = divmod(index * (size - 1), num_bins)
        lower = get_row_at_rank(rank)
        cut = (
            lower.value
            + (get_row_at_rank(rank + 1).value - lower.value) * (remainder / num_bins)
            if remainder
            else lower.value
        )
        cuts.append(cut)
        counts_below.append(lower.below + (lower.n if cut > lower.value else 0))
    return Quantiles(cuts, counts_below, size)


def compute_approx_quantiles(
    values_df: DataFrame, by: Sequence[str], num_bins: int = 10, accuracy: int = 5_000
) -> DataFrame:
    """Compute each group's ``value_count`` and quantile ``cuts``, including the exact minimum and maximum.

    The inner quantiles come from mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    inner_cuts = percentile_approx(
        "value", [index / num_bins for index in range(1, num_bins)], accuracy
    )
    return values_df.groupBy(*by).agg(
        count("value").alias("value_count"),
        concat(array(F.min("value")), inner_cuts, array(F.max("value"))).alias("cuts"),
    )
