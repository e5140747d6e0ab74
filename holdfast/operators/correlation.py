"""Pearson correlations for selected column pairs, computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.columns import melt, named, union_with_source
from holdfast.functions.numbers import finite_or_null
from holdfast.session import create_small_df


def compute_correlations(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` for each group and named column ``pair``.

    Only rows where both values are finite are used; the ``pairs`` output column counts them.
    The correlation is null if either column is constant over those rows. This is checked with
    min and max, since merging partial variances can leave floating-point error instead of zero.
    """
    input_cols = dict.fromkeys(name for pair in pairs.values() for name in pair)
    numeric_df = df.select(
        *by, *[finite_or_null(named(name)).alias(name) for name in input_cols]
    )
    pair_structs = {
        pair_name: struct(named(a).alias("x"), named(b).alias("y"))
        for pair_name, (a, b) in pairs.items()
    }
    x, y = col("point.x"), col("point.y")

    def is_non_constant(value: Column, other: Column) -> Column:
        paired_value = when(other.isNotNull(), value)
        return F.min(paired_value) < F.max(paired_value)

    pearson = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))
    return (
        melt(numeric_df, pair_structs, by, "pair", "point")
        .groupBy(*by, "pair")
        .agg(
            regr_count(y, x).alias("pairs"),
            when(is_non_constant(x, y) & is_non_constant(y, x), pearson).alias(
                "correlation"
            ),
        )
        .withColumn("correlation", finite_or_null(col("correlation")))
    )


def compute_correlation_changes(
    baseline_df: DataFrame, production_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the change in correlation from baseline to production for every column pair."""
    pairs = {
        str(index): pair for index, pair in enumerate(combinations(sorted(columns), 2))
    }
    double_cols = [named(name).cast("double") for name in columns]
    sources = {
        "baseline_corr": baseline_df.select(*double_cols),
        "production_corr": production_df.select(*double_cols),
    }
    correlations_df = (
        compute_correlations(union_with_source(sources, "_side"), pairs, by=["_side"])
        .groupBy("pair")
        .agg(
            *[
                F.max(when(col("_side") == source, col("correlation"))).alias(source)
                for source in sources
            ]
        )
    )
    pair_records = [
        {"pair": pair, "column_a": a, "column_b": b} for pair, (a, b) in pairs.items()
    ]
    return (
        create_small_df(
            baseline_df.sparkSession,
            pair_records,
            "pair string, column_a string, column_b string",
        )
        .join(broadcast(correlations_df), "pair", "left")
        .select("column_a", "column_b", *sources)
        .withColumn("corr_change", col("production_corr") - col("baseline_corr"))
    )


def compute_label_correlations(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the absolute correlation of each numeric column and each ``COLUMN=LEVEL`` with a 0/1 label."""
    labelled_df = df.filter(col(label_col).isNotNull())
    # An all-null row affects no statistic, but keeps the numeric columns in the output when the input is empty.
    padded_df = labelled_df.union(
        create_small_df(df.sparkSession, [{}], df.schema.toNullable())
    )
    numeric_corr_df = compute_correlations(
        padded_df, {name: (name, label_col) for name in numeric_cols}
    ).select(
        col("pair").alias("feature"), "pairs", F.abs("correlation").alias("strength")
    )
    level_corr_df = compute_level_correlations(
        df, label_col, {name: named(name) for name in categorical_cols}
    )
    feature = concat_ws("=", "column_name", "level").alias("feature")
    return numeric_corr_df.unionByName(
        level_corr_df.select(feature, "pairs", "strength")
    )


def compute_level_correlations(
    df: DataFrame, label_col: str, categorical_cols: Mapping[str, Column]
) -> DataFrame:
    """Compute the absolute correlation of each ``column_name`` and ``level`` with a numeric label.

    The ``pairs`` output column counts the rows used. Correlations are derived from grouped sums
    without pivoting levels into columns, so any cardinality is supported.
    """
    y = col("_label")
    labelled_df = df.withColumn("_label", finite_or_null(named(label_col))).filter(
        y.isNotNull()
    )
    row_count, y_sum, y_sum_sq = (
        value or 0
        for value in labelled_df.agg(count("*"), F.sum(y), F.sum(y * y)).first()
    )
    level_count = count("*").cast("double")
    denominator = sqrt(
        level_count
        * (row_count - level_count)
        * max(0.0, row_count * y_sum_sq - y_sum**2)
    )
    abs_correlation = try_divide(
        F.abs(F.sum(y) * row_count - level_count * y_sum), denominator
    ).alias("strength")
    melted_df = melt(labelled_df, categorical_cols, [y], "column_name", "level").filter(
        col("level").isNotNull()
    )
    return melted_df.groupBy("column_name", "level").agg(
        lit(row_count).cast("bigint").alias("pairs"), abs_correlation
    )
