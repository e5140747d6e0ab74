"""Classification metrics, all derived from counts by actual and predicted class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from holdfast.functions.numbers import safe_divide, sum_if
from holdfast.operators.ordering import OrderedRows, Span, lowest

_METRIC_NAMES = ("precision", "recall", "f1")


def count_outcomes(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of labelled rows per group, ``actual`` class and ``predicted`` class."""
    return (
        df.filter(col(actual).isNotNull())
        .groupBy(*by, col(actual).alias("actual"), col(predicted).alias("predicted"))
        .agg(count("*").alias("row_count"))
    )


def build_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand ``count_outcomes`` output to a dense confusion matrix per group, filling empty cells with zero."""
    cell = struct("actual", "predicted")
    # This collects a group's matrix cells rather than its raw rows, so it is bounded by the output size.
    sparse_matrices = counts.groupBy(*by).agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("classes"),
        map_from_entries(collect_list(struct(cell, "row_count"))).alias("cells"),
    )
    return (
        sparse_matrices.withColumn("actual", explode("classes"))
        .withColumn("predicted", explode("classes"))
        .select(
            *by,
            "actual",
            "predicted",
            coalesce(col("cells")[cell], lit(0)).alias("row_count"),
        )
    )


def compute_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for every actual or predicted class, treating 0/0 as 0."""
    label = col("class_label")
    row_count = col("row_count")
    is_actual = col("actual") == label
    is_predicted = col("predicted") == label
    class_counts = (
        counts.withColumn(
            "class_label", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy(*by, "class_label")
        .agg(
            sum_if(is_actual, row_count).alias("support"),
            sum_if(is_predicted, row_count).alias("predicted"),
            sum_if(is_actual & is_predicted, row_count).alias("correct"),
        )
    )
    support, predicted, correct = map(col, ("support", "predicted", "correct"))
    return class_counts.withColumns(
        {
            "class_precision": safe_divide(correct, predicted),
            "class_recall": safe_divide(correct, support),
            "class_f1": safe_divide(2 * correct, support + predicted),
        }
    )


def compute_overall_metrics(
    class_metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``compute_class_metrics`` output into accuracy and support-weighted averages."""
    support = col("support")
    total_support = F.sum("support")
    return class_metrics.groupBy(*by).agg(
        total_support.alias("labelled_rows"),
        safe_divide(F.sum("correct"), total_support).alias("accuracy"),
        *[
            safe_divide(F.sum(col(f"class_{metric}") * support), total_support).alias(
                f"weighted_{metric}"
            )
            for metric in _METRIC_NAMES
        ],
    )


def build_classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ``entry`` per class plus the macro and weighted averages, each with the group's accuracy."""
    entry, support = col("entry"), col("support")
    # Each class contributes to its own entry and to both averages.
    entries = array(col("class_label").cast("string"), lit("macro"), lit("weighted"))
    weight = when(entry == "weighted", support).otherwise(1)
    group_window = Window.partitionBy(*by)
    return (
        compute_class_metrics(counts, by)
        .withColumn(
            "accuracy",
            safe_divide(
                F.sum("correct").over(group_window), F.sum(support).over(group_window)
            ),
        )
        .withColumn("entry", explode(entries))
        .groupBy(*by, "entry")
        .agg(
            *[
                safe_divide(
                    F.sum(col(f"class_{metric}") * weight), F.sum(weight)
                ).alias(f"class_{metric}")
                for metric in _METRIC_NAMES
            ],
            F.sum(support).alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def with_change_from_first_period(
    metrics: DataFrame, period: str, delta_columns: Mapping[str, str]
) -> DataFrame:
    """Add each metric's change since the first period. ``delta_columns`` maps output names to metric columns."""
    first_period = lowest(struct(period, *delta_columns.values()), Span.THROUGH)
    with_first_period = OrderedRows.of(metrics, [period]).scan(_first=first_period).rows
    return with_first_period.select(
        *metrics.columns,
        *[
            (col(metric) - col("_first")[metric]).alias(name)
            for name, metric in delta_columns.items()
        ],
    )
