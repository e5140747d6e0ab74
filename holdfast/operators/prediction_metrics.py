"""Accuracy metrics and model version comparisons from the log of scored records.

Records are first aggregated to one row per request, so a bulk request that accounts for much
of the log does not skew later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from holdfast.functions.numbers import finite_or_null, sum_if
from holdfast.operators.ordering import OrderedRows, total
from holdfast.operators.request_metrics import (
    is_success,
    outcome_count_aggs,
    success_latency,
)


def label_count_aggs() -> list[Column]:
    """Return aggregates that count all ``records``, ``labelled`` records and ``correct`` predictions."""
    return [
        count("*").alias("records"),
        count("true_label").alias("labelled"),
        count_if(col("prediction") == col("true_label")).alias("correct"),
    ]


def with_running_accuracy(counts_df: DataFrame, *order_by: str) -> DataFrame:
    """Add the running sums of ``records`` and ``correct`` in the given order, and the resulting accuracy."""
    running_totals = OrderedRows.of(counts_df, order_by).scan(
        total_rows=total(col("records")), total_correct=total(col("correct"))
    )
    return running_totals.rows.withColumn(
        "accuracy", col("total_correct") / col("total_rows")
    )


def aggregate_labelled_requests(scored_df: DataFrame) -> DataFrame:
    """Count records and correct predictions for each request with at least one label.

    Unlabelled records in those requests count as incorrect.
    """
    per_request_df = scored_df.groupBy("request_id").agg(
        F.max("ts").alias("ts"), *label_count_aggs()
    )
    return per_request_df.filter(col("labelled") > 0).drop("labelled")


def compute_online_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute the cumulative accuracy after each labelled request."""
    accuracy_df = with_running_accuracy(
        aggregate_labelled_requests(scored_df), "ts", "request_id"
    )
    return accuracy_df.withColumnsRenamed(
        {"records": "request_rows", "correct": "request_correct"}
    )


def count_predictions(scored_df: DataFrame) -> DataFrame:
    outcome = when(col("prediction") == 1, "churn").otherwise("no_churn")
    return scored_df.groupBy("model_version", outcome.alias("outcome")).agg(
        count("*").alias("total")
    )


def summarise_outcomes_by_model(
    records: DataFrame, period_col: str, prediction_col: str
) -> DataFrame:
    """Compute record count, traffic share, mean latency and predicted churn rate per period and ``model_used``."""
    per_model_df = records.groupBy(period_col, "model_used").agg(
        count("*").alias("records"),
        avg(finite_or_null(col("latency_s"))).alias("mean_latency_s"),
        avg((col(prediction_col) == 1).cast("int")).alias("leaving_share"),
    )
    return per_model_df.withColumn(
        "traffic_share",
        col("records") / F.sum("records").over(Window.partitionBy(period_col)),
    )


def build_version_scorecard(requests: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Summarise traffic, latency and prediction quality per model version.

    Scored records are attributed to their request's version and count only if that request succeeded.
    """
    churn_count = count_if(col("prediction") == 1).alias("leaving")
    per_request_df = scored_df.groupBy("request_id").agg(
        *label_count_aggs(), churn_count
    )
    was_served = is_success() & col("records").isNotNull()

    def sum_served(count_col: str) -> Column:
        return sum_if(was_served, col(count_col))

    return (
        requests.join(per_request_df, "request_id", "left")
        .groupBy("model_version")
        .agg(
            *outcome_count_aggs(),
            avg(success_latency()).alias("mean_latency_s"),
            sum_served("records").alias("scored_rows"),
            F.max(when(was_served, col("records")).otherwise(0)).alias(
                "largest_request"
            ),
            try_divide(sum_served("leaving"), sum_served("records")).alias(
                "leaving_share"
            ),
            try_divide(sum_served("correct"), sum_served("labelled")).alias("accuracy"),
        )
    )
