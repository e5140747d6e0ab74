"""Drift queries that compare production records and served traffic with the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from holdfast.functions.times import utc_week_start
from holdfast.operators.baseline_history import compute_drift_as_of
from holdfast.operators.correlation import compute_correlation_changes
from holdfast.operators.distributions import (
    compare_columns,
    drift_distances,
    drift_per_request,
    drift_tests,
    label_mix_drift,
)
from holdfast.operators.quantiles import (
    compute_approx_quantiles,
    unpivot_finite_values,
    compute_value_counts,
)
from holdfast.operators.stability import (
    PSI_THRESHOLD,
    BaselineBins,
    per_feature,
    shared_numeric_columns,
)
from holdfast.plans.reports import Reporter
from holdfast.plans.requests import update_baseline
from holdfast.session import checkpointed, resolve_output_dir, create_small_df
from holdfast.sources.payloads import parse_baseline_requests, parse_batch_requests
from holdfast.sources.tables import try_read_table, read_deduplicated_log, read_table
from holdfast.telecom import CONTINUOUS_FEATURES, FEATURES, KEY, LABEL


def psi_drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric column, flag drift, and write the report."""
    baseline = read_table(spark, data_dir, "feature_baseline")
    reporter = Reporter(spark, resolve_output_dir(spark, output_dir))
    report = reporter.stability(
        baseline, try_read_table(spark, data_dir, "production_records"), threshold
    )
    scores = [
        {"feature": name, "psi": psi, **report}
        for name, psi in report["per_column_psi"].items()
    ]
    return create_small_df(
        spark,
        scores,
        "feature string, psi double, mean_psi double, max_psi double, is_drift boolean",
    )


def weekly_psi(
    spark: SparkSession, data_dir: str, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Backfill weekly and cumulative PSI to show when drift began."""
    baseline, production = _read_baseline_and_production(spark, data_dir)
    weekly = production.withColumn("week_start", utc_week_start(col("ts")))
    scores = BaselineBins.fit(baseline, CONTINUOUS_FEATURES).scores_over_time(
        weekly, "week_start"
    )
    is_drift = (
        F.max("cumulative_psi").over(Window.partitionBy("week_start")) >= threshold
    )
    return scores.select(
        "week_start",
        "feature",
        col("psi").alias("week_psi"),
        "cumulative_psi",
        is_drift.alias("is_drift"),
    )


def psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI for each model version's traffic, using approximate baseline deciles to avoid a sort."""
    bins = BaselineBins.fit_approximately(
        read_table(spark, data_dir, "feature_baseline"), CONTINUOUS_FEATURES
    )
    scores = bins.scores(_read_served_features(spark, data_dir), ["model_version"])
    return scores.select(
        "model_version",
        "feature",
        "value_count",
        per_feature(bins.quantiles).alias("cuts"),
        "psi",
    )


def baseline_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin both tables on the baseline's deciles to show distribution shifts and out-of-range values."""
    baseline, production = _read_baseline_and_production(spark, data_dir)
    return BaselineBins.fit(baseline, CONTINUOUS_FEATURES).side_by_side(production)


def quantile_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the served features for each model version."""
    values = unpivot_finite_values(
        _read_served_features(spark, data_dir), CONTINUOUS_FEATURES, ["model_version"]
    )
    quantiles = compute_approx_quantiles(values, ["model_version", "feature"])
    deciles = quantiles.select("*", posexplode("cuts").alias("decile", "cut"))
    return deciles.select("model_version", "feature", "decile", "value_count", "cut")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Kolmogorov-Smirnov statistic with both drift-gauge and standard tie handling."""
    baseline, production = _read_baseline_and_production(spark, data_dir)
    comparison = compare_columns(
        baseline, production, shared_numeric_columns(baseline, production, [KEY, LABEL])
    )
    return comparison.select(
        "feature", "baseline_count", "sample_count", "ks", "ks_standard"
    )


def column_drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift with Wasserstein distance for continuous columns and Jensen-Shannon distance for the rest."""
    return drift_distances(
        compare_columns(
            *_read_baseline_and_production(spark, data_dir), [*FEATURES, LABEL]
        )
    )


def column_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every column for drift with a Kolmogorov-Smirnov, chi-square or two-proportion test."""
    return drift_tests(
        compare_columns(
            *_read_baseline_and_production(spark, data_dir), [*FEATURES, LABEL]
        )
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's prediction distribution with the baseline label distribution."""
    baseline, production = _read_baseline_and_production(spark, data_dir)
    return label_mix_drift(
        baseline,
        production.withColumn("week_start", utc_week_start(col("ts"))),
        LABEL,
        "week_start",
    )


def correlation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairwise column correlations between the baseline and production."""
    return compute_correlation_changes(
        *_read_baseline_and_production(spark, data_dir), [*FEATURES, LABEL]
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each logged request's feature means and Kolmogorov-Smirnov distances to the baseline."""
    baseline_counts = compute_value_counts(
        read_table(spark, data_dir, "feature_baseline"), CONTINUOUS_FEATURES
    )
    scored = read_deduplicated_log(
        spark, data_dir, "scored_log", "request_id", *CONTINUOUS_FEATURES
    )
    return drift_per_request(baseline_counts, scored, CONTINUOUS_FEATURES)


def replace_drift_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest valid posted baseline and return the validity interval of each posted feature."""
    return update_baseline(
        read_deduplicated_log(spark, data_dir, "api_payloads"),
        resolve_output_dir(spark, output_dir),
    )


def payload_drift_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch request's drift against the baseline as of the request's timestamp."""
    payloads = read_deduplicated_log(spark, data_dir, "api_payloads")
    baseline_requests = checkpointed(parse_baseline_requests(payloads).drop("body"))
    return compute_drift_as_of(
        baseline_requests, parse_batch_requests(payloads), CONTINUOUS_FEATURES
    )


def _read_baseline_and_production(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_baseline"), read_table(
        spark, data_dir, "production_records"
    )


def _read_served_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated_log(
        spark, data_dir, "scored_log", "model_version", *CONTINUOUS_FEATURES
    )
