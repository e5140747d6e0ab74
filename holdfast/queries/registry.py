"""Best runs, model versions and catalogs derived from the training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import run_history
from holdfast.session import resolve_output_dir
from holdfast.sources.datasets import write_dataset
from holdfast.sources.tables import read_table


def best_run_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run with the highest test accuracy for each training job."""
    return run_history.select_best_runs(
        _read_training_runs(spark, data_dir), "candidate"
    ).drop("finished_at")


def registry_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the registry table of versions and stages from the best runs. A rerun overwrites the table."""
    versions_df = run_history.registry_versions(
        _read_training_runs(spark, data_dir)
    ).drop("latest_version", "test_accuracy")
    return write_dataset(
        versions_df, f"{resolve_output_dir(spark, output_dir)}/registry_versions"
    )


def candidate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign versions to finished runs per registry and classifier type, to track each type over time."""
    return run_history.assign_candidate_versions(_read_training_runs(spark, data_dir))


def resolve_serving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the Production and Staging model versions to serve from each registry."""
    return run_history.get_serving_versions(_read_training_runs(spark, data_dir))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest 1,000 versions of each registry with their stage, source and metrics."""
    return run_history.build_model_catalog(_read_training_runs(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each run's fold accuracies."""
    summary_df = run_history.with_fold_summary(_read_training_runs(spark, data_dir))
    return summary_df.select("run_id", "candidate", "folds", "cv_mean", "cv_std")


def format_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format runs for display: percentages, French dates, Yes/No flags and truncated notes."""
    return run_history.format_runs(_read_training_runs(spark, data_dir))


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")
