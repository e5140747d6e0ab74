"""Train/test splits, cross-validation folds, class weights, nearest neighbours, SMOTE and report sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from holdfast.operators import sampling
from holdfast.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    find_nearest_neighbours,
)
from holdfast.operators.training_rows import get_minority_class, generate_smote_samples
from holdfast.plans.preprocessing import FeatureTable, TrainingSet
from holdfast.session import resolve_output_dir
from holdfast.sources.tables import read_table
from holdfast.telecom import FEATURES, KEY, LABEL


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled baseline 80/20 at random, with exact class proportions."""
    return sampling.stratified_split(
        _read_baseline_labels(spark, data_dir), LABEL, [KEY]
    )


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Randomly assign the labelled baseline rows to stratified cross-validation folds."""
    return sampling.stratified_folds(
        _read_baseline_labels(spark, data_dir), LABEL, [KEY], folds
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled baseline rows so that every class has the same total weight."""
    return sampling.with_class_weights(_read_baseline_labels(spark, data_dir), LABEL)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-class neighbours of each minority-class baseline row."""
    return _find_minority_neighbours(
        read_table(spark, data_dir, "feature_baseline"), reach=1.0
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-class neighbours of each minority-class production row."""
    return _find_minority_neighbours(
        read_table(spark, data_dir, "production_records"), APPROXIMATE_RADIUS_FACTOR
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE samples that balance the baseline's classes by interpolating between neighbouring rows."""
    scaled_df = FeatureTable(
        read_table(spark, data_dir, "feature_baseline")
    ).standardised()
    synthetic_df = generate_smote_samples(
        scaled_df, LABEL, [KEY], sampling.collect_class_sizes(scaled_df, LABEL)
    )
    parent_id_cols = [
        col(parent)[KEY].alias(f"{parent}_id") for parent in ("base", "neighbour")
    ]
    return synthetic_df.select("synthetic_no", LABEL, *parent_id_cols, "gap", "scaled")


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write scaled train and test sets from the baseline, with the train set rebalanced."""
    table = FeatureTable(read_table(spark, data_dir, "feature_baseline"))
    training_set = TrainingSet.prepare(table, resolve_output_dir(spark, output_dir))
    train_df, test_df = (
        df.select(
            KEY,
            lit(subset).alias("subset"),
            isnull(KEY).alias("synthetic"),
            LABEL,
            "scaled",
        )
        for subset, df in (("train", training_set.train), ("test", training_set.test))
    )
    return train_df.unionByName(test_df)


def report_sample(spark: SparkSession, data_dir: str, size: int = 100_000) -> DataFrame:
    """Draw a deterministic uniform sample of the scored records, for reports that do not need the full dataset."""
    return sampling.sample_fixed_size(
        read_table(spark, data_dir, "scored_log"), KEY, size
    )


def _read_baseline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "feature_baseline")
        .select(KEY, LABEL)
        .filter(col(LABEL).isNotNull())
    )


def _find_minority_neighbours(df: DataFrame, reach: float) -> DataFrame:
    scaled_df = FeatureTable(df.select(KEY, *FEATURES, LABEL)).standardised()
    minority_df = scaled_df.filter(
        col(LABEL) == get_minority_class(sampling.collect_class_sizes(scaled_df, LABEL))
    )
    points_df = minority_df.select(col(KEY).alias("id"), col("scaled").alias("point"))
    return find_nearest_neighbours(points_df, reach=reach).withColumnRenamed("id", KEY)
