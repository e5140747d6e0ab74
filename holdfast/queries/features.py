"""Feature encoding, ranking, selection and scaling for subscriber data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unwrap_udt

from holdfast.functions.columns import melt, named, union_with_source, translate
from holdfast.operators.correlation import compute_label_correlations
from holdfast.operators.encoding import Encoder, Recipe
from holdfast.operators.levels import OrdinalEncoder, level_counts, fill_null_levels
from holdfast.operators.ordering import with_descending_rank
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_rows import union_for_training
from holdfast.plans.preprocessing import FeatureTable, write_encoded
from holdfast.session import resolve_output_dir
from holdfast.sources.datasets import write_dataset
from holdfast.sources.tables import read_deduplicated_log, read_table
from holdfast.telecom import CATEGORY_COLUMNS, FEATURES, KEY, LABEL, ONE_HOT_COLUMNS

_FORM_CATEGORIES = ("internet_service", "contract", "payment_method")


def build_encoded_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the numerically encoded subscribers and return each row with its active one-hot indicators as a list."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    encoder = Encoder.fit(subscribers_df, Recipe())
    write_encoded(
        subscribers_df, encoder, resolve_output_dir(spark, output_dir), file_format
    )
    return encoder.transform_to_lists(subscribers_df)


def encode_sparse_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot columns, including customer ID, as a sparse vector and return its size and non-zero indices."""
    output_path = resolve_output_dir(spark, output_dir)
    subscribers_df = read_table(spark, data_dir, "subscribers")
    encoder = Encoder.fit(
        subscribers_df, Recipe(ignored=(), one_hot=("customer_id", *ONE_HOT_COLUMNS))
    )
    encoder.save(spark, output_path)
    write_dataset(encoder.one_hot.dictionary(spark), f"{output_path}/indicators")
    encoded_df = write_dataset(
        encoder.transform_to_vectors(subscribers_df), f"{output_path}/encoded"
    )
    return encoded_df.select(KEY, unwrap_udt("indicators").alias("vector")).select(
        KEY, "vector.size", "vector.indices"
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features that correlate with churn and return one row per subscriber and feature."""
    table = FeatureTable.build(
        read_table(spark, data_dir, "subscribers"),
        resolve_output_dir(spark, output_dir),
    )
    feature_names = table.builder.feature_names
    feature_columns = {
        name: named(column).cast("double")
        for name, column in zip(feature_names, table.features)
    }
    ranks = {
        name: rank
        for rank, name in enumerate(feature_names, 1)
        if table.builder.is_ranked
    }
    rank = translate(col("feature"), ranks).cast("int").alias("feature_rank")
    return melt(table.rows, feature_columns, [KEY, LABEL]).select(
        KEY, "feature", rank, "value", LABEL
    )


def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each categorical value as its index in the column's sorted levels, and save the mappings."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    categories_df = subscribers_df.select(KEY, *CATEGORY_COLUMNS).withColumns(
        fill_null_levels(CATEGORY_COLUMNS)
    )
    encoder = OrdinalEncoder.fit(categories_df, CATEGORY_COLUMNS)
    encoder.save(spark, resolve_output_dir(spark, output_dir))
    return encoder.encode(categories_df)


def apply_saved_encoders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save encoders and a scaler on subscribers, then apply them to forms that may have unseen levels."""
    output_path = resolve_output_dir(spark, output_dir)
    subscribers_df = read_table(spark, data_dir, "subscribers")
    OrdinalEncoder.fit(subscribers_df, _FORM_CATEGORIES).save(spark, output_path)
    Scaler.fit(subscribers_df, ["tenure"]).save(spark, output_path)

    encoder = OrdinalEncoder.load(spark, output_path)
    scaler = Scaler.load(spark, output_path)
    forms_df = encoder.with_indicators(
        read_deduplicated_log(
            spark, data_dir, "survey_forms", "tenure", *_FORM_CATEGORIES
        )
    )
    return forms_df.select(
        "submission_id",
        "indicators",
        "unseen",
        scaler.scaled("tenure").alias("tenure_scaled"),
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns and all categorical levels by absolute correlation with churn."""
    subscribers_df = read_table(spark, data_dir, "subscribers").withColumn(
        LABEL, translate(col(LABEL), {"No": 0, "Yes": 1})
    )
    correlations_df = compute_label_correlations(
        subscribers_df,
        LABEL,
        ["senior_citizen", "tenure", "monthly_charges"],
        CATEGORY_COLUMNS,
    )
    # Round so that complementary levels, such as Yes and No, get the same rank.
    ranked_df = with_descending_rank(
        correlations_df, F.round("strength", 9), "strength_rank"
    )
    is_selected = (col("strength") > Recipe.min_correlation).eqNullSafe(True)
    return ranked_df.withColumns(
        {"strength_rank": col("strength_rank").cast("int"), "selected": is_selected}
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a standard scaler on the baseline, then apply it to baseline and production features."""
    baseline_df = read_table(spark, data_dir, "feature_baseline")
    scaler = Scaler.fit(baseline_df, FEATURES)
    scaler.save(spark, resolve_output_dir(spark, output_dir))
    tables = {
        "baseline": baseline_df,
        "production": read_table(spark, data_dir, "production_records"),
    }
    combined_df = union_with_source(
        {origin: df.select(KEY, *FEATURES) for origin, df in tables.items()}, "origin"
    )
    return combined_df.withColumns({name: scaler.scaled(name) for name in FEATURES})


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per level for the subscribers' categorical columns and label, and for account roles."""
    subscriber_counts_df = level_counts(
        read_table(spark, data_dir, "subscribers"), [*CATEGORY_COLUMNS, LABEL]
    )
    return subscriber_counts_df.unionByName(
        level_counts(read_table(spark, data_dir, "accounts"), ["user_role"])
    )


def align_training_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled baseline and production rows on their common columns."""
    baseline_df = read_table(spark, data_dir, "feature_baseline")
    return union_for_training(
        baseline_df, read_table(spark, data_dir, "production_records"), LABEL
    )
