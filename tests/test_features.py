"""Tests for encoding, feature selection and scaling edge cases not covered by the subscriber table."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    format_string,
    least,
    lit,
    unwrap_udt,
    when,
)

from holdfast.models.candidates import LogisticCandidate
from holdfast.models.trained import TrainedModel, fit_models
from holdfast.operators.correlation import compute_correlations
from holdfast.operators.encoding import Encoder, FeatureBuilder, Recipe
from holdfast.operators.levels import MAX_INLINE_LEVELS, OrdinalEncoder
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_rows import union_for_training
from holdfast.plans.preprocessing import FeatureTable
from holdfast.queries.features import build_encoded_table
from holdfast.sources.tables import read_table
from tests.support import assert_rows_equal, create_df

RECIPE = Recipe(key="id", label="y", one_hot=["c"], repairs={})


def test_one_hot_drops_first_level_and_null_and_other_strings_are_ordinal_encoded(
    spark,
):
    raw_df = create_df(
        spark,
        "id int, c string, town string",
        [(1, "x", "b"), (2, None, None), (3, "w", "B")],
    )
    encoded_df = Encoder.fit(raw_df, RECIPE).transform(raw_df)
    assert encoded_df.columns == ["id", "town", "c_x"]
    assert_rows_equal(encoded_df, [(1, 1, True), (2, 2, False), (3, 0, False)])


def test_missing_total_is_imputed_from_monthly_charges(spark):
    raw_df = create_df(spark, "row_id int, monthly_charges double", [(1, 5.0)])
    assert_rows_equal(Encoder.fit(raw_df, Recipe()).transform(raw_df), [(1, 5.0, 5.0)])


def test_keeps_all_features_when_none_correlate_with_label(spark):
    raw_df = create_df(
        spark, "id int, b int, a int, y string", [(1, 7, 1, "Yes"), (2, 7, 1, "No")]
    )
    builder = FeatureBuilder.fit(raw_df, RECIPE)
    assert (builder.kept, builder.is_ranked) == (["b", "a"], False)


def test_rejects_missing_label_and_column_name_collisions(spark):
    raw_df = create_df(
        spark,
        "id int, c string, y string",
        [(1, "a", "No"), (2, "x y", "Yes"), (3, "x_y", "Yes")],
    )
    with pytest.raises(ValueError, match="absent: y"):
        FeatureBuilder.fit(raw_df.drop("y"), RECIPE)
    with pytest.raises(ValueError, match="collide"):
        FeatureBuilder.fit(raw_df, RECIPE)


def test_encodes_high_cardinality_one_hot_and_flag_columns(spark, tmp_path):
    rare_rows = [(i, f"j{i:04}", f"g{i:04}", "No") for i in range(2_000)]
    rows = (
        rare_rows
        + [(i, "x y", "Male", "Yes") for i in range(2_000, 2_500)]
        + [(2_500, None, None, None)]
    )
    raw_df = create_df(
        spark, "id int, c string, gender string, y string", rows
    ).coalesce(1)
    gender_codes = {"Male": 0, None: 2_001} | {
        gender: i + 1 for i, _, gender, _ in rare_rows
    }

    table = FeatureTable.build(raw_df, str(tmp_path), RECIPE)
    expected = [
        (i, c == "x y", gender_codes[gender], {"No": 0, "Yes": 1}.get(y))
        for i, c, gender, y in rows
    ]
    assert table.rows.columns == ["id", "c_x_y", "gender", "y"]
    assert_rows_equal(table.rows, expected)
    builder = FeatureTable.load(spark, str(tmp_path)).builder
    assert_rows_equal(builder.transform(raw_df), expected)

    wide_df = spark.read.parquet(f"{tmp_path}/encoded")
    assert len(wide_df.columns) == 3 + 2_000
    assert_rows_equal(
        wide_df.filter("c_j1999").select("id", "gender"), [(1_999, 2_000)]
    )
    indicators_df = builder.encoder.transform_to_lists(raw_df).select(
        "id", "indicators"
    )
    assert_rows_equal(
        indicators_df, [(i, [f"c_{c}"] if i and c else []) for i, c, _, _ in rows]
    )


def test_selects_and_scores_high_cardinality_column_without_collecting_all_levels(
    spark, tmp_path, monkeypatch
):
    is_common = col("id") >= 200_000
    level = when(is_common, "x y").otherwise(format_string("j%06d", "id")).alias("c")
    raw_df = spark.range(250_000).select(
        "id", level, when(is_common, "Yes").otherwise("No").alias("y")
    )
    collected = []
    original_collect = type(raw_df).collect
    monkeypatch.setattr(
        type(raw_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )

    table = FeatureTable.build(raw_df, str(tmp_path), RECIPE, sparse=True)
    (model,) = fit_models(
        table.rows, [LogisticCandidate(max_iterations=3)], table.features, "y", ["id"]
    )
    replace(model, builder=table.builder).save(spark, str(tmp_path))
    test_df = create_df(
        spark,
        "id bigint, c string",
        [(1, "x y"), (2, "j000007"), (3, "unseen"), (4, None)],
    )
    scored_df = TrainedModel.load(spark, str(tmp_path)).score_raw(test_df)
    assert_rows_equal(
        scored_df.select("id", "predicted"), [(1, 1), (2, 0), (3, 0), (4, 0)]
    )
    assert (
        table.features == ["c_x_y"]
        and max(map(len, collected)) <= MAX_INLINE_LEVELS + 1
    )

    vectors_df = spark.read.parquet(f"{tmp_path}/encoded").select(
        "id", unwrap_udt("indicators").alias("vector")
    )
    expected_indices = array_remove(array(least("id", lit(200_000)) - 1), -1)
    assert (
        vectors_df.filter(
            (col("vector.indices") == expected_indices)
            & (col("vector.size") == 200_000)
        ).count()
        == 250_000
    )


def test_sparse_vectors_match_wide_table_and_work_with_mllib(spark):
    config = replace(RECIPE, one_hot=["c", "none", "n"])
    schema = "id int, c string, none string, n int, y string"
    rows = [
        (i, [None, "a", "b", "c"][i % 4], None, i % 3, "Yes" if i % 4 == 3 else "No")
        for i in range(24)
    ]
    encoder = Encoder.fit(create_df(spark, schema, rows), config)
    raw_df = create_df(spark, schema, [*rows, (24, "unseen", "too", 7, "No")])
    vectors_df = encoder.transform_to_vectors(raw_df)
    wide_df = encoder.transform(raw_df)
    assert_rows_equal(
        encoder.one_hot.dictionary(spark).select("index", "indicator"),
        enumerate(wide_df.columns[2:]),
    )
    assert_rows_equal(
        wide_df,
        [(i, y, *map(bool, vector.toArray())) for i, y, vector in vectors_df.collect()],
    )
    model = LogisticRegression(featuresCol="indicators", labelCol="y", maxIter=5).fit(
        vectors_df
    )
    assert model.transform(vectors_df).filter("prediction != y").isEmpty()


def test_saved_encoders_reproduce_stored_feature_table(spark, odd_data, tmp_path):
    raw_df = read_table(spark, odd_data, "subscribers")
    table = FeatureTable.build(raw_df, str(tmp_path))
    assert table.rows.columns == ["row_id", *table.builder.feature_names, "churn"]
    assert_rows_equal(
        FeatureTable.load(spark, str(tmp_path)).builder.transform(raw_df), table.rows
    )


def test_encoded_table_csv_matches_parquet(spark, odd_data, tmp_path):
    assert_rows_equal(
        build_encoded_table(spark, odd_data, str(tmp_path), "csv"),
        build_encoded_table(spark, odd_data),
    )
    assert (
        next((tmp_path / "encoded").glob("*.csv"))
        .read_text()
        .startswith("row_id,gender,")
    )


def test_join_based_encoding_matches_inline_encoding(spark, split_up, tmp_path):
    schema = "id int, many string, few string"
    train_df = create_df(
        spark, schema, [(n, f"é{n % 40}", "ab"[n % 2]) for n in range(100)]
    )
    test_df = create_df(
        spark,
        schema,
        [(1, "é0", "a"), (2, "é7", "b"), (3, "other", None), (4, None, "")],
    )
    OrdinalEncoder.fit(train_df, ["many", "few"], most_inline=10).save(
        spark, str(tmp_path)
    )
    join_encoder = OrdinalEncoder.load(spark, str(tmp_path))
    inline_encoder = OrdinalEncoder.fit(train_df, ["many", "few"])
    assert (join_encoder.joined, inline_encoder.joined) == (["many"], [])
    assert_rows_equal(join_encoder.encode(test_df), inline_encoder.encode(test_df))
    assert_rows_equal(
        join_encoder.with_indicators(test_df), inline_encoder.with_indicators(test_df)
    )


def test_scaler_uses_population_stddev(spark):
    df = create_df(spark, "x int, nothing double", [(1, None), (2, None), (3, None)])
    scaler = Scaler.fit(df, ["x", "nothing"])
    scaled_df = df.select(scaler.scaled("x"), scaler.scaled("nothing"))
    assert_rows_equal(scaled_df, [(-(1.5**0.5), None), (0.0, None), (1.5**0.5, None)])


def test_scaler_handles_values_whose_squares_overflow(spark):
    df = create_df(spark, "x double", [(1e300,), (3e300,)])
    assert_rows_equal(df.select(Scaler.fit(df, ["x"]).scaled("x")), [(-1.0,), (1.0,)])


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1_001, 1, 7).withColumn("x", lit(0.1))
    assert Scaler.fit(df, ["x"]) == Scaler({"x": 0.1}, {"x": 1.0})
    assert_rows_equal(
        compute_correlations(df, {"pair": ("x", "id")}), [("pair", 1_001, None)]
    )


def test_union_for_training_normalizes_column_names_and_requires_label(spark):
    baseline_df = create_df(
        spark, "`Two year ` boolean, only int, y int", [(True, 1, 1), (False, 2, None)]
    )
    production_df = create_df(spark, "y int, two_year int", [(0, 0)])
    assert_rows_equal(
        union_for_training(baseline_df, production_df, "y"),
        [("baseline", 1.0, 1), ("production", 0.0, 0)],
    )
    baseline_only_df = union_for_training(baseline_df, production_df.drop("y"), "y")
    assert_rows_equal(
        baseline_only_df, [("baseline", True, 1, 1), ("baseline", False, 2, None)]
    )
    with pytest.raises(ValueError, match="absent: y"):
        union_for_training(baseline_df.drop("y"), production_df, "y")
