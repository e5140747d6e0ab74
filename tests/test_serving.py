"""Tests for batch and streaming scoring and model routing, using synthetic requests and forms."""

import json
import math

import pytest
from pyspark.sql.functions import avg, col
from holdfast.models.registry import ModelRegistry
from holdfast.models.routing import routed_model_label
from holdfast.plans.preprocessing import FeatureTable
from holdfast.queries import ingestion, registry, serving
from holdfast.sources.datasets import read_dataset
from holdfast.sources.tables import read_table
from holdfast.telecom import FEATURES
from tests.odd_tables import load_table_with_edge_cases
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    at,
    run_sql,
    get_reference_sql,
    to_sorted_tuples,
)

CHURN_RECORD = dict(zip(FEATURES, (1, True, False, True, 0, 95.0, 95.0, 1)))
NO_CHURN_RECORD = dict(zip(FEATURES, (70, False, True, False, 1, 1400.0, 20.0, 0)))


def make_payload(
    payload_id: int, body: object, second: float = 0, endpoint: str = "/predict"
) -> dict:
    return {
        "payload_id": payload_id,
        "ts": at(second),
        "endpoint": endpoint,
        "body": json.dumps(body),
    }


def test_batch_predict_preserves_order_or_rejects_entire_batch(spark, tmp_path):
    bodies = [
        [NO_CHURN_RECORD, CHURN_RECORD, CHURN_RECORD | {"extra": 1}] * 50,
        [],
        [CHURN_RECORD, NO_CHURN_RECORD | {"tenure": "70"}],
        [CHURN_RECORD, None],
    ]
    add_parquet_file(
        tmp_path,
        "api_payloads",
        2
        * [
            make_payload(payload_id, {"instances": body})
            for payload_id, body in enumerate(bodies)
        ],
    )
    add_parquet_file(
        tmp_path, "feature_baseline", load_table_with_edge_cases("feature_baseline")
    )
    failures = [
        (1, "inference", 0, "1", None),
        (2, "inference", 2, "1", None),
        (3, "bad_input", None, "1", None),
    ]
    responses_df = serving.batch_predict(spark, str(tmp_path), f"{tmp_path}/output")
    assert_rows_equal(responses_df, [(0, "ok", 150, "1", [0, 1, 1] * 50), *failures])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/rejects"),
        [(row[0], "1", row[1]) for row in failures],
    )


def test_raw_subscribers_are_scored_unless_a_feature_is_invalid(
    spark, odd_data, tmp_path
):
    scored_df = serving.score_subscribers(spark, odd_data, str(tmp_path))
    features = FeatureTable.build(
        read_table(spark, odd_data, "subscribers"), f"{tmp_path}/table"
    )
    expected_df = (
        ModelRegistry(spark, f"{tmp_path}/registry").load()[1].score(features.rows)
    )
    assert_rows_equal(
        scored_df.select("row_id", "probability"),
        expected_df.select("row_id", "probability"),
    )
    assert 0 < scored_df.filter("predicted IS NULL").count() < 40
    assert (
        expected_df.agg(avg((col("predicted") == col("churn")).cast("int"))).first()[0]
        > 0.7
    )


def test_traffic_split_depends_on_available_versions(spark):
    def count_by_route(production_version, staging_version) -> dict[str, int]:
        return dict(
            spark.range(40_000)
            .groupBy(routed_model_label("id", production_version, staging_version))
            .count()
            .collect()
        )

    assert count_by_route(8, 9) == pytest.approx(
        {"Production(v8)": 32_000, "Staging(v9)": 8_000}, abs=400
    )
    assert count_by_route(8, None) == {"Production(v8)": 40_000}
    assert count_by_route(None, 9) == {"Registry(Production)": 40_000}


def test_ab_route_uses_versions_from_named_registry(spark, odd_data):
    versions_by_registry = {
        row[0]: row
        for row in to_sorted_tuples(
            run_sql(get_reference_sql(registry.resolve_serving_versions), odd_data)
        )
    }
    submission_count = len(
        {form["submission_id"] for form in load_table_with_edge_cases("survey_forms")}
    )
    for registry_name, versions in {
        "odd": (versions_by_registry["odd"][1], versions_by_registry["odd"][3]),
        "unknown": (None, None),
    }.items():
        route_counts_df = (
            serving.ab_route(spark, odd_data, registry_name)
            .groupBy("production_version", "staging_version")
            .count()
        )
        assert_rows_equal(route_counts_df, [(*versions, submission_count)])


def test_streamed_forms_are_scored_exactly_once_and_match_batch(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    forms = load_table_with_edge_cases("survey_forms")
    add_parquet_file(
        tmp_path, "feature_baseline", load_table_with_edge_cases("feature_baseline")
    )
    for batch in (forms[100:], forms[:150]):
        add_parquet_file(tmp_path, "survey_forms", batch)
        production_df = serving.survey_scoring_stream(spark, data_dir, output_dir)

    validated_df = ingestion.form_to_features(spark, data_dir)
    assert_rows_equal(
        production_df.select("submission_id", *FEATURES),
        validated_df.filter("status = 'accepted'").drop("status"),
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/forms/quarantine").select(
        "submission_id", "reason"
    )
    assert_rows_equal(
        quarantine_df,
        to_sorted_tuples(
            validated_df.filter("status != 'accepted'").select(
                "submission_id", "status"
            )
        ),
    )
    scored_count = production_df.count()
    baseline = FeatureTable(read_table(spark, data_dir, "feature_baseline"))
    retraining_table = baseline.extended_by(
        read_dataset(spark, f"{output_dir}/forms/production")
    )
    assert retraining_table.usable().count() == baseline.usable().count() + scored_count
    for stage, version, traffic_share in (("Production", 1, 0.8), ("Staging", 2, 0.2)):
        served_df = production_df.filter(col("model_used") == f"{stage}(v{version})")
        rescored_df = (
            ModelRegistry(spark, f"{output_dir}/registry")
            .load(stage)[1]
            .score(served_df)
        )
        assert rescored_df.filter("predicted = prediction").count() == served_df.count()
        assert served_df.count() / scored_count == pytest.approx(
            traffic_share, abs=2 / math.sqrt(scored_count)
        )
