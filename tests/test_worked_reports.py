"""Test validation, search and report queries on small synthetic datasets against hand-computed results."""

import math
from datetime import date

import pytest

from holdfast.queries import (
    browsing,
    drift,
    evaluation,
    features,
    ingestion,
    registry,
    streams,
)
from tests.support import assert_rows_equal, at
from tests.test_serving import make_payload
from tests.test_worked_examples import create_data_dir, run

DAY = 86_400


def make_log_rows(id_column: str, columns: str, *rows: tuple) -> list[dict]:
    return [
        {id_column: row_id, "ts": at(0), **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows)
    ]


def test_form_validation_feature_mapping_and_search(spark, tmp_path):
    forms = make_log_rows(
        "submission_id",
        "full_name email tenure contract monthly_charges total_charges paperless_billing message",
        (" ", "a@b.c", 3.0, "Two year", " 70,50", "1e2x", True, "Réseau à 50%"),
        ("", "a@b", math.inf, "two year", "$70", ".5", None, None),
        ("n", "a@b", 1.0, None, "1", "1", False, "reseau"),
        ("n", "a@b.c", 1.0, None, "", "1", False, "50 %"),
    )
    data_dir = create_data_dir(tmp_path, survey_forms=[*forms, forms[0]])
    expected_features = [
        (0, "accepted", 3.0, False, True, False, 0, 100.0, 70.0, 1),
        (1, "missing_contact", None, False, False, False, 0, 0.5, None, 0),
        (2, "bad_email", 1.0, False, False, False, 0, 1.0, 1.0, 0),
        (3, "bad_number", 1.0, False, False, False, 0, 1.0, None, 0),
    ]
    assert_rows_equal(ingestion.form_to_features(spark, data_dir), expected_features)
    expected_matches = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
        (5, 1),
        (5, 2),
        (5, 3),
    ]
    assert_rows_equal(browsing.search_forms(spark, data_dir), expected_matches)


def test_category_counts_and_target_correlation_ranking(spark, tmp_path):
    rows = [
        ("Yes", 0, "Male"),
        ("Yes", 2, "Male"),
        ("No", 2, "Female"),
        ("No", 4, "Female"),
        ("?", 9, None),
    ]
    data_dir = create_data_dir(
        tmp_path,
        subscribers=make_log_rows("row_id", "churn tenure gender", *rows),
        accounts=[],
    )
    counts_df = features.category_counts(spark, data_dir).filter(
        "column_name = 'gender' OR level = '?'"
    )
    assert_rows_equal(
        counts_df,
        [
            ("gender", "Male", 2, 5, 1, 2),
            ("gender", "Female", 2, 5, 1, 2),
            ("churn", "?", 1, 5, 0, 3),
        ],
    )
    expected_correlations = [
        ("gender=Male", 4, 1.0, 1, True),
        ("gender=Female", 4, 1.0, 1, True),
        ("tenure", 4, 0.5**0.5, 3, True),
        ("senior_citizen", 0, None, None, False),
        ("monthly_charges", 0, None, None, False),
    ]
    assert_rows_equal(
        features.target_correlation(spark, data_dir), expected_correlations
    )


def test_correlations_and_histograms_are_compared_with_the_baseline(spark, tmp_path):
    baseline = make_log_rows(
        "row_id",
        "tenure monthly_charges",
        *[(tenure, 5.0) for tenure in [0] * 6 + [10] * 4 + [20]],
    )
    baseline = [row | {"total_charges": 3.0 * row["tenure"]} for row in baseline]
    production = make_log_rows(
        "row_id",
        "tenure total_charges",
        (10.0, 2.0),
        (20.0, 1.0),
        (30.0, 0.0),
        (math.nan, 9.0),
    )
    data_dir = create_data_dir(
        tmp_path, feature_baseline=baseline, production_records=production
    )
    assert_rows_equal(
        drift.correlation_change(spark, data_dir).dropna(),
        [("tenure", "total_charges", 1.0, -1.0, -2.0)],
    )
    bins_df = drift.baseline_histograms(spark, data_dir).filter(
        "feature != 'total_charges'"
    )
    assert_rows_equal(
        bins_df, [("tenure", 1, 0.0, 10.0, 6, 0, 1), ("tenure", 2, 10.0, 20.0, 5, 2, 1)]
    )


def test_payload_drift_uses_latest_valid_baseline_as_of_request(spark, tmp_path):
    request = {"instances": [{"tenure": 2, "total_charges": 1}, {"tenure": 5}]}
    baselines = {
        1: {"tenure": [9], "total_charges": [1]},
        3: {"tenure": [1, 2, 3, 4]},
        4: {"tenure": ["x"]},
    }
    baseline_payloads = [
        make_payload(payload_id, {"numeric": baseline}, 0, "/monitoring/baseline")
        for payload_id, baseline in baselines.items()
    ]
    data_dir = create_data_dir(
        tmp_path,
        api_payloads=[
            make_payload(0, request),
            make_payload(5, request),
            *baseline_payloads,
        ],
    )
    assert_rows_equal(
        drift.payload_drift_as_of(spark, data_dir), [(5, "tenure", 3, 2, 3.5, 0.5)]
    )


@pytest.fixture
def served(tmp_path) -> str:
    requests = make_log_rows(
        "request_id",
        "ts model_version latency_s error_type",
        (at(0), "1", 0.25),
        (at(DAY + 14), "1", 0.75),
        (at(15), "2", None, "inference"),
    )
    scored_rows = make_log_rows(
        "row_id",
        "request_id ts prediction true_label tenure",
        (0, at(0), 1, 1, 2.0),
        (0, at(0), 0, 0, 5.0),
        (0, at(0), 0, None),
        (1, at(DAY + 14), 1, 0),
        (1, at(DAY + 14), 0, 0),
    )
    scored_rows = [
        row | {"model_version": "1"} for row in [*scored_rows, scored_rows[0]]
    ]
    baseline = make_log_rows("row_id", "tenure", (1,), (2,), (3,), (4,))
    return create_data_dir(
        tmp_path,
        request_log=[*requests, requests[0]],
        scored_log=scored_rows,
        feature_baseline=baseline,
    )


def test_prediction_metrics_by_class_day_and_version(spark, served):
    expected_report = [
        ("1", "0", 1.0, 2 / 3, 0.8, 3, 0.75),
        ("1", "1", 0.5, 1.0, 2 / 3, 1, 0.75),
        ("1", "macro", 0.75, 5 / 6, 11 / 15, 4, 0.75),
        ("1", "weighted", 0.875, 0.75, 23 / 30, 4, 0.75),
    ]
    assert_rows_equal(evaluation.classification_report(spark, served), expected_report)
    day1_metrics = (1.0, 1.0, 1.0, 0.0, 0.0, 0.0)
    day2_metrics = (0.5, 1.0, 2 / 3, -0.5, 0.0, -1 / 3)
    expected_daily = [
        (date(2025, 3, 9), 2, *day1_metrics),
        (date(2025, 3, 10), 2, *day2_metrics),
    ]
    assert_rows_equal(evaluation.performance_comparison(spark, served), expected_daily)
    expected_scorecard = [
        ("1", 2, 0, 0.5, 5, 3, 0.4, 0.75),
        ("2", 0, 1, None, 0, 0, None, None),
    ]
    assert_rows_equal(evaluation.version_scorecard(spark, served), expected_scorecard)


def test_streaming_throughput_and_latency_histogram(spark, served):
    expected_windows = [
        (at(start + offset), 1, 1 / 60)
        for start in (0, DAY)
        for offset in (15, 30, 45, 60)
    ]
    assert_rows_equal(streams.throughput_stream(spark, served), expected_windows)
    buckets_df = streams.latency_histogram_stream(spark, served).filter(
        "upper_bound BETWEEN 0.1 AND 0.75"
    )
    assert_rows_equal(
        buckets_df,
        [
            ("1", bound, count, 2, 1.0)
            for bound, count in [(0.1, 0), (0.25, 1), (0.5, 1), (0.75, 2)]
        ],
    )


def test_streaming_prediction_counts_accuracy_and_drift(spark, served):
    assert_rows_equal(
        streams.prediction_counts_stream(spark, served),
        [("1", "churn", 2), ("1", "no_churn", 3)],
    )
    assert_rows_equal(
        streams.online_accuracy_stream(spark, served),
        [(at(0), 3, 2, 3, 2, 2 / 3), (at(DAY), 2, 1, 5, 3, 0.6)],
    )
    assert_rows_equal(
        streams.request_drift_stream(spark, served), [(0, "tenure", 2, 3.5, 0.5)]
    )


def test_weekly_routing_outcomes_and_per_candidate_versions(spark, tmp_path):
    rows = [("a", 1.0, 1), ("a", 3.0, 0), ("a", math.nan, 0), ("b", None, 1)]
    runs = [
        run("x", 1, 0.5, 0),
        run("failed", 2, None, 10),
        run("y", 3, 0.75, 20),
        run("z", 3, 0.6, 20, candidate="c"),
    ]
    production = make_log_rows("row_id", "model_used latency_s churn", *rows)
    data_dir = create_data_dir(
        tmp_path, production_records=production, training_runs=runs
    )
    week_start = date(2025, 3, 3)
    expected_weekly = [
        (week_start, "a", 3, 2.0, 1 / 3, 0.75),
        (week_start, "b", 1, None, 1.0, 0.25),
    ]
    assert_rows_equal(evaluation.routing_outcomes(spark, data_dir), expected_weekly)
    versions_df = registry.candidate_versions(spark, data_dir).select(
        "run_id", "version", "accuracy_change"
    )
    assert_rows_equal(versions_df, [("x", 1, None), ("y", 2, 0.25), ("z", 1, None)])
