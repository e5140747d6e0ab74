"""Tests for latency buckets, alert rules and record browsing against hand-computed results."""

from dataclasses import replace
from datetime import timedelta

import pytest

from holdfast.functions.times import MINUTE
from holdfast.operators.alerts import (
    HIGH_LATENCY,
    LOW_ACCURACY,
    GaugeEvaluation,
    compute_request_episodes,
)
from holdfast.operators.browsing import browse_records
from holdfast.operators.request_metrics import latency_quantile, aggregate_by_step
from tests.support import assert_rows_equal, at, create_df


def aggregate_latency_steps(spark, latencies):
    requests = [(at(0), latency, None) for latency in latencies]
    return aggregate_by_step(
        create_df(spark, "ts timestamp, latency_s double, error_type string", requests)
    )


@pytest.mark.parametrize(
    ("latencies", "p95"),
    [([0.2] * 90 + [0.4] * 10, 0.375), ([60.0], 10.0), ([None], None)],
)
def test_p95_is_interpolated_within_bucket(spark, latencies, p95):
    assert_rows_equal(
        aggregate_latency_steps(spark, latencies).select(latency_quantile()), [(p95,)]
    )


def test_request_alerts_use_per_rule_threshold_window_and_hold_duration(spark):
    sensitive_rule = replace(
        HIGH_LATENCY,
        name="eager",
        threshold=0.1,
        window=2 * MINUTE,
        hold=MINUTE,
        severity="info",
    )
    episodes_df = compute_request_episodes(
        aggregate_latency_steps(spark, [0.2]), [HIGH_LATENCY, sensitive_rule]
    )
    assert_rows_equal(episodes_df, [(at(15), "eager", "info", at(75), at(120))])


def test_alert_fires_only_if_condition_persists_for_hold_duration(spark):
    values = [(0, 0.7), (315, 0.9), (600, 0.7), (900, 0.9)]
    rows = [("model_accuracy", at(second), value) for second, value in values]
    samples_df = create_df(spark, "series string, ts timestamp, value double", rows)
    episodes_df = GaugeEvaluation.of(
        samples_df, ["series"], [replace(LOW_ACCURACY, hold=5 * MINUTE)]
    ).episodes()
    actual_df = episodes_df.select("pending_since", "firing_since", "last_true")
    assert_rows_equal(actual_df, [(at(0), at(300), at(300)), (at(600), None, at(885))])


def test_rule_durations_must_be_multiples_of_evaluation_interval():
    with pytest.raises(ValueError, match="whole number"):
        replace(HIGH_LATENCY, hold=timedelta(seconds=20))


@pytest.mark.parametrize(
    ("settings", "order"),
    [
        ({}, [4, 3, 2, 1]),
        ({"choice": "No"}, [4, 3, 2]),
        ({"sort_by": "name"}, [2, 3, 1, 4]),
        ({"sort_by": "name", "descending": True}, [1, 3, 2, 4]),
        ({"text": 'LEFT":null'}, [3]),
    ],
)
def test_browse_records_searches_filters_and_sorts(spark, settings, order):
    rows = [
        (1, at(0), "b", "Yes"),
        (2, at(1), "a", "No"),
        (3, at(1), "A", None),
        (4, at(2), None, "yes"),
    ]
    df = create_df(spark, "row_id int, ts timestamp, name string, `left` string", rows)
    result_df = browse_records(df, ["ts"], ["name", "left"], "left", **settings)
    assert_rows_equal(result_df.select("position", "row_id"), enumerate(order, 1))
