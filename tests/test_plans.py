"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from holdfast.queries import drift, evaluation, features, monitoring, sampling
from tests.support import get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.balanced_class_weights,
        features.standardize_features,
        features.label_encode_categories,
    ],
    ids=lambda job: job.__name__,
)
def test_fitted_state_is_applied_without_shuffle(spark, odd_data, job):
    assert "Exchange" not in get_query_plan(job(spark, odd_data))


def test_deduplication_preserves_predicate_pushdown_and_column_pruning(spark, odd_data):
    plan = get_query_plan(evaluation.confusion_matrix(spark, odd_data))
    assert "PushedFilters: [IsNotNull(true_label)]" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,model_version:string,prediction:int,true_label:int>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [monitoring.counter_increases, monitoring.gauge_grid],
    ids=lambda job: job.__name__,
)
def test_metric_scrapes_are_parsed_once(spark, odd_data, job):
    result_df = job(spark, odd_data)
    result_df.toArrow()
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"Scan parquet", final_plan)) == 1


def test_weekly_psi_uses_single_scan_for_all_weeks_and_features(spark, odd_data):
    assert get_query_plan(drift.weekly_psi(spark, odd_data)).count("ReadSchema") == 1
