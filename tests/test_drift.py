"""Tests for drift metrics: hand-computed cases, approximation error bounds and reports."""

import json
from collections import defaultdict

import numpy as np
import pytest
from holdfast.queries import drift, quality
from holdfast.telecom import CONTINUOUS_FEATURES
from tests.odd_tables import load_table_with_edge_cases
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    run_sql,
    get_reference_sql,
    to_sorted_tuples,
)


def column(spark, values):
    return create_df(spark, "x double", [(value,) for value in values])


def finite_values(table_name: str) -> dict[tuple, np.ndarray]:
    """Return finite values keyed by (model version, feature). The version is None for unversioned tables."""
    groups = defaultdict(list)
    for row in {
        row["row_id"]: row for row in load_table_with_edge_cases(table_name)
    }.values():
        for feature in CONTINUOUS_FEATURES:
            if row[feature] is not None and np.isfinite(row[feature]):
                groups[row.get("model_version"), feature].append(row[feature])
    return {key: np.array(values, float) for key, values in groups.items()}


def assert_is_decile(cut_point: float, decile: int, values: np.ndarray) -> None:
    target_rank = len(values) * decile / 10
    tolerance = len(values) / 1_000 + 1
    assert (
        cut_point in values
        and (values < cut_point).sum() <= target_rank + tolerance
        and (values <= cut_point).sum() >= target_rank - tolerance
    )
    assert cut_point == {0: values.min(), 10: values.max()}.get(decile, cut_point)


def test_approx_deciles_are_within_error_bound(spark, odd_data):
    production = finite_values("scored_log")
    cut_points = to_sorted_tuples(drift.quantile_cuts_approx(spark, odd_data))
    assert len(cut_points) == 11 * len(production)
    for version, feature, decile, value_count, cut_point in cut_points:
        assert value_count == len(production[version, feature])
        assert_is_decile(cut_point, decile, production[version, feature])


def test_psi_is_exact_given_approx_cut_points(spark, odd_data):
    baseline = finite_values("feature_baseline")
    production = finite_values("scored_log")
    scores = to_sorted_tuples(drift.psi_approx(spark, odd_data))
    assert len(scores) == len(production)
    for version, feature, value_count, cut_points, psi in scores:
        for decile, cut_point in enumerate(cut_points):
            assert_is_decile(cut_point, decile, baseline[None, feature])
        samples = baseline[None, feature], production[version, feature]
        histograms = [
            np.histogram(sample, np.unique(cut_points))[0] for sample in samples
        ]
        b, p = (np.maximum(counts / counts.sum(), 1e-6) for counts in histograms)
        assert (value_count, psi) == (
            len(production[version, feature]),
            pytest.approx(((p - b) * np.log(p / b)).sum()),
        )


def test_drift_report_uses_distance_metrics_for_large_baseline(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    assert_rows_equal(
        quality.drift_report(spark, data_dir, str(tmp_path)),
        run_sql(get_reference_sql(quality.drift_report), data_dir),
    )
    column_reports = json.loads(next(tmp_path.glob("drift_report_*.json")).read_text())[
        "columns"
    ]
    assert {report["method"] for report in column_reports} == {
        "wasserstein",
        "jensen_shannon",
    }
