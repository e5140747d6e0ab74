"""Tests for the built-in jobs on small synthetic inputs, with hand-computed expected results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import concat

from holdfast.queries import monitoring, quality, registry
from holdfast.telecom import FEATURES
from tests.support import add_parquet_file, assert_rows_equal, at

DRIFT_SERIES = 'feature_drift_statistic{feature="tenure"}'


def create_data_dir(tmp_path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        add_parquet_file(tmp_path, name, rows)
    return str(tmp_path)


def run(
    run_id: str, job_id: int, accuracy: float | None, start_second: int, **overrides
) -> dict:
    defaults = {
        "registry_name": "r",
        "job_kind": "training",
        "candidate": "forest",
        "ended_at": at(start_second + 5),
    }
    return (
        defaults
        | {
            "run_id": run_id,
            "job_id": job_id,
            "test_accuracy": accuracy,
            "started_at": at(start_second),
        }
        | overrides
    )


@pytest.fixture
def runs(tmp_path) -> str:
    tags = [
        {"k": "model_name", "v": "first"},
        {"k": "model_name", "v": "second"},
        {"k": "note", "v": "é" * 51},
    ]
    rows = [
        run("a", 1, 0.78405, 0, fold_accuracy=[0.5, None, 1.0, math.nan], tags=tags),
        run("b", 1, 0.78405, 1),
        run("c", 1, math.nan, 20, ended_at=None),
        run("d", 2, 0.5, 100),
        run("e", 3, 0.6, 200, job_kind="retraining"),
        run("f", 4, 0.7, 300),
        run("g", 5, 0.8, 400, job_kind="retraining", deploy_stage="Production"),
        run("h", 6, None, 500, registry_name="empty"),
    ]
    return create_data_dir(tmp_path, training_runs=rows)


def test_best_runs_are_registered_and_previous_staging_versions_archived(spark, runs):
    assert_rows_equal(
        registry.best_run_per_job(spark, runs).filter("job_id IN (1, 6)"),
        [(1, "a", "forest", 0.78405, 2, 2)],
    )
    expected_versions = [
        ("r", 1, "a", at(20), "Production", "Production", at(20)),
        ("r", 2, "d", at(105), "Staging", "Archived", at(305)),
        ("r", 3, "e", at(205), "Staging", "Archived", at(305)),
        ("r", 4, "f", at(305), "Staging", "Staging", at(305)),
        ("r", 5, "g", at(405), "Production", "Production", at(405)),
    ]
    for _ in range(2):
        assert_rows_equal(
            registry.registry_stages(spark, runs, f"{runs}/output"), expected_versions
        )
    assert_rows_equal(
        spark.read.parquet(f"{runs}/output/registry_versions"), expected_versions
    )
    expected_serving = [
        ("r", 5, "g", 4, "f", "split"),
        ("empty", None, None, None, None, "unavailable"),
    ]
    assert_rows_equal(registry.resolve_serving_versions(spark, runs), expected_serving)


def test_runs_are_summarised_and_formatted_for_display(spark, runs):
    expected_cv_summary = [
        ("a", "forest", 2, 0.75, 0.25),
        ("b", "forest", 0, None, None),
    ]
    assert_rows_equal(
        registry.cv_summary(spark, runs).filter("run_id < 'c'"), expected_cv_summary
    )
    catalog_df = registry.model_catalog(spark, runs).filter("version = 1")
    catalog_df = catalog_df.select("source", "description", "model_name", "cv_mean")
    assert_rows_equal(
        catalog_df,
        [
            (
                "runs:/a/model",
                "Auto-registered forest with test accuracy 0.7841",
                "first",
                0.75,
            )
        ],
    )
    formatted_start = "9 mars 2025, 00:00"
    expected_export = [
        ("a", "78.41%", formatted_start, "Yes", "é" * 50 + "..."),
        ("c", None, formatted_start, "No", None),
    ]
    assert_rows_equal(
        registry.format_run_export(spark, runs).filter("run_id IN ('a', 'c')"),
        expected_export,
    )


def page(scrape_id: int, second: int, *lines: str, instance: str = "a") -> dict:
    return {
        "scrape_id": scrape_id,
        "instance_name": instance,
        "ts": at(second),
        "body": "\n".join(lines),
    }


def format_counter_line(handler: str, status: str, value: object) -> str:
    return f'http_requests_total{{handler="{handler}",method="GET",status="{status}"}} {value}'


def test_scrape_overview_endpoint_stats_and_counter_increases(spark, tmp_path):
    memory_line = "process_resident_memory_bytes 2.622e8"
    first_scrape = page(
        1,
        0,
        format_counter_line("/x", "2xx", 10),
        format_counter_line("/x", "4xx", 5),
        format_counter_line("/x", "5xx", 9),
        memory_line,
    )
    scrapes = [
        first_scrape,
        first_scrape,
        page(2, 60, format_counter_line("/x", "2xx", "4.6e1")),
        page(
            3,
            3_600,
            format_counter_line("/x", "2xx", 18),
            format_counter_line("/y", "4xx", 20),
            format_counter_line("/z", "2xx", "NaN"),
        ),
        page(4, 3_660, "<html>"),
        page(5, 0, format_counter_line("/x", "2xx", 2), instance="b"),
    ]
    data_dir = create_data_dir(tmp_path, metric_scrapes=scrapes)
    expected_overview = [
        (1, "a", at(0), 10.0, 5.0, 15.0, 66.7, 250.1, 10.0),
        (4, "a", at(3_660), *[0.0] * 6),
    ]
    assert_rows_equal(
        monitoring.scrape_overview(spark, data_dir).filter("scrape_id IN (1, 4)"),
        expected_overview,
    )
    expected_ranking = [
        ("/x", "GET", 20.0, 0.0, 20.0, 1),
        ("/y", "GET", 0.0, 20.0, 20.0, 2),
    ]
    assert_rows_equal(monitoring.endpoint_stats(spark, data_dir), expected_ranking)
    expected_increases = [
        (at(0), "/x", "GET", "2xx", 36.0, 0, 0.01),
        (at(3_600), "/x", "GET", "2xx", 18.0, 1, 0.005),
    ]
    assert_rows_equal(
        monitoring.counter_increases(spark, data_dir).filter("status = '2xx'"),
        expected_increases,
    )


def test_gauges_are_forward_filled_and_rolling_max_uses_30_minute_window(
    spark, tmp_path
):
    samples = [(1, 1, 0.9), (2, 1, 0.5), (3, 30, 0.2), (4, 1_800, 0.1), (5, 1_801, 0.1)]
    data_dir = create_data_dir(
        tmp_path,
        metric_scrapes=[
            page(n, second, f"{DRIFT_SERIES} {value}") for n, second, value in samples
        ],
    )
    expected_maxima = [
        (at(1), 0.5, 0.5),
        (at(30), 0.2, 0.5),
        (at(1_800), 0.1, 0.5),
        (at(1_801), 0.1, 0.2),
    ]
    assert_rows_equal(
        monitoring.rolling_max_drift(spark, data_dir),
        [("a", "tenure", *row) for row in expected_maxima],
    )
    expected_grid = [
        (15, 0.5, 1),
        *[(tick, 0.2, 30) for tick in range(30, 1_800, 15)],
        (1_800, 0.1, 1_800),
    ]
    assert_rows_equal(
        monitoring.gauge_grid(spark, data_dir),
        [
            ("a", DRIFT_SERIES, at(tick), value, at(ts))
            for tick, value, ts in expected_grid
        ],
    )


def test_data_quality_metrics(spark, tmp_path):
    record = dict(zip(FEATURES, (1.0, True, False, True, 0, 10.0, 10.0, 1)), churn=0)
    tenures = [1.0, 1.0, 2.0, 3.0, 99.0, math.nan, math.nan, None, math.inf]
    data_dir = create_data_dir(
        tmp_path,
        production_records=[
            record | {"row_id": n, "ts": at(n), "tenure": value}
            for n, value in enumerate(tenures)
        ],
        subscribers=[
            {"row_id": n, "total_charges": text}
            for n, text in enumerate(["", " ", "1d", " 2e1 ", None])
        ],
        feature_baseline=[
            record | {"row_id": tenure, "tenure": tenure} for tenure in (1, 3)
        ],
    )
    is_target_column = concat("table_name", "column_name").isin(
        "production_recordstenure", "subscriberstotal_charges"
    )
    tenure_key = ("production_records", "tenure")
    total_charges_key = ("subscribers", "total_charges")
    expected_missing = [
        (*tenure_key, 1, 3, 0, 4, 4 / 9),
        (*total_charges_key, 1, 0, 1, 2, 0.4),
    ]
    assert_rows_equal(
        quality.missing_values(spark, data_dir).filter(is_target_column),
        expected_missing,
    )
    expected_profiles = [
        (*tenure_key, 3, 1, 5, 1.0, 99.0, 1.0, 3.0, 1),
        (*total_charges_key, 3, 1, 1, 20.0, 20.0, 20.0, 20.0, 0),
    ]
    assert_rows_equal(
        quality.column_profile(spark, data_dir).filter(is_target_column),
        expected_profiles,
    )
    assert_rows_equal(
        quality.duplicate_rows(spark, data_dir),
        [(0, 2, at(0), at(1)), (5, 2, at(5), at(6))],
    )
    expected_checks = [
        ("missing", 4, 81, 4 / 81, None, None),
        ("duplicates", 2, 9, 2 / 9, "warning", "data_quality"),
        ("out_of_range", 1, 9, 1 / 9, "warning", "data_quality"),
    ]
    assert_rows_equal(
        quality.quality_alerts(spark, data_dir, limit=0.1),
        [(date(2025, 3, 3), *check) for check in expected_checks],
    )


@pytest.fixture
def staff(tmp_path) -> str:
    changes = [
        ("patch", 1, {"email": "new"}),
        ("patch", 2, {"email": "new", "username": "late"}),
        ("patch", 2, {"phone": "p1"}),
        ("patch", 2, {"email": None}),
        ("patch", 1, {"phone": None}),
        ("patch", 9, {"username": "nobody"}),
        ("delete", 1, {}),
        ("delete", 1, {}),
        ("delete", 9, {}),
    ]
    changelog = [
        {
            "change_id": n,
            "ts": at(n),
            "change_type": change_type,
            "account_id": account_id,
            "supplied": list(updates),
            **updates,
        }
        for n, (change_type, account_id, updates) in enumerate(changes)
    ]
    defaults = {"username": "u", "user_role": "guest"}
    accounts = [
        defaults | {"account_id": n, "email": f"e{n}", "phone": f"p{n}"} for n in (1, 2)
    ]
    return create_data_dir(
        tmp_path, accounts=accounts, account_changes=changelog + changelog
    )


def read_rejected_changes(spark, data_dir: str):
    return spark.read.parquet(f"{data_dir}/output/snapshot-00000001/rejected").select(
        "change_id", "outcome"
    )
