"""End-to-end CLI tests, from billing file ingestion to predictions and reports."""

import json

import pytest

from holdfast import cli
from holdfast.sources.tables import table_path
from tests.odd_tables import load_table_with_edge_cases


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str, **options: object):
        cli.main([*args, *[f"--{name}={value}" for name, value in options.items()]])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_ingests_billing_files_and_builds_features(command, tmp_path):
    export_dir = tmp_path / "export"
    lines = load_table_with_edge_cases("export_lines")
    export_dir.mkdir()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with (export_dir / line["file_name"]).open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    row_count = command("ingest", export=export_dir, output=tmp_path)["rows"]
    assert 0 < row_count < len(lines)
    assert (
        command("snapshot", dataset=tmp_path / "subscribers", store=tmp_path / "store")[
            "num_rows"
        ]
        == row_count
    )
    assert (
        "tenure"
        in command(
            "features", raw=tmp_path / "subscribers", output=tmp_path, format="csv"
        )["features"]
    )
    assert (
        command("quality", dataset=tmp_path / "features", output=tmp_path)["num_rows"]
        == row_count
    )


def test_trains_retrains_promotes_and_serves_model(command, odd_data, tmp_path):
    paths = {"registry": tmp_path / "registry", "output": tmp_path}
    train_options = {
        "raw": table_path(odd_data, "subscribers"),
        "candidates": "logistic",
    }
    dataset_paths = {
        "baseline": table_path(odd_data, "feature_baseline"),
        "production": table_path(odd_data, "production_records"),
    }
    assert command("train", **paths, **train_options)["stage"] == "Production"
    assert (
        command("retrain", mode="combined", **paths, **train_options, **dataset_paths)[
            "stage"
        ]
        == "Staging"
    )
    assert command("promote", registry=paths["registry"], version=2)["version"] == 3
    assert {
        metrics["version"]
        for metrics in command("evaluate", test=tmp_path / "test", **paths)["classes"]
    } == {3}
    assert (
        command("predict", payloads=table_path(odd_data, "api_payloads"), **paths)["ok"]
        > 0
    )
    assert (
        command("monitor", output=tmp_path, **dataset_paths)["drift_analysis"]["status"]
        == "completed"
    )


def test_runs_builtin_job_by_name(command, odd_data, tmp_path):
    assert (
        command("run", "psi_drift_check", data=odd_data, output=tmp_path)["rows"] == 6
    )
    assert (tmp_path / "stability_report.json").exists()
