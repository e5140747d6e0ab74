"""The sf0.001 tables extended with edge-case rows. All rows, including contact details and malformed values, are synthetic."""

from __future__ import annotations

import json
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from holdfast.sources.tables import SCHEMAS, table_path
from holdfast.telecom import FEATURES
from tests.support import add_parquet_file, at, get_data_dir

BASE_RECORD = dict(zip(FEATURES, (12, True, False, True, 0, 840.5, 70.25, 1)))
FIRST_ID = 9_000_000_000
DRIFT_SERIES = 'feature_drift_statistic{feature="tenure"}'


def with_sequential_ids(key: str, rows: list[dict], **shared) -> list[dict]:
    return [{key: FIRST_ID + index, **shared, **row} for index, row in enumerate(rows)]


def format_counter_line(handler: str, status: str, value: object) -> str:
    return f'http_requests_total{{handler="{handler}",method="GET",status="{status}"}} {value}'


def _subscribers() -> list[dict]:
    totals = [" 1e2 ", "1e999", "0x10", "1f", ".5", "5.", "+7", "\t8", "Infinity"]
    rows = [
        {"total_charges": text, "monthly_charges": 5.0, "churn": "Yes"}
        for text in totals
    ]
    rows += [
        {},
        {"monthly_charges": nan},
        {"monthly_charges": inf, "churn": "No"},
        {"churn": "Male", "partner": "nan"},
    ]
    rows += [
        {"internet_service": level, "churn": "No"}
        for level in ("Cable", "dsl", "None", "")
    ]
    rows += [
        {"contract": level, "dependents": "1", "churn": "Yes"}
        for level in ("a.b`c", " padded ", "😀", "～")
    ]
    return with_sequential_ids("row_id", rows)


def _export_lines() -> list[dict]:
    lines = ["header", "", "   ", "\t", '"a""b",",", +7 ,"NA","",2147483648']
    lines += ['a"b', '"open', '"a"b', "," * 20, "," * 21]
    lines += [
        "x," * 18 + "1e3, -.5 ,None",
        '"' + 'q""' * 5_000 + '"',
        '"",' * 5_000,
        "x,y,1.0,n/a, NA,-2147483648",
    ]
    rows = [
        {"line_no": line_no, "line_text": line} for line_no, line in enumerate(lines, 1)
    ]
    return with_sequential_ids("line_id", rows, file_name="odd.csv")


def _feature_rows(**shared) -> list[dict]:
    edge_cases = [
        {"total_charges": inf},
        {"total_charges": -inf},
        {"monthly_charges": nan},
        {"monthly_charges": nan},
    ]
    edge_cases += [
        {"monthly_charges": None},
        {"total_charges": 0.0},
        {"total_charges": -0.0},
        {"churn": 2},
        {"churn": None},
    ]
    return with_sequential_ids(
        "row_id",
        [*edge_cases, *[{}] * 40, dict.fromkeys(BASE_RECORD)],
        **BASE_RECORD,
        churn=1,
        **shared,
    )


def _survey_forms() -> list[dict]:
    rows = [
        {"full_name": name}
        for name in ("a", "A", "á", "a", "B", " b", "-", "", None, " ")
    ]
    rows += [
        {"email": text}
        for text in (
            "a@b.c\n",
            "a@.c",
            "a@b.",
            "a@..c",
            "a@b@c.d",
            "a @b.c",
            "a@" + "." * 9_000,
        )
    ]
    rows += [
        {"monthly_charges": text} for text in ("\n 1e2x", "1e", "-.5.5", "1e999", "e5")
    ]
    rows += [
        {"message": 'le RÉSEAU "message":null\n50%'},
        {"message": "reseau 50 %", "tenure": inf, "contract": ""},
    ]
    defaults = {
        "full_name": "Odd",
        "email": "o@example.org",
        "tenure": 3.0,
        "monthly_charges": "1",
        "total_charges": "2",
    }
    return 2 * with_sequential_ids("submission_id", rows, ts=at(0), **defaults)


def _api_payloads() -> list[dict]:
    batch = {
        "instances": [
            BASE_RECORD | {"y": True},
            BASE_RECORD | {"tenure": "12", "y": "1"},
            {},
        ],
        "label_key": "y",
    }
    batches = [
        batch,
        {"instances": [BASE_RECORD] * 300},
        {"instances": []},
        {"instances": [BASE_RECORD, 1]},
        {"instances": "[]"},
    ]
    surveys = [
        BASE_RECORD | {"paperless_billing": value}
        for value in (1.0, 1.5, " 1e0 ", 2**31, True, [1])
    ]
    surveys += [
        BASE_RECORD | {"contract_two_year": value}
        for value in ("ON", " on", 1.0, 2, "1.0")
    ]
    baselines = [
        {"numeric": {"tenure": [12, 3, 12.5], "a.b": []}},
        {"numeric": None},
        {"numeric": {"tenure": [True]}},
    ]
    rows = [{"endpoint": "/predict", "body": json.dumps(batch)}]
    rows += [
        {"endpoint": "/monitoring/baseline", "body": json.dumps(body)}
        for body in baselines
    ]
    rows += [{"endpoint": "/predict", "body": json.dumps(body)} for body in batches]
    rows += [
        {"endpoint": "/predict", "body": json.dumps(batch) + suffix}
        for suffix in (" x", "]", ",1", "\n")
    ]
    rows += [
        {"endpoint": "/survey/submit", "body": json.dumps(body)} for body in surveys
    ]
    rows += [
        {"endpoint": "/monitoring/baseline", "body": "{}"},
        {"endpoint": "/predict", "body": json.dumps(batch)},
    ]
    return 2 * with_sequential_ids("payload_id", rows, ts=at(0))


def _request_log() -> list[dict]:
    # Covers an outage spanning midnight, a window with exactly 5% slow and 5% failed requests, and boundary values.
    rows = [
        {"ts": at(second), "error_type": "inference"}
        for second in range(-900, 900, 240)
    ]
    rows += [{"latency_s": 0.5}] * 19 + [{"latency_s": 0.6}, {"error_type": ""}]
    rows += [
        {"ts": at(9_000), "latency_s": value} for value in (nan, inf, -1.0, 99.0, None)
    ]
    rows += [
        {"ts": at(20_000 + offset), "logged_at": at(20_600), "model_version": "late"}
        for offset in (0, -1e-6)
    ]
    return 2 * with_sequential_ids(
        "request_id",
        rows,
        ts=at(3_600),
        logged_at=at(0),
        endpoint="/predict",
        model_version="odd",
    )


def _scored_log() -> list[dict]:
    rows = [
        {"ts": at(second), "true_label": label}
        for second, label in ((-1, None), (0, 1), (90_000, None), (5, 7))
    ]
    rows += [
        {"request_id": FIRST_ID + 9, "tenure": float(index % 7), "prediction": 3}
        for index in range(300)
    ]
    rows += [
        {"request_id": FIRST_ID + 9, "true_label": 0, "monthly_charges": inf},
        {"request_id": -1, "tenure": nan},
    ]
    return 2 * with_sequential_ids(
        "row_id",
        rows,
        request_id=FIRST_ID,
        ts=at(0),
        model_version="odd",
        prediction=1,
        **BASE_RECORD,
    )


def _metric_scrapes() -> list[dict]:
    scrapes = [
        (
            -3_600,
            [
                "model_accuracy 0.5",
                f"{DRIFT_SERIES} 0.9",
                format_counter_line("/a b{}", "2xx", 5),
                format_counter_line("/only", "5xx", 1),
            ],
        ),
        (
            -1_800,
            [
                f"{DRIFT_SERIES} 0.1",
                format_counter_line("/a b{}", "2xx", 9),
                format_counter_line("/a b{}", "2xx", "1.2e+01"),
            ],
        ),
        (0, ["model_accuracy 0.1", f"{DRIFT_SERIES} 0.9"]),
        (0, ["model_accuracy 0.1", "model_accuracy 0.8", f"{DRIFT_SERIES} 0.2"]),
        (
            1,
            [
                "model_accuracy 0.7",
                "model_accuracy 1e999",
                "model_accuracy 0.9\r",
                " model_accuracy 0.9",
            ],
        ),
        (
            2,
            [
                "model_accuracy 0.9",
                "process_resident_memory_bytes 1048576",
                "process_resident_memory_bytes 2",
            ],
        ),
        (
            100_000,
            [
                "model_accuracy 0.3",
                f"{DRIFT_SERIES} 0.3",
                format_counter_line("/a b{}", "2xx", 3),
                format_counter_line("", "2xx", 3),
            ],
        ),
        (
            101_001,
            [
                "model_accuracy 0.9",
                f"{DRIFT_SERIES} 0.8",
                format_counter_line("/a b{}", "2xx", "NaN"),
            ],
        ),
    ]
    rows = [{"ts": at(second), "body": "\n".join(lines)} for second, lines in scrapes]
    rows += [{"instance_name": "brief", "ts": at(1), "body": "model_accuracy 0.1"}]
    rows += [
        {"instance_name": "quiet", "ts": at(second), "body": f"{DRIFT_SERIES} 0.5"}
        for second in (0, 7_201)
    ]
    return 2 * with_sequential_ids("scrape_id", rows, instance_name="odd")


def _training_runs() -> list[dict]:
    kinds_and_stages = [
        ("retraining", None),
        ("training", None),
        ("other", "Odd"),
        ("training", None),
        ("training", "Production"),
    ]
    rows = [
        {"job_kind": kind, "deploy_stage": stage, "test_accuracy": 0.78405}
        for kind, stage in kinds_and_stages
    ]
    rows += [
        {"registry_name": "empty", "test_accuracy": value} for value in (nan, inf, None)
    ]
    edge_case_folds = ([0.1] * 3, [], [None, inf, 1.0])
    rows += [
        {"job_id": -1, "test_accuracy": 0.5, "fold_accuracy": folds}
        for folds in edge_case_folds
    ]
    rows += [
        {"tags": [{"k": "note", "v": note}, {"k": "note", "v": "second"}]}
        for note in ("😀" * 50, "😀" * 51, None)
    ]
    defaults = {
        "registry_name": "odd",
        "job_kind": "training",
        "candidate": "forest",
        "started_at": at(2.5 * 3_600),
    }
    return [
        {"run_id": f"odd-{index}", **row}
        for index, row in enumerate(with_sequential_ids("job_id", rows, **defaults))
    ]


def _accounts() -> list[dict]:
    rows = [
        {"email": "twin@example.org"},
        {"email": "twin@example.org"},
        {"email": "", "username": " é" * 20_000},
    ]
    rows += [{"account_id": 2**63 - 1}]
    return with_sequential_ids(
        "account_id", rows, username="odd", phone="+15550000", user_role="guest"
    )


def _account_changes() -> list[dict]:
    rows = [
        {"account_id": FIRST_ID + n, "email": "twin@example.org", "supplied": ["email"]}
        for n in (0, 1)
    ]
    rows += [
        {
            "account_id": FIRST_ID + n,
            "phone": "+15550001\n",
            "supplied": ["phone", None],
        }
        for n in (2, 1)
    ]
    rows += [
        {"supplied": fields} for fields in (None, ["unknown"], ["email"], ["username"])
    ]
    rows += [
        {"change_type": change_type}
        for change_type in ("delete", "delete", "rename", "existing", "insert")
    ]
    return 2 * with_sequential_ids(
        "change_id", rows, ts=at(0), change_type="patch", account_id=FIRST_ID
    )


EDGE_CASE_ROWS = {
    "subscribers": _subscribers(),
    "export_lines": _export_lines(),
    "feature_baseline": _feature_rows(),
    "production_records": _feature_rows(ts=at(86_400)),
    "survey_forms": _survey_forms(),
    "api_payloads": _api_payloads(),
    "payload_timings": [],
    "request_log": _request_log(),
    "scored_log": _scored_log(),
    "metric_scrapes": _metric_scrapes(),
    "training_runs": _training_runs(),
    "accounts": _accounts(),
    "account_changes": _account_changes(),
}


def load_table_with_edge_cases(name: str) -> list[dict]:
    return (
        pq.read_table(table_path(get_data_dir("sf0.001"), name)).to_pylist()
        + EDGE_CASE_ROWS[name]
    )


def write_edge_case_tables(data_dir: Path) -> None:
    for name in SCHEMAS:
        rows = load_table_with_edge_cases(name)
        for part in (rows[::2], rows[1::2]):
            add_parquet_file(data_dir, name, part)
