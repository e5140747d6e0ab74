"""Tests for readers and sinks. The malformed and corrupt inputs are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions.json_values import json_number_or_boolean, with_json_object
from holdfast.plans.preprocessing import ingest_export
from holdfast.queries import browsing, drift, ingestion
from holdfast.session import session_setting
from holdfast.sources import files
from holdfast.sources.billing_export import read_lines
from holdfast.sources.datasets import (
    DatasetIssue,
    try_read_dataset,
    read_dataset_if_exists,
)
from holdfast.sources.production_table import ProductionTable
from holdfast.sources.version_store import VersionStore
from tests.support import add_parquet_file, assert_rows_equal, at, create_df


@pytest.mark.parametrize(
    ("name", "content", "problem"),
    [
        ("a.csv", None, DatasetIssue.ABSENT),
        ("a.csv", b"", DatasetIssue.NO_BYTES),
        ("a.csv", b"\n", DatasetIssue.NO_COLUMNS),
        ("a.csv", b"x,y\n", DatasetIssue.NO_ROWS),
        ("a.csv.gz", b"x,y\n1,2\n", DatasetIssue.UNREADABLE),
        ("a.parquet", b"x,y\n1,2\n", DatasetIssue.UNREADABLE),
        ("a.csv", b"x,y\n1,2\n", None),
    ],
)
def test_try_read_dataset_reports_issue(spark, tmp_path, name, content, problem):
    if content is not None:
        (tmp_path / name).write_bytes(content)
    assert try_read_dataset(spark, str(tmp_path / name)).problem is problem


def test_corrupt_dataset_is_not_treated_as_missing(spark, tmp_path):
    assert browsing.browse_production(spark, str(tmp_path)).count() == 0
    (tmp_path / "a.parquet").write_bytes(b"junk")
    with pytest.raises(OSError, match="cannot be read"):
        read_dataset_if_exists(spark, str(tmp_path / "a.parquet"))


def test_export_lines_are_numbered_across_splits_and_malformed_lines_quarantined(
    spark, split_up, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name in "ab":
        records = [f"{name}{n}" for n in range(300)]
        (export_dir / f"{name}.csv").write_text(
            "\n".join(["header", *records, 'x"y', "", "," * 21])
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = read_lines(spark, [str(tmp_path / "elsewhere"), str(export_dir)])
    typed_df = ingest_export(lines_df, str(tmp_path)).select("line_id", "customer_id")
    assert_rows_equal(
        typed_df,
        [
            (start + n, f"{name}{n}")
            for name, start in (("a", 2), ("b", 306))
            for n in range(300)
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_no", "reason"
    )
    assert_rows_equal(
        quarantine_df, 2 * [(302, "broken_quoting"), (304, "too_many_fields")]
    )
    with pytest.raises(FileNotFoundError, match="no billing export"):
        read_lines(spark, [str(tmp_path / "elsewhere")])


def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark):
    valid_bodies = {'{"a":1,"a":2}': 2.0, ' {"a" : true}\n': 1.0}
    valid_bodies |= {'{"a":1e999}': None, '{"A":1}': None, '{"\\u0061":-0.5}': -0.5}
    invalid_bodies = ['{"a":1}x', '{"a":1}]', '{"a":1},{}', '{"a":NaN}', "{'a':1}"]
    invalid_bodies += ['{"a":1,}', '{"a":01}', "[{}]", '"{}"', "", None]
    parsed_df = with_json_object(
        create_df(
            spark, "body string", [(body,) for body in [*valid_bodies, *invalid_bodies]]
        ),
        "body",
        "found",
    )
    actual_df = parsed_df.select(
        "body", col("found").isNotNull(), json_number_or_boolean(col("found")["a"])
    )
    expected = [(body, True, value) for body, value in valid_bodies.items()] + [
        (body, False, None) for body in invalid_bodies
    ]
    assert_rows_equal(actual_df.union(actual_df), 2 * expected)


def test_invalid_payloads_are_quarantined(spark, tmp_path):
    baselines = [
        {"numeric": {"a": [2, 1], "b": [3]}},
        {"numeric": {"b": [5, 4]}},
        {"numeric": {"b": ["6"]}},
    ]
    payloads = [
        ("/monitoring/baseline", json.dumps(baseline)) for baseline in baselines
    ]
    payloads += [("/predict", "{"), ("/survey/submit", "[]")]
    rows = [
        {"payload_id": n, "ts": at(n), "endpoint": endpoint, "body": body}
        for n, (endpoint, body) in enumerate(payloads)
    ]
    add_parquet_file(tmp_path, "api_payloads", rows)

    def run_and_read(job, table: str, *columns: str):
        job(spark, str(tmp_path), f"{tmp_path}/output")
        return spark.read.parquet(f"{tmp_path}/output/{table}").select(*columns)

    assert_rows_equal(
        run_and_read(
            ingestion.explode_predict_payloads, "quarantine", "body", "reason"
        ),
        [("{", "bad_input")],
    )
    assert_rows_equal(
        run_and_read(
            ingestion.validate_single_records, "quarantine", "body", "bad_fields"
        ),
        [("[]", ["body"])],
    )
    assert_rows_equal(
        run_and_read(
            drift.replace_drift_baseline, "baseline", "feature", "sorted_values"
        ),
        [("b", [4.0, 5.0])],
    )
    assert_rows_equal(
        run_and_read(drift.replace_drift_baseline, "rejects", "payload_id"), [(2,)]
    )


def test_production_table_append_aligns_schema_and_is_idempotent(spark, tmp_path):
    table = ProductionTable(
        spark, str(tmp_path / "table"), "id int, ts timestamp, note string"
    )
    assert table.read().count() == 0
    second_batch_df = create_df(
        spark, "note string, ts timestamp, id int", [("b", at(0), 2)]
    )
    assert table.append(
        create_df(spark, "id int, ts timestamp", [(1, at(-1))]), "week/1"
    )
    assert table.append(second_batch_df, "week/2") and not table.append(
        second_batch_df, "week/2"
    )
    assert_rows_equal(
        table.read(), [(1, at(-1), None, at(-1).date()), (2, at(0), "b", at(0).date())]
    )
    with pytest.raises(ValueError, match="no columns named extra"):
        table.append(second_batch_df.withColumn("extra", lit(1)), "week/3")


def test_version_digests_match_only_for_identical_rows(spark, tmp_path):
    schema = "a string, b string, c array<int>"
    store = VersionStore(spark, str(tmp_path))
    rows = [("x", None, [1, None]), ("y", "z", None)]
    original = store.store("first", create_df(spark, schema, rows))
    duplicate = store.store(
        "again", create_df(spark, schema, rows[::-1]).repartition(3)
    )
    assert (duplicate.digest, duplicate.same_as, original.same_as) == (
        original.digest,
        "first",
        None,
    )

    near_duplicates = [
        (None, "x", [1, None]),
        ("x", "", [1, None]),
        ("x", None, [None, 1]),
    ]
    variants = [rows * 2, rows * 3, [], *[[row, rows[1]] for row in near_duplicates]]
    for i, variant in enumerate(variants):
        stored = store.store(str(i), create_df(spark, schema, variant))
        assert stored.same_as is None
        assert_rows_equal(store.restore(stored.digest), variant)


def test_restore_rejects_unknown_and_modified_versions(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    digest = store.store("numbers", spark.range(0, 5, 1, 1)).digest
    with pytest.raises(LookupError):
        store.restore("0" * 64)
    content_dir = tmp_path / "content" / digest
    pq.write_table(
        pq.read_table(next(content_dir.glob("*.parquet"))),
        content_dir / "smuggled.parquet",
    )
    with pytest.raises(ValueError, match="no longer matches"):
        store.restore(digest)


def test_publishing_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "done")
    with pytest.raises(InterruptedError), files.publishing(spark, path) as staging_dir:
        files.write_json(spark, f"{staging_dir}/part.json", 1)
        raise InterruptedError
    assert files.list_child_names(spark, str(tmp_path)) == []
    assert try_read_dataset(spark, str(tmp_path)).problem is DatasetIssue.NO_BYTES
    files.publish_json(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_json(spark, path, "second")
    assert files.read_json(spark, path) == "first"
