"""Tests that reads per micro-batch stay bounded in long-running streams. All data is synthetic."""

import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from holdfast.functions.times import HOUR
from holdfast.queries import streams
from holdfast.sources.result_tables import ResultTable
from holdfast.sources.tables import SCHEMAS, read_table, table_path
from holdfast.streaming.gauges import GaugeAlerts
from holdfast.streaming.predictions import OnlineAccuracy, RequestDrift
from holdfast.streaming.windows import ErrorAlert
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    at,
    run_sql,
    get_reference_sql,
)

SECONDS_PER_DELIVERY = 3_600


def requests(delivery: int) -> list[dict]:
    seconds = range(
        delivery * SECONDS_PER_DELIVERY, (delivery + 1) * SECONDS_PER_DELIVERY, 100
    )
    return [
        {
            "request_id": s,
            "ts": at(s),
            "error_type": "inference" if s % 5_000 < 3_000 else None,
        }
        for s in seconds
    ]


def scored_records(delivery: int) -> list[dict]:
    """Generate one batch of records. Each request has seven, may span batches, and only its last record is labeled."""
    return [
        {
            "row_id": n,
            "request_id": n // 7 * 100,
            "ts": at(n * 60),
            "prediction": n % 2,
            "tenure": n % 11,
        }
        | {"true_label": 1 if n % 7 == 6 else None}
        for n in range(delivery * 60, (delivery + 1) * 60)
    ]


def page(second: int, drift: float, accuracy: float, instance: str = "a") -> dict:
    body = f'feature_drift_statistic{{feature="tenure"}} {drift}\nmodel_accuracy {accuracy}'
    return {
        "scrape_id": second,
        "instance_name": instance,
        "ts": at(second),
        "body": body,
    }


def pages(delivery: int) -> list[dict]:
    rng = random.Random(delivery)
    start = delivery * SECONDS_PER_DELIVERY
    seconds = range(start + 7, start + SECONDS_PER_DELIVERY, 300)
    regular_scrapes = [
        page(second, rng.choice([0.1] * 9 + [0.3]), rng.choice([0.7] * 4 + [0.9]))
        for second in seconds
    ]
    return regular_scrapes + [page(start, 0.3, 0.7, "seldom")] * (delivery % 4 == 0)


def measure_reads_per_batch(
    spark, job, table_name: str, batches: list[list[dict]], data_dir, monkeypatch
) -> list[tuple[int, int]]:
    """Stream the batches with one injected failure and return the stored (rows, files) read by each micro-batch."""
    reads_by_batch = defaultdict(list)
    original_handle = job.handle
    original_read_where = ResultTable.read_where
    batch_ids = []

    def handle_with_failure(batch_df, batch_id):
        batch_ids.append(batch_id)
        reads_by_batch[batch_id].clear()
        original_handle(batch_df, batch_id)
        if batch_ids.count(7) == 1:
            raise RuntimeError("stopped for the test")

    def spy_read_where(table, condition):
        df = original_read_where(table, condition)
        reads_by_batch[batch_ids[-1]].append(
            df.select(input_file_name().alias("file")).collect()
        )
        return df

    for rows in batches:
        add_parquet_file(data_dir, table_name, rows)
    # The file source orders files by modification time, which can tie when they are written in quick succession.
    for minute, file in enumerate(
        sorted(Path(table_path(data_dir, table_name)).iterdir()), 1
    ):
        os.utime(file, (60 * minute, 60 * minute))
    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(table_path(data_dir, table_name))
    )
    job.handle, job.state_partitions = handle_with_failure, 1
    with monkeypatch.context() as patch:
        patch.setattr(ResultTable, "read_where", spy_read_where)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
    return [
        (sum(map(len, reads)), sum(len(set(files)) for files in reads))
        for reads in reads_by_batch.values()
    ]


def with_late_duplicate(batches: list[list[dict]]) -> list[list[dict]]:
    return [*batches[:-1], [*batches[-1], batches[0][0]]]


def test_reads_stay_bounded_with_restart_and_late_duplicate(
    spark, tmp_path, monkeypatch
):
    job = ErrorAlert(spark, str(tmp_path / "output"), period=HOUR)
    batches = [*map(requests, range(21))]
    reads = measure_reads_per_batch(
        spark, job, "request_log", with_late_duplicate(batches), tmp_path, monkeypatch
    )
    assert_rows_equal(
        job.result(), run_sql(get_reference_sql(streams.error_alert_stream), tmp_path)
    )
    row_counts, file_counts = zip(*reads)
    assert (
        len(row_counts) == 21
        and max(row_counts[8:]) <= max(row_counts[:8])
        and max(file_counts[8:]) <= max(file_counts[:8])
    )


def test_online_accuracy_buffers_unlabeled_records_in_state_and_reads_only_hourly_aggregates(
    spark, tmp_path, monkeypatch
):
    job = OnlineAccuracy(spark, str(tmp_path / "output"))
    batches = [*map(scored_records, range(21))]
    reads = measure_reads_per_batch(
        spark, job, "scored_log", with_late_duplicate(batches), tmp_path, monkeypatch
    )
    assert_rows_equal(
        job.result(),
        run_sql(get_reference_sql(streams.online_accuracy_stream), tmp_path),
    )
    assert len(reads) == 21 and all(
        row_count <= 2 * hour + 1 and file_count <= 2
        for hour, (row_count, file_count) in enumerate(reads)
    )


def test_request_drift_reads_only_recent_request_buckets(spark, tmp_path, monkeypatch):
    add_parquet_file(
        tmp_path,
        "feature_baseline",
        [{"row_id": tenure, "tenure": tenure} for tenure in range(9)],
    )
    baseline_df = read_table(spark, str(tmp_path), "feature_baseline")
    job = RequestDrift(baseline_df, f"{tmp_path}/output", ids_per_bucket=500)
    batches = [*map(scored_records, range(9))]
    row_counts, _ = zip(
        *measure_reads_per_batch(
            spark,
            job,
            "scored_log",
            with_late_duplicate(batches),
            tmp_path,
            monkeypatch,
        )
    )
    assert_rows_equal(
        job.result(), run_sql(get_reference_sql(streams.request_drift_stream), tmp_path)
    )
    assert max(row_counts) < 3 * len(batches[0])


def test_gauge_alerts_persist_state_and_late_scrapes_update_past_episodes(
    spark, tmp_path, monkeypatch
):
    late_scrapes = [
        page(3 * SECONDS_PER_DELIVERY + second, 0.9, 0.95)
        for second in range(0, 3_000, 300)
    ]
    batches = [
        *map(pages, range(8)),
        [*late_scrapes, page(3 * SECONDS_PER_DELIVERY, 0.1, 0.9, "seldom")],
        pages(8),
    ]
    job = GaugeAlerts(spark, str(tmp_path / "output"), period=HOUR)
    reference_sql = get_reference_sql(streams.gauge_alerts_stream)
    row_counts, _ = zip(
        *measure_reads_per_batch(
            spark, job, "metric_scrapes", batches, tmp_path, monkeypatch
        )
    )
    assert_rows_equal(job.result(), run_sql(reference_sql, tmp_path))
    assert row_counts[7] <= row_counts[3] < row_counts[8]
    assert read_table(spark, str(tmp_path), "metric_scrapes").count() > row_counts[7]
