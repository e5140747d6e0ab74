"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.functions.times import HOUR
from holdfast.queries import streams
from holdfast.sources.result_tables import PeriodTable
from holdfast.sources.tables import read_table_stream
from holdfast.streaming.base import StreamJob
from holdfast.streaming.late_requests import MinuteCounts
from holdfast.streaming.notices import AlertNotices
from holdfast.streaming.windows import ErrorAlert
from tests.odd_tables import load_table_with_edge_cases
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    at,
    get_data_dir,
    create_df,
    run_sql,
    get_reference_sql,
    run_streams_until,
)

SOURCE_TABLES = {
    streams.request_counters_stream: "request_log",
    streams.latency_histogram_stream: "request_log",
    streams.throughput_stream: "request_log",
    streams.latency_p95_stream: "request_log",
    streams.error_alert_stream: "request_log",
    streams.alert_notices_stream: "request_log",
    streams.late_request_backfill: "request_log",
    streams.prediction_counts_stream: "scored_log",
    streams.online_accuracy_stream: "scored_log",
    streams.request_drift_stream: "scored_log",
    streams.latest_gauges_stream: "metric_scrapes",
    streams.gauge_alerts_stream: "metric_scrapes",
}


def crash_before_commit(monkeypatch) -> None:
    """Make streams fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_start = StreamJob.start

    def start_with_crash(job, *args, **kwargs):
        original_handle = job.handle

        def handle_and_crash(batch_df, batch_id):
            original_handle(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(job, "handle", handle_and_crash)
        return original_start(job, *args, **kwargs)

    monkeypatch.setattr(StreamJob, "start", start_with_crash)


def request(
    request_id: int, second: float, error_type: str | None = None, delay: float = 0
) -> dict:
    timestamps = {"ts": at(second), "logged_at": at(second + delay)}
    return {
        "request_id": request_id,
        **timestamps,
        "model_version": "1",
        "error_type": error_type,
    }


@pytest.mark.parametrize("job", SOURCE_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    add_parquet_file(
        data_dir, "feature_baseline", load_table_with_edge_cases("feature_baseline")
    )
    rows = load_table_with_edge_cases(SOURCE_TABLES[job])
    random.Random(1).shuffle(rows)

    add_parquet_file(data_dir, SOURCE_TABLES[job], rows[: len(rows) * 3 // 5])
    assert_rows_equal(
        job(spark, str(data_dir), output_dir), run_sql(get_reference_sql(job), data_dir)
    )

    add_parquet_file(data_dir, SOURCE_TABLES[job], rows[len(rows) // 2 :])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        crash_before_commit(patch)
        job(spark, str(data_dir), output_dir)
    assert_rows_equal(
        job(spark, str(data_dir), output_dir), run_sql(get_reference_sql(job), data_dir)
    )


def test_alert_spans_periods_and_is_interrupted_by_late_successes(spark, tmp_path):
    job = ErrorAlert(spark, str(tmp_path / "output"), period=HOUR)
    batches = [
        [request(second, second, "inference") for second in range(3_000, 3_600, 100)],
        [request(second, second, "inference") for second in range(3_600, 7_500, 100)],
        [request(-n, 3_300) for n in range(1, 100)],
    ]
    for rows in batches:
        add_parquet_file(tmp_path, "request_log", rows)
        result_df = job.catch_up(read_table_stream(spark, str(tmp_path), "request_log"))
        assert_rows_equal(
            result_df, run_sql(get_reference_sql(streams.error_alert_stream), tmp_path)
        )


def test_notifications_are_emitted_exactly_once_across_restarts(spark, tmp_path):
    failures = [request(second, second, "inference") for second in range(0, 1_500, 60)]
    for rows in (failures[:15], failures[10:] + [request(9_000, 9_000)]):
        add_parquet_file(tmp_path, "request_log", rows)
        notifications_df = streams.alert_notices_stream(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows_equal(
        notifications_df.select("ts", "notice"),
        [(at(615), "firing"), (at(1_755), "resolved")],
    )


def test_late_requests_emit_and_retract_notifications(spark, tmp_path):
    job = AlertNotices(spark, str(tmp_path / "output"))

    def process_requests(rows: list[dict]):
        add_parquet_file(tmp_path, "request_log", rows)
        return job.catch_up(
            read_table_stream(spark, str(tmp_path), "request_log")
        ).select("ts", "notice")

    assert_rows_equal(process_requests([request(9_000, 9_000)]), [])
    notifications = [(at(615), "firing"), (at(1_755), "resolved")]
    assert_rows_equal(
        process_requests(
            [request(second, second, "inference") for second in range(0, 1_500, 60)]
        ),
        notifications,
    )
    assert_rows_equal(
        process_requests([request(-second, second) for second in range(1, 1_500)]), []
    )
    changelog = [
        (*notification, change) for notification in notifications for change in (1, -1)
    ]
    assert_rows_equal(job.sent.read().select("ts", "notice", "change"), changelog)


def test_alert_is_reported_when_traffic_stops_after_errors(spark, tmp_path):
    job = AlertNotices(spark, str(tmp_path / "output"))
    add_parquet_file(
        tmp_path,
        "request_log",
        [request(second, second, "inference") for second in range(0, 1_081, 60)],
    )
    notifications_df = job.catch_up(
        read_table_stream(spark, str(tmp_path), "request_log")
    )
    assert_rows_equal(
        notifications_df.select("ts", "notice"),
        [(at(615), "firing"), (at(1_395), "resolved")],
    )
    assert_rows_equal(job.sent.read().select("ts", "notice"), [(at(615), "firing")])


def test_idle_stream_emits_notifications_exactly_once_across_restarts(spark, tmp_path):
    def run_until(min_sent: int, clock_speed: float) -> AlertNotices:
        job = AlertNotices(spark, str(tmp_path / "output"), clock_speed=clock_speed)
        job.state_partitions = 1
        query = job.start(
            read_table_stream(spark, str(tmp_path), "request_log"), every="1 second"
        )
        run_streams_until(
            lambda: query.lastProgress and job.sent.read().count() >= min_sent, query
        )
        return job

    # The errors stop before the alert's pending period ends, so it both fires and resolves while the stream is idle.
    add_parquet_file(
        tmp_path,
        "request_log",
        [request(second, second, "inference") for second in range(0, 601, 60)],
    )
    fired = (at(615), "firing", 1)
    resolved = (at(915), "resolved", 1)
    assert_rows_equal(
        run_until(1, clock_speed=4).sent.read().select("ts", "notice", "change"),
        [fired],
    )
    assert_rows_equal(
        run_until(2, clock_speed=300).sent.read().select("ts", "notice", "change"),
        [fired, resolved],
    )

    add_parquet_file(tmp_path, "request_log", [request(630, 630, "inference")])
    corrected = [fired, resolved, (at(915), "resolved", -1), (at(945), "resolved", 1)]
    assert_rows_equal(
        run_until(4, clock_speed=300).sent.read().select("ts", "notice", "change"),
        corrected,
    )


def test_notifications_match_replayed_alert_history(spark):
    job = streams.alert_notices_stream
    data_dir = get_data_dir("sf0.01")
    assert_rows_equal(job(spark, data_dir), run_sql(get_reference_sql(job), data_dir))


def test_late_requests_are_deferred_until_backfill(spark, tmp_path):
    job = MinuteCounts(spark, str(tmp_path / "output"))
    add_parquet_file(
        tmp_path,
        "request_log",
        [request(1, 5, delay=600), request(2, 6, "inference", delay=601)],
    )
    assert_rows_equal(
        job.catch_up(read_table_stream(spark, str(tmp_path), "request_log")),
        [(at(0), "1", 1, 0, 1, 0, False)],
    )
    assert_rows_equal(job.late.read().select("request_id"), [(2,)])

    job.backfill()
    job.backfill()
    add_parquet_file(tmp_path, "request_log", [request(3, 7)])
    assert_rows_equal(
        job.catch_up(read_table_stream(spark, str(tmp_path), "request_log")),
        [(at(0), "1", 2, 0, 2, 1, True)],
    )


def test_resuming_with_different_job_or_period_raises(spark, tmp_path):
    add_parquet_file(tmp_path, "request_log", [])
    stream_df = read_table_stream(spark, str(tmp_path), "request_log")
    output_dir = str(tmp_path / "output")
    assert ErrorAlert(spark, output_dir).catch_up(stream_df).count() == 0
    for incompatible_job in (
        ErrorAlert(spark, output_dir, period=HOUR),
        MinuteCounts(spark, output_dir),
    ):
        with pytest.raises(ValueError, match="belongs to"):
            incompatible_job.start(stream_df)


def test_batch_retry_is_idempotent_after_partition_loss(spark, tmp_path):
    schema = "ts timestamp, total bigint"
    table = PeriodTable(spark, str(tmp_path), schema)
    for batch_id, second in [(0, 0), (1, -15), (1, -15), (2, 0)]:
        table.add(create_df(spark, schema, [(at(second), 1)]), ["ts"], batch_id)
    # An interrupted overwrite can leave a partition without its data files.
    for file in tmp_path.glob(f"period={int(at(0).timestamp())}/*.parquet"):
        file.unlink()
    table.add(create_df(spark, schema, [(at(0), 1)]), ["ts"], 2)
    assert_rows_equal(table.read(), [(at(0), 2), (at(-15), 1)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("period"), table.read())


def test_upsert_replaces_only_matching_ticks(spark, tmp_path):
    schema = "tick timestamp, value int"
    table = PeriodTable(spark, str(tmp_path), schema, "tick")
    table.upsert(
        create_df(spark, schema, [(at(0), 1), (at(15), 1), (at(-15), 1)]), ["tick"]
    )
    table.upsert(create_df(spark, schema, [(at(15), 2), (at(30), 2)]), ["tick"])
    assert_rows_equal(
        table.read(), [(at(-15), 1), (at(0), 1), (at(15), 2), (at(30), 2)]
    )
