"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.session import build_session, create_small_df
from holdfast.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)

# Tests run many short jobs, so the optimizing JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)
# Without its native library, Hadoop spawns subprocesses for each file. These settings avoid checksum files and link handling.
_RAW_LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_spark() -> SparkSession:
    """Start a session in a time zone with a half-hour offset and DST, to catch results that depend on the time zone."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    spark = build_session("local[*]", config | _RAW_LOCAL_FS_CONFIG)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def add_parquet_file(data_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Add one Parquet file to a table's directory. Missing keys are written as null."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pq.read_schema(table_path(get_data_dir("sf0.001"), table))
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def run_streams_until(
    condition: Callable[[], object], *queries: StreamingQuery, seconds: float = 240
) -> None:
    """Wait until the condition is true, then stop the streaming queries. Fail on timeout or if a query terminates."""
    deadline = time.monotonic() + seconds
    try:
        while not condition():
            assert all(query.isActive for query in queries), [
                query.exception() for query in queries
            ]
            assert time.monotonic() < deadline, "the streams did not get there in time"
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a built-in job, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    return _sort_rows([tuple(map(_plain, record.values())) for record in records(data)])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and allowing for floating-point error."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        expected_rows = to_sorted_tuples(expected)
    else:
        expected_rows = _sort_rows([tuple(row) for row in expected])
    actual_rows = to_sorted_tuples(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _plain(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(one, other) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
