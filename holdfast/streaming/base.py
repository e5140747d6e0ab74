"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import DAY
from holdfast.session import checkpointed, rebind_to_session, session_setting
from holdfast.sources import files
from holdfast.sources.result_tables import AppendOnlyTable, PeriodTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Keep the first row for each ``key`` in a stream where duplicates may arrive arbitrarily late.

    A watermark would drop late rows, so every key is retained in state. The RocksDB state store keeps
    them on disk rather than on the heap, and each micro-batch looks up only its own keys.
    """
    return stream_df.select(key, *columns).dropDuplicates([key])


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder`` and resumes from the checkpoint stored there.

    Spark retries a failed micro-batch with the same batch ID, and every write is keyed by that ID,
    so a restart neither loses nor duplicates rows. Each batch rewrites the partitions it affects,
    so use a short ``period`` for high-volume tables.

    Every state partition commits files on every batch, and adaptive query execution cannot coalesce
    them. The state partition count therefore defaults to the core count, not the session's shuffle setting.
    It is fixed on the first run, so set ``state_partitions`` if the cluster is expected to grow.
    """

    output_mode: ClassVar[str] = "append"
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = DAY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.period = period

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"15 seconds"``, or ``availableNow`` if omitted."""
        self._claim_folder()
        settings = _ROCKSDB_STATE_CONFIG | {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or self.spark.sparkContext.defaultParallelism
            ),
            # State timeouts need no-data micro-batches, but those would keep an availableNow run from terminating.
            "spark.sql.streaming.noDataMicroBatches.enabled": (
                "true" if every else "false"
            ),
        }
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with ExitStack() as stack:
            for key, value in settings.items():
                stack.enter_context(
                    session_setting(streams[0].sparkSession, key, value)
                )
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it was already written, or Spark will not commit its state. Rebind it
        # because the stream's own session is pinned to the state partition count and has AQE disabled.
        materialized_df = rebind_to_session(self.spark, checkpointed(batch_df))
        if not materialized_df.isEmpty():
            self.update(materialized_df, batch_id)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a non-empty micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame: ...

    def journal(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def period_table(self, name: str, schema: str, time_col: str = "ts") -> PeriodTable:
        return PeriodTable(
            self.spark, f"{self.folder}/{name}", schema, time_col, self.period
        )

    def _claim_folder(self) -> None:
        """Record or validate the folder's job type and period. A mismatch would silently skip or duplicate rows."""
        path = f"{self.folder}/job.json"
        job_metadata = {"job": type(self).__name__, "period": str(self.period)}
        if not files.exists(self.spark, path):
            files.publish_json(self.spark, path, job_metadata)
        elif (stored_metadata := files.read_json(self.spark, path)) != job_metadata:
            raise ValueError(
                f"{self.folder} belongs to {stored_metadata}, not to {job_metadata}"
            )


class SnapshotJob(StreamJob):
    """A stateful aggregation in complete output mode. Each batch overwrites the ``current`` table."""

    output_mode = "complete"
    schema: ClassVar[str]

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(batch_df, batch_id)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{self.folder}/current", mode="overwrite")

    def result(self) -> DataFrame:
        files.make_dirs(self.spark, f"{self.folder}/current")
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/current")
