"""Plain partitioned Parquet tables with idempotent writes for batch retries and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_seconds,
)
from pyspark.sql.types import StructType

from holdfast.functions.times import DAY, floor_timestamp, shift_timestamp
from holdfast.session import checkpointed, create_small_df
from holdfast.sources import files


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table partitioned by the integer column ``partitioned_by``. It reads as empty until first written."""

    spark: SparkSession
    path: str
    schema: str
    partitioned_by: ClassVar[str]

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column. Filters on that column enable partition pruning."""
        schema = f"{self.schema}, {self.partitioned_by} bigint"
        if not files.exists(self.spark, self.path):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )


class AppendOnlyTable(ParquetTable):
    """An append-only log of stream output for downstream consumers, partitioned by ``batch_id``."""

    partitioned_by = "batch_id"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically append a batch unless it already exists."""
        batch_dir = f"{self.path}/batch_id={batch_id}"
        if not files.exists(self.spark, batch_dir):
            with files.publishing(self.spark, batch_dir) as temp_path:
                self._declared(rows).hint("rebalance").write.parquet(temp_path)

    def read(self) -> DataFrame:
        return self.scan()

    def follow(self) -> DataFrame:
        """Read the table as a stream, starting from the first batch."""
        files.make_dirs(self.spark, self.path)
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


class ResultTable(ParquetTable, ABC):
    """A table of current results, updated by overwriting whole partitions."""

    @abstractmethod
    def partition(self) -> Column:
        """Return the partition value expression. The partition count must not grow with the row count."""

    def partitions_of(self, rows: DataFrame) -> list[int]:
        return sorted(
            value for (value,) in rows.select(self.partition()).distinct().collect()
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        predicate = (
            lit(True)
            if partitions is None
            else col(self.partitioned_by).isin(list(partitions))
        )
        return self.read_where(predicate)

    def read_where(self, condition: Column) -> DataFrame:
        return self.scan().filter(condition).drop(self.partitioned_by)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        col_name = self.partitioned_by
        writer = (
            self._declared(rows)
            .withColumn(col_name, self.partition())
            .hint("rebalance", col_name)
            .write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(col_name).parquet(self.path)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn`` applied to their existing rows.

        The merged result is staged first. A retried micro-batch reuses the staged data and only repeats
        the overwrite, so it is applied exactly once regardless of where the first attempt failed.
        """

        def build_merged() -> DataFrame:
            is_empty = not files.list_child_names(self.spark, self.path)
            return self._declared(
                merge_fn(self.read([] if is_empty else self.partitions_of(changes_df)))
            )

        if batch_id is None:
            self.replace(checkpointed(build_merged()))
            return
        staging_path = f"{self.path}/_staged/rows"
        if not files.exists(self.spark, f"{staging_path}/_batch-{batch_id}"):
            build_merged().write.parquet(staging_path, mode="overwrite")
            files.write_bytes(self.spark, f"{staging_path}/_batch-{batch_id}", b"")
        self.replace(self.spark.read.schema(self.schema).parquet(staging_path))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same ``keys``. The keys must determine the partition."""
        rows = self._declared(rows)
        self.merge(
            rows,
            lambda existing_df: rows.unionByName(
                existing_df.join(rows, list(keys), "anti")
            ),
            batch_id,
        )

    def add(self, increments_df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Add increments to the stored counters with the same ``keys``. Missing counters default to 0."""

        def sum_by_key(existing_df: DataFrame) -> DataFrame:
            sums = [
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in existing_df.columns
                if name not in keys
            ]
            return (
                existing_df.unionByName(increments_df, allowMissingColumns=True)
                .groupBy(*keys)
                .agg(*sums)
            )

        self.merge(increments_df, sum_by_key, batch_id)


@dataclass(frozen=True)
class PeriodTable(ResultTable):
    """A time series with one partition per ``period`` of its ``time`` column, keyed by start time in epoch seconds."""

    partitioned_by = "period"
    time: str = "ts"
    period: timedelta = DAY

    def partition(self) -> Column:
        return self.period_of(col(self.time))

    def period_of(self, timestamp: Column) -> Column:
        return unix_seconds(floor_timestamp(timestamp, self.period))

    def periods_between(
        self, rows: DataFrame, first: Column, last: Column
    ) -> list[int]:
        """Return the periods overlapping any row's ``[first, last]`` range. Rows with ``first > last`` are ignored."""
        periods = sequence(
            self.period_of(first), self.period_of(last), lit(self._seconds)
        )
        return sorted(
            start
            for (start,) in rows.filter(first <= last)
            .select(explode(periods))
            .distinct()
            .collect()
        )

    def periods_reached(self, rows: DataFrame, lookahead: timedelta) -> list[int]:
        """Return the periods overlapping any row's ``[ts, ts + lookahead]`` range."""
        return self.periods_between(
            rows, col("ts"), shift_timestamp(col("ts"), lookahead)
        )

    def read_leading_to(
        self, periods: Collection[int], lookback: timedelta
    ) -> DataFrame:
        """Read the given periods and the periods within ``lookback`` before them."""
        offsets = range(0, int(lookback.total_seconds()) + self._seconds, self._seconds)
        return self.read({start - offset for start in periods for offset in offsets})

    def read_span(self, first: int, last: int | None = None) -> DataFrame:
        """Read rows from ``first`` to ``last`` inclusive, in epoch seconds. Omit ``last`` for no upper bound."""
        period = col("period")
        epoch_seconds = unix_seconds(self.time)
        predicate = (period > first - self._seconds) & (epoch_seconds >= first)
        return self.read_where(
            predicate
            if last is None
            else predicate & (period <= last) & (epoch_seconds <= last)
        )

    @property
    def _seconds(self) -> int:
        return int(self.period.total_seconds())


@dataclass(frozen=True)
class BucketedTable(ResultTable):
    """A table that assigns ranges of consecutive ``key`` values to buckets round-robin, to co-locate recent IDs."""

    partitioned_by = "bucket"
    key: Column
    run_length: int = 1
    buckets: int = 1

    def partition(self) -> Column:
        return pmod(floor(self.key / self.run_length), lit(self.buckets))
