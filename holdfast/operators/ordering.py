"""Row numbers, ranks and running aggregates that avoid processing a large group in a single task.

A standard window sorts each window partition in one task. Here the rows are first range-partitioned
by their sort order into evenly sized chunks. Windows then run within each chunk, and a small table
of per-chunk subtotals carries the results across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from holdfast.functions.columns import all_of
from holdfast.operators.skew import HOT_KEY_ROWS, HotKeys
from holdfast.session import checkpointed, create_small_df

_CHUNK_COL = "_chunk"
_GLOBAL_GROUP_COL = "_everything"


class Span(Enum):
    """The rows of a group that a running aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    ALL = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that combines two partial results."""

    value: Column
    span: Span
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str], carry: Column
    ) -> Column:
        """Aggregate within a window partition and combine with ``carry``, the partial result from other chunks."""
        return self.combine(
            self.aggregate(self.value).over(
                _build_window_spec(partition_cols, order, self.span)
            ),
            carry,
        )


def total(value: Column, span: Span = Span.THROUGH) -> RunningAggregate:
    """Return a running sum over the window frame, which is 0 for an empty frame."""
    return RunningAggregate(
        value, span, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def highest(value: Column, span: Span) -> RunningAggregate:
    """Return a running max that ignores nulls. For a struct whose first field is the sort key, this is the latest value."""
    return RunningAggregate(value, span, F.max, greatest)


def lowest(value: Column, span: Span) -> RunningAggregate:
    return RunningAggregate(value, span, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame range-partitioned into chunks by its group keys and ascending sort keys."""

    chunked: DataFrame
    chunks: int
    by: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
    ) -> OrderedRows:
        """Range-partition ``df`` into chunks. The boundaries are sampled, so a checkpoint keeps them stable."""
        helper_cols = {_CHUNK_COL: spark_partition_id()} | (
            {} if by else {_GLOBAL_GROUP_COL: lit(True)}
        )
        chunked_df = checkpointed(
            df.repartitionByRange(*by, *order).withColumns(helper_cols)
        )
        return cls(
            chunked_df,
            chunked_df.rdd.getNumPartitions(),
            tuple(by) or (_GLOBAL_GROUP_COL,),
            tuple(order),
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK_COL, _GLOBAL_GROUP_COL)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply ``func`` to add columns or filter rows between scans without recomputing the chunks."""
        return replace(self, chunked=func(self.chunked))

    def within(self, *prefix_cols: str) -> OrderedRows:
        """Move a prefix of the sort keys into the group keys, reusing the same chunks."""
        if self.order[: len(prefix_cols)] != prefix_cols:
            raise ValueError(f"{prefix_cols} does not lead the order {self.order}")
        return replace(
            self, by=self.by + prefix_cols, order=self.order[len(prefix_cols) :]
        )

    def scan(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate."""
        partition_cols = [*self.by, _CHUNK_COL]
        if self.chunks <= 1:
            return replace(
                self,
                chunked=_scan_unchunked_groups(
                    self.chunked, partition_cols, self.order, aggregates
                ),
            )
        join_condition = all_of(
            col(key).eqNullSafe(col(f"_of_{key}")) for key in partition_cols
        )
        # Safe to broadcast: only a chunk's first and last groups can cross a boundary, so at most two rows per chunk.
        carries_df = broadcast(self._carries(aggregates))
        joined_df = self.chunked.repartitionById(self.chunks, _CHUNK_COL).join(
            carries_df, join_condition, "left"
        )
        result_cols = [
            agg.over(partition_cols, self.order, col(f"_carry_{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        return replace(
            self, chunked=joined_df.select(*self.chunked.columns, *result_cols)
        )

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each chunk of a multi-chunk group, compute the partial aggregates carried in from its other chunks."""
        subtotals_df = self.chunked.groupBy(*self.by, _CHUNK_COL).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )

        def compute_carry(name: str, agg: RunningAggregate) -> Column:
            def aggregate_subtotals(span: Span) -> Column:
                return agg.aggregate(col(name)).over(
                    _build_window_spec(self.by, [_CHUNK_COL], span)
                )

            if agg.span is Span.ALL:
                return agg.combine(
                    aggregate_subtotals(Span.BEFORE), aggregate_subtotals(Span.AFTER)
                )
            return aggregate_subtotals(
                Span.AFTER if agg.span is Span.AFTER else Span.BEFORE
            )

        return subtotals_df.select(
            *[col(key).alias(f"_of_{key}") for key in (*self.by, _CHUNK_COL)],
            *[
                compute_carry(name, agg).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ],
            count("*").over(Window.partitionBy(*self.by)).alias("_pieces"),
        ).filter(col("_pieces") > 1)


def scan_skewed_groups(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like ``OrderedRows.scan``, but chunk only the hot keys.

    Intended for skewed data where most groups are small. ``df`` is scanned multiple times.
    """
    hot_keys = HotKeys.of(df, by, hot_key_rows)
    small_groups_df = _scan_unchunked_groups(
        df.filter(~hot_keys.is_hot), by, order, aggregates
    )
    if not hot_keys.sizes:
        return small_groups_df
    return small_groups_df.unionByName(
        OrderedRows.of(df.filter(hot_keys.is_hot), order, by).scan(**aggregates).rows
    )


def _scan_unchunked_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(by, order, lit(None)) for name, agg in aggregates.items()}
    )


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], span: Span
) -> WindowSpec:
    # Spark evaluates unbounded-following frames in quadratic time, so AFTER reverses the sort order instead.
    direction = desc if span is Span.AFTER else asc
    frame_end = {
        Span.THROUGH: Window.currentRow,
        Span.ALL: Window.unboundedFollowing,
    }.get(span, -1)
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in the given order, using one range shuffle and no window."""
    helper_cols = {
        _CHUNK_COL: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    chunked_df = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(helper_cols)
    )
    if chunked_df.rdd.getNumPartitions() <= 1:
        return chunked_df.withColumn(output_col, col(output_col) + 1).drop(_CHUNK_COL)
    # Only one row per chunk is collected. The generated IDs are consecutive within each chunk.
    chunk_stats = sorted(
        chunked_df.groupBy(_CHUNK_COL)
        .agg(count("*").alias("size"), F.min(output_col).alias("first_id"))
        .collect()
    )
    start_positions = accumulate((chunk.size for chunk in chunk_stats), initial=1)
    offsets = [
        {_CHUNK_COL: chunk[_CHUNK_COL], "_shift": start - chunk.first_id}
        for chunk, start in zip(chunk_stats, start_positions)
    ]
    joined_df = chunked_df.join(
        broadcast(
            create_small_df(
                df.sparkSession, offsets, f"{_CHUNK_COL} int, _shift bigint"
            )
        ),
        _CHUNK_COL,
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _CHUNK_COL, "_shift"
    )


def with_descending_rank(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Add a rank by descending score: 1 plus the number of higher scores, or null for a null score."""
    sort_key = col("_key")
    counted_window = OrderedRows.of(df.withColumn("_key", -score), ["_key"]).scan(
        _scored=total(sort_key.isNotNull().cast("int"))
    )
    # The running max picks the current sort key and its first position (negated), so ties share a rank.
    ranked_window = counted_window.scan(
        _tie=highest(struct(sort_key, (-col("_scored")).alias("place")), Span.THROUGH)
    )
    return ranked_window.rows.withColumn(
        output_col, when(sort_key.isNotNull(), -col("_tie.place"))
    ).drop("_key", "_scored", "_tie")
