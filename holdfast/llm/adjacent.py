"""Pair each document with the next one by id, shuffling the texts only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    lead,
    lit,
    pmod,
    spark_partition_id,
    split,
    when,
)

from holdfast.llm.row_numbers import with_row_number


def with_next_row(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id``, ``columns`` and the next row's values as ``next_NAME``. The last row wraps to the first.

    Null ids sort last, and rows with the same id are ordered by a hash of their text.
    A single row is paired with itself, and an empty input gives an empty result.

    Rows are range-partitioned, and the first row of each range is also copied to the previous range.
    """
    numbered_df = with_row_number(
        docs_df.select("doc_id", *dict.fromkeys(["text", *columns]))
    )
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = numbered_df.select("row").repartitionByRange(num_partitions, "row")
    range_starts = sorted(
        start
        for _, start in partitioned_df.groupBy(spark_partition_id())
        .agg(F.min("row"))
        .collect()
    ) or [0]
    boundaries = split(lit(" ".join(map(str, range_starts))), " ").cast("array<bigint>")
    range_index = col("home")
    assigned_df = numbered_df.withColumn(
        "home", _find_range_start(boundaries, len(range_starts))
    )
    range_offsets = when(col("row") == boundaries[range_index], lit([0, 1])).otherwise(
        lit([0])
    )
    replicated_df = assigned_df.withColumn("visitor", explode(range_offsets))
    replicated_df = replicated_df.withColumn(
        "range", pmod(range_index - col("visitor"), lit(len(range_starts)))
    )
    window = Window.partitionBy("range").orderBy("visitor", "row")
    lead_columns = {f"next_{name}": lead(name).over(window) for name in columns}
    paired_df = replicated_df.repartitionById(len(range_starts), "range").withColumns(
        lead_columns
    )
    return paired_df.filter(col("visitor") == 0).select(
        "doc_id", *columns, *lead_columns
    )


def _find_range_start(boundaries: Column, num_ranges: int) -> Column:
    """Binary search for the index of the last boundary at or below ``row``."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride) <= col("row"), index + stride
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(num_ranges.bit_length()))]),
        lit(0),
        advance,
    )
