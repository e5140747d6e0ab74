"""Level counts and ordinal encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from holdfast.functions.columns import melt, named, matching_condition_names
from holdfast.functions.numbers import sum_if
from holdfast.operators.ordering import OrderedRows, Span, total
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed, create_small_df
from holdfast.sources import files
from holdfast.sources.datasets import write_dataset

NULL_LEVEL = "nan"
MAX_INLINE_LEVELS = 500


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null level of each column, along with the column's total, null and distinct counts."""
    melted_df = melt(
        df, {name: named(name) for name in columns}, name="column_name", value="level"
    )
    counts_df = melted_df.groupBy("column_name", "level").agg(
        count("*").alias("level_rows")
    )
    counts_df = checkpointed(counts_df)
    column_stats_df = counts_df.groupBy("column_name").agg(
        F.sum("level_rows").alias("total_rows"),
        sum_if(col("level").isNull(), col("level_rows")).alias("null_rows"),
        count("level").alias("distinct_levels"),
    )
    # Safe to broadcast: there is only one row per requested column.
    return counts_df.join(broadcast(column_stats_df), "column_name").filter(
        col("level").isNotNull()
    )


def collect_first_levels(
    df: DataFrame, columns: Mapping[str, Column], limit: int
) -> dict[str, list[str]]:
    """Collect the first ``limit`` non-null levels of each column, in code point order.

    Spark also applies window limits of up to 1,000 before the shuffle, so a high-cardinality
    column does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    first_levels_df = (
        _get_distinct_levels(df, columns)
        .withColumn("place", row_number)
        .filter(col("place") <= limit)
    )
    levels: dict[str, list[str]] = {name: [] for name in columns}
    for row in sorted(first_levels_df.collect(), key=lambda row: row.place):
        levels[row.column_name].append(row.level)
    return levels


def _get_distinct_levels(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return (
        melt(df, columns, name="column_name", value="level")
        .filter(col("level").isNotNull())
        .distinct()
    )


def encode_level(value: Column, levels: Sequence[str]) -> Column:
    """Return the index of ``value`` in ``levels``, or null if it is not present."""
    code_map = map_from_arrays(
        lit(list(levels)).cast("array<string>"), lit(list(range(len(levels))))
    )
    return code_map[value].cast("int")


def fill_null_levels(columns: Sequence[str]) -> dict[str, Column]:
    return {name: coalesce(named(name), lit(NULL_LEVEL)) for name in columns}


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes the sorted non-null levels of each column as integers from 0 to k-1.

    Low-cardinality columns are encoded with an inline expression, without a shuffle. High-cardinality
    columns, such as postal codes, are encoded by joining to a dictionary table.
    """

    inline: dict[str, list[str]]
    joined: list[str]
    dictionary: DataFrame | None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], most_inline: int = MAX_INLINE_LEVELS
    ) -> OrdinalEncoder:
        first_levels = collect_first_levels(
            df, {name: named(name) for name in columns}, most_inline + 1
        )
        return cls.completing(first_levels, df, most_inline)

    @classmethod
    def completing(
        cls,
        first_levels: Mapping[str, list[str]],
        df: DataFrame,
        most_inline: int = MAX_INLINE_LEVELS,
    ) -> OrdinalEncoder:
        """Fit from ``collect_first_levels`` output, rescanning only columns with more than ``most_inline`` levels."""
        inline_levels = {
            name: levels
            for name, levels in first_levels.items()
            if len(levels) <= most_inline
        }
        joined_cols = [name for name in first_levels if name not in inline_levels]
        if not joined_cols:
            return cls(inline_levels, [], None)
        levels_df = _get_distinct_levels(
            df, {name: named(name) for name in joined_cols}
        )
        window = OrderedRows.of(levels_df, ["level"], by=["column_name"])
        return cls(
            inline_levels,
            joined_cols,
            window.scan(code=total(lit(1), Span.BEFORE)).rows,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.joined:
            write_dataset(self.dictionary, f"{folder}/dictionary")
        files.write_json(
            spark,
            f"{folder}/levels.json",
            {"inline": self.inline, "joined": self.joined},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OrdinalEncoder:
        state = files.read_json(spark, f"{folder}/levels.json")
        return cls(
            **state,
            dictionary=(
                spark.read.parquet(f"{folder}/dictionary") if state["joined"] else None
            ),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the full mapping from ``column_name`` and ``level`` to ``code``."""
        inline_records = [
            {"column_name": name, "level": level, "code": code}
            for name, levels in self.inline.items()
            for code, level in enumerate(levels)
        ]
        inline_df = create_small_df(
            spark, inline_records, "column_name string, level string, code bigint"
        )
        return inline_df.unionByName(self.dictionary) if self.joined else inline_df

    def level_counts(self) -> dict[str, int]:
        joined_counts = (
            self.dictionary.groupBy("column_name").count().collect()
            if self.joined
            else ()
        )
        return {name: len(levels) for name, levels in self.inline.items()} | dict(
            joined_counts
        )

    def encode(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace values with their codes, or add code columns if ``suffix`` is given. Unseen levels map to null."""
        encoded_df = df.withColumns(
            {
                name + suffix: encode_level(named(name), levels)
                for name, levels in self.inline.items()
            }
        )
        for name in self.joined:
            lookup_df = self.dictionary.filter(col("column_name") == name).select(
                col("level").alias(name), col("code").cast("int").alias("_code")
            )
            joined_df = salted_join(encoded_df, lookup_df, [name], "left").select(
                *map(named, encoded_df.columns), "_code"
            )
            encoded_df = joined_df.withColumn(name + suffix, col("_code")).drop("_code")
        return encoded_df

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """One-hot encode into an array of indicator names, which scales to any cardinality.

        ``indicators`` lists the row's active indicators; the first level of each column is dropped.
        ``unseen`` lists the columns whose value was not seen during fitting.
        """
        code_cols = {
            name: named(f"{name}_code") for name in sorted([*self.inline, *self.joined])
        }
        active_indicators = [
            when(code > 0, concat(lit(f"{name}_"), named(name)))
            for name, code in code_cols.items()
        ]
        is_unseen = {
            name: named(name).isNotNull() & code.isNull()
            for name, code in code_cols.items()
        }
        return self.encode(df, "_code").select(
            *map(named, df.columns),
            sort_array(array_compact(array(*active_indicators))).alias("indicators"),
            matching_condition_names(is_unseen).alias("unseen"),
        )
