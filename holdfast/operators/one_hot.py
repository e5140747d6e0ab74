"""One-hot encoding for columns of any cardinality, with large dictionaries kept in a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from holdfast.functions.columns import named, translate
from holdfast.operators.levels import OrdinalEncoder
from holdfast.sources import files

# A (column name, value) pair.
Level = tuple[str, str]


@dataclass(frozen=True)
class OneHotEncoding:
    """Drop-first one-hot encoding, with one indicator named ``COLUMN_LEVEL`` per remaining level.

    Only each column's dropped reference level (``first``) and indicator count (``widths``) are stored
    directly. The levels themselves are managed by ``codes``.
    """

    first: dict[str, str]
    widths: dict[str, int]
    codes: OrdinalEncoder

    @classmethod
    def completing(
        cls, first_levels: Mapping[str, list[str]], df: DataFrame
    ) -> OneHotEncoding:
        """Fit from ``collect_first_levels`` output. Columns with no levels get no indicators."""
        reference_levels = {
            name: levels[0] for name, levels in first_levels.items() if levels
        }
        temp_to_source = dict(
            zip(map(_slot, range(len(reference_levels))), reference_levels)
        )
        encoder = OrdinalEncoder.completing(
            {temp_col: first_levels[name] for temp_col, name in temp_to_source.items()},
            _with_temp_string_columns(df, reference_levels),
        )
        return cls(
            reference_levels,
            {
                temp_to_source[temp_col]: count - 1
                for temp_col, count in encoder.level_counts().items()
            },
            encoder,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.codes.save(spark, folder)
        files.write_json(
            spark,
            f"{folder}/columns.json",
            {"first": self.first, "widths": self.widths},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OneHotEncoding:
        return cls(
            **files.read_json(spark, f"{folder}/columns.json"),
            codes=OrdinalEncoder.load(spark, folder),
        )

    @property
    def size(self) -> int:
        return sum(self.widths.values())

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return each ``indicator`` with its ``column_name``, ``level`` and zero-based vector ``index``."""
        temp_col = col("column_name")
        source_col = col("name")
        levels_df = self.codes.table(spark).filter(col("code") > 0)
        levels_df = levels_df.withColumn(
            "name",
            translate(temp_col, {_slot(i): name for i, name in enumerate(self.first)}),
        )
        index = (
            (translate(source_col, self._offsets) + col("code") - 1)
            .cast("int")
            .alias("index")
        )
        return levels_df.select(
            indicator_name(source_col).alias("indicator"),
            source_col.alias("column_name"),
            "level",
            index,
        )

    def indicators(
        self, spark: SparkSession, condition: Column | None = None
    ) -> dict[str, Level]:
        """Collect the dictionary entries matching ``condition`` (all by default), for building one column each."""
        entries = (
            self.dictionary(spark)
            .filter(lit(True) if condition is None else condition)
            .collect()
        )
        return {
            row.indicator: (row.column_name, row.level)
            for row in sorted(entries, key=lambda row: row["index"])
        }

    def names(self) -> Column:
        """Return a sorted array of each row's active indicator names. Assumes all levels were seen during fitting."""
        string_cols = {name: named(name).cast("string") for name in self.first}
        active_indicators = [
            when(value != self.first[name], indicator_name(lit(name), value))
            for name, value in string_cols.items()
        ]
        return sort_array(
            array_compact(array(*active_indicators).cast("array<string>"))
        )

    def with_indices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an ascending array of each row's active indicator indices. Null and unseen levels are omitted."""
        code_cols = [col(_slot(i)) for i in range(len(self.first))]
        indices = [
            when(code > 0, offset + code - 1)
            for code, offset in zip(code_cols, self._offsets.values())
        ]
        active_indices = array_compact(array(*indices).cast("array<int>")).alias(
            output_col
        )
        return self.codes.encode(_with_temp_string_columns(df, self.first)).select(
            *map(named, df.columns), active_indices
        )

    @property
    def _offsets(self) -> dict[str, int]:
        return dict(
            zip(
                self.first,
                accumulate((self.widths[name] for name in self.first), initial=0),
            )
        )


def indicator_name(column: Column, level: Column | str = "level") -> Column:
    return concat(column, lit("_"), level)


def build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector through a JSON round trip, since Spark SQL has no function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        struct(*[field.alias(name) for name, field in fields.items()]).alias("vector")
    )
    return from_json(to_json(vector_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _slot(place: int) -> str:
    return f"_level_{place}"


def _with_temp_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {_slot(i): named(name).cast("string") for i, name in enumerate(columns)}
    )
