"""Helpers for naming, selecting and reshaping columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.types import DataType


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a mapping of literals or columns, returning null for unmapped keys."""
    result = when(lit(False), None)
    for mapping_key, value in mapping.items():
        result = result.when(key == mapping_key, value)
    return result


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names_or_nulls = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    return array_compact(names_or_nulls).cast("array<string>")


def build_ddl_fields(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment in which every field has the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def get_columns_by_type(
    df: DataFrame, *data_types: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in exclude
    ]


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Trim names and replace spaces with underscores. Raise ``ValueError`` if the results collide."""
    normalized = [name.strip().replace(" ", "_") for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"column names collide after tidying: {', '.join(duplicates)}")
    return normalized


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``~2``, ``~3`` and so on, comparing case-insensitively as Spark does."""
    counts: Counter[str] = Counter()
    unique_names = []
    for name in names:
        counts[name.lower()] += 1
        unique_names.append(
            name if counts[name.lower()] == 1 else f"{name}~{counts[name.lower()]}"
        )
    return unique_names


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [
        column.alias(name)
        for name, column in zip(deduplicate_column_names(columns), columns.values())
    ]


def melt(
    df: DataFrame,
    columns: Mapping[str, Column],
    id_columns: Sequence[str | Column] = (),
    name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named expression, so that all expressions share one scan."""
    return df.unpivot(
        list(id_columns),
        [column.alias(label) for label, column in columns.items()],
        name,
        value,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs_by_source: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that identifies each row's source."""
    tagged_dfs = [
        df.select(lit(source).alias(name), "*") for source, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
