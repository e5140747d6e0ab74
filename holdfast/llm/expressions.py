"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    transform,
    when,
)

from holdfast.functions.columns import named


def whole_text(text: str | Column = "text") -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(
        coalesce(named(text) if isinstance(text, str) else text, lit(""))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, including those inside lambdas and branches."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices at which ``predicate(item, index)`` is true."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item, index), index))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded through a generator, so a downstream filter on a field does not recompute it.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    return df.select(
        *[named(name) for name in df.columns if name.lower() not in field_names],
        inline(array(struct_col)),
    )
