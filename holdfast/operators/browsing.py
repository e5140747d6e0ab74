"""Search, filter and sort whole tables with the same semantics as the staff UI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collate, desc, explode, lit, lower, when
from pyspark.sql.types import DoubleType, FloatType, StringType

from holdfast.functions.columns import named
from holdfast.functions.numbers import nan_to_null
from holdfast.functions.text import build_search_text
from holdfast.operators.ordering import with_global_row_number


def find_search_matches(
    df: DataFrame, key: str, columns: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Return the 1-based ``term_no`` and ``key`` for each literal term that a record contains, ignoring case."""
    text = col("_text")
    matched_terms = array(
        *[
            when(text.contains(lower(lit(term))), term_no)
            for term_no, term in enumerate(terms, 1)
        ]
    )
    matches = df.select(key, build_search_text(columns).alias("_text")).select(
        explode(matched_terms).alias("term_no"), key
    )
    return matches.filter(col("term_no").isNotNull()).distinct()


def matches_yes_no_filter(df: DataFrame, column: str, choice: str) -> Column:
    """Build the predicate for All, Yes or No. Yes matches ``'Yes'``, 1 or true; No matches the rest, including null."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    is_yes = (
        named(column).eqNullSafe("Yes")
        if is_string
        else named(column).cast("double").eqNullSafe(1.0)
    )
    predicates = {"All": lit(True), "Yes": is_yes, "No": ~is_yes}
    if choice not in predicates:
        raise ValueError(
            f"the filter must be one of {', '.join(predicates)}, not {choice!r}"
        )
    return predicates[choice]


def collated_sort_key(df: DataFrame, column: str, descending: bool = False) -> Column:
    """Build a sort key that uses the Unicode root collation for strings and puts null and NaN last in both directions."""
    data_type = df.schema[column].dataType
    value = named(column)
    if isinstance(data_type, StringType):
        value = collate(value, "UNICODE")
    elif isinstance(data_type, (DoubleType, FloatType)):
        value = nan_to_null(value)
    return value.desc_nulls_last() if descending else value.asc_nulls_last()


def browse_records(
    records: DataFrame,
    shown: Sequence[str],
    searched: Sequence[str],
    outcome: str,
    *,
    text: str = "",
    choice: str = "All",
    sort_by: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Return the ``shown`` columns of the records that contain ``text`` and pass the ``outcome`` filter.

    ``recency`` is the row number in the unfiltered table, newest first, and ``total_rows`` is its row count.
    ``position`` is the row number among the matching records, ordered by ``sort_by`` and then by recency.
    """
    is_match = matches_yes_no_filter(records, outcome, choice) & build_search_text(
        searched
    ).contains(lower(lit(text)))
    projected = records.select(
        *dict.fromkeys(["row_id", "ts", *shown, sort_by or "ts"]),
        is_match.alias("_is_listed"),
    )
    ranked_by_recency = with_global_row_number(
        projected, [desc("ts"), desc("row_id")], "recency"
    )
    sort_keys = [collated_sort_key(records, sort_by, descending)] if sort_by else []
    ranked_matches = with_global_row_number(
        ranked_by_recency.filter("_is_listed"), [*sort_keys, "recency"]
    )
    total_rows = lit(records.count()).cast("bigint")
    return ranked_matches.select(
        "row_id", "position", "recency", *shown, total_rows.alias("total_rows")
    )
