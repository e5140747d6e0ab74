"""Assign unique row numbers to documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from holdfast.operators.ordering import with_global_row_number


def with_row_number(docs: DataFrame, is_valid_id: Column | None = None) -> DataFrame:
    """Add a unique ``row`` number, ordered by ``doc_id`` (nulls last) and then by a hash of ``text``.

    If all ids are unique and valid, they are used as the row numbers, which avoids shuffling the texts.
    """
    valid_id = when(
        lit(True) if is_valid_id is None else is_valid_id, col("doc_id").cast("bigint")
    )
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct(valid_id)
    ).first()
    if row_count == distinct_id_count:
        return docs.withColumn("row", valid_id)
    tiebreak_df = docs.withColumns(
        {"_digest": xxhash64("text"), "_copy": monotonically_increasing_id()}
    )
    return with_global_row_number(
        tiebreak_df, [asc_nulls_last("doc_id"), "_digest", "_copy"], "row"
    ).drop("_digest", "_copy")
