"""Parse billing CSV exports line by line so that a malformed line does not affect the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.operators.ordering import OrderedRows, total
from holdfast.sources import files
from holdfast.sources.datasets import NULL_TOKENS
from holdfast.sources.tables import SCHEMAS

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_PARSERS = {IntegerType(): parse_integer, DoubleType(): parse_decimal}


def billing_schema() -> StructType:
    """Return the export schema: the subscriber columns without ``row_id``, with ``total_charges`` as a double."""
    fields = StructType.fromDDL(SCHEMAS["subscribers"]).fields[1:]
    return StructType(
        [
            StructField(
                f.name, DoubleType() if f.name == "total_charges" else f.dataType
            )
            for f in fields
        ]
    )


def read_lines(spark: SparkSession, candidate_paths: Sequence[str]) -> DataFrame:
    """Read and number the lines of the files at the first existing path. Large files stay split across tasks."""
    export_path = next(
        (path for path in candidate_paths if files.exists(spark, path)), None
    )
    if export_path is None:
        raise FileNotFoundError(
            f"no billing export at any of: {', '.join(candidate_paths)}"
        )
    lines_df = spark.read.text(export_path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_block"),
        col("value").alias("line_text"),
    )
    window = OrderedRows.of(lines_df, order=["file_name", "block", "order_in_block"])
    numbered = (
        window.scan(line_id=total(lit(1)))
        .within("file_name")
        .scan(line_no=total(lit(1)))
    )
    return numbered.rows.select("line_id", "file_name", "line_no", "line_text")


def parse_lines(lines_df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into typed records and malformed lines with their ``reason``.

    Headers and blank lines are skipped. Short lines are padded with nulls, and a field that
    cannot be cast to its type becomes null.
    """
    text = col("line_text")
    has_quotes = text.contains('"')
    fields = when(has_quotes, _split_quoted_fields(text)).otherwise(split(text, ","))
    reason = when(has_quotes & ~text.rlike(_CSV_LINE_PATTERN), "broken_quoting").when(
        size(fields) > len(schema), "too_many_fields"
    )
    data_lines_df = lines_df.filter((col("line_no") != 1) & (trim(text) != ""))
    records_df = (
        data_lines_df.filter(reason.isNull())
        .select("line_id", transform(fields, _replace_null_tokens).alias("fields"))
        .select(
            "line_id",
            *[
                _cast_field(get("fields", index), field)
                for index, field in enumerate(schema)
            ],
        )
    )
    return records_df, data_lines_df.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )


def _split_quoted_fields(text: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), text), lit(f",({_CSV_FIELD_PATTERN})")),
        unquote,
    )


def _replace_null_tokens(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType in _PARSERS:
        return _PARSERS[field.dataType](text).alias(field.name)
    return text.try_cast(field.dataType).alias(field.name)
