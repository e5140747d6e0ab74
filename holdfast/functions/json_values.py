"""Strict JSON parsing based on Spark's variant type, which preserves the type of each value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    lit,
    lower,
    map_filter,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from holdfast.functions.numbers import finite_or_null, parse_decimal, to_exact_int

# Boolean strings accepted by lenient validation, matched case-insensitively.
TRUE_STRINGS = ("1", "on", "t", "true", "y", "yes")
FALSE_STRINGS = ("0", "off", "f", "false", "n", "no")


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` as a map of variants, or null if it is not a JSON object.

    Spark's parser stops after the first value and would accept ``{} junk``. The text is
    therefore wrapped in an array and followed by its own checksum: the checksum is the second
    element only if the text is exactly one JSON value.

    Duplicate keys resolve to the last value. This requires a config that ``build_session`` sets. In any
    other session it is enabled here and left on, because Spark rereads it whenever it rewrites the plan.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), col(input_col), lit(","), checksum.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(output_col, try_parse_json(wrapped_json))
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == checksum
    return parsed_df.withColumn(
        output_col,
        when(
            is_single_value, try_variant_get(output_col, "$[0]", "map<string,variant>")
        ),
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string, or null for other types. Only string variants can be cast to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Extract a finite JSON number, or null for anything else."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        finite_or_null(value.try_cast("double")),
    )


def json_number_or_boolean(value: Column) -> Column:
    """Extract a finite JSON number, or a boolean as 1 or 0. Numeric strings return null."""
    return when(json_string(value).isNull(), finite_or_null(value.try_cast("double")))


def json_records(value: Column) -> Column:
    """Convert a JSON array to records for ``get_record_number``. One array cast is far faster than one per value."""
    numbers, strings = (
        value.try_cast(f"array<map<string,{value_type}>>")
        for value_type in ("double", "binary")
    )
    return arrays_zip(numbers.alias("numbers"), strings.alias("texts"))


def is_object(record: Column) -> Column:
    return record["numbers"].isNotNull()


def get_record_number(record: Column, key: str | Column) -> Column:
    """Look up ``key`` in a ``json_records`` element, with the semantics of ``json_number_or_boolean``."""
    return when(record["texts"][key].isNull(), finite_or_null(record["numbers"][key]))


def get_numeric_fields(record: Column) -> Column:
    """Return a map of the record's fields for which ``get_record_number`` is not null."""
    return map_filter(
        record["numbers"], lambda key, _: get_record_number(record, key).isNotNull()
    )


def parse_lenient_number(value: Column, data_type: str) -> Column:
    """Convert a JSON value to a double, also accepting numeric strings or, for a boolean type, boolean strings."""
    text = json_string(value)
    lower_text = lower(text)
    boolean_value = when(lower_text.isin(*TRUE_STRINGS), 1.0).when(
        lower_text.isin(*FALSE_STRINGS), 0.0
    )
    parsed_value = boolean_value if data_type == "boolean" else parse_decimal(text)
    return when(text.isNull(), value.try_cast("double")).otherwise(parsed_value)


def coerce_number(number: Column, data_type: str) -> Column:
    """Coerce a ``parse_lenient_number`` result to a double, int or boolean, or null if it is invalid for the type."""
    if data_type == "double":
        return finite_or_null(number)
    if data_type == "int":
        return to_exact_int(number)
    if data_type == "boolean":
        return when(number == 1, True).when(number == 0, False)
    raise ValueError(f"JSON values cannot be coerced to {data_type}")
