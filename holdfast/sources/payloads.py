"""Parse the prediction service's raw request bodies into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    isnull,
    lit,
    map_filter,
    map_values,
    nullif,
    parse_json,
    posexplode_outer,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)

from holdfast.functions.columns import matching_condition_names
from holdfast.functions.json_values import (
    coerce_number,
    is_object,
    json_number,
    json_records,
    json_string,
    parse_lenient_number,
    get_record_number,
    get_numeric_fields,
    with_json_object,
)

BATCH_ENDPOINT = "/predict"
SINGLE_ENDPOINT = "/survey/submit"
BASELINE_ENDPOINT = "/monitoring/baseline"
ENDPOINTS = (BATCH_ENDPOINT, SINGLE_ENDPOINT, BASELINE_ENDPOINT)


def parse_batch_requests(payloads_df: DataFrame) -> DataFrame:
    """Parse ``instances`` and ``label_key`` from batch requests.

    ``instances`` is null unless the body is a JSON object whose ``instances`` field is an array of objects.
    """
    request = col("request")
    parsed_df = _parse_endpoint_payloads(payloads_df, BATCH_ENDPOINT).select(
        *payloads_df.columns,
        json_records(request["instances"]).alias("instances"),
        nullif(json_string(request["label_key"]), lit("")).alias("label_key"),
    )
    return parsed_df.withColumn(
        "instances", when(forall("instances", is_object), col("instances"))
    )


def explode_batch_records(
    requests_df: DataFrame, features: Sequence[str], all_numbers: bool = False
) -> DataFrame:
    """Explode batch requests into one row per record, with numeric feature and label columns.

    A request without records yields one row with a null ``position``. For a malformed request, that
    row has a null ``instance_count`` and the raw body in ``bad_body``, so a single pass covers every request.
    With ``all_numbers``, a ``numbers`` map holds all numeric fields, excluding the label unless it is also a feature.
    """
    record = col("record")
    label_key = col("label_key")
    numbers = map_filter(
        get_numeric_fields(record),
        lambda key, _: key.isin(*features) | ~key.eqNullSafe(label_key),
    )
    annotated_df = requests_df.select(
        "payload_id",
        "ts",
        "label_key",
        "instances",
        array_size("instances").alias("instance_count"),
        when(isnull("instances"), col("body")).alias("bad_body"),
    )
    return annotated_df.select(
        "*", posexplode_outer("instances").alias("position", "record")
    ).select(
        "payload_id",
        "position",
        "ts",
        *[get_record_number(record, name).alias(name) for name in features],
        get_record_number(record, label_key).alias("true_label"),
        "instance_count",
        "bad_body",
        *([numbers.alias("numbers")] if all_numbers else []),
    )


def parse_single_records(
    payloads_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Coerce single-record submissions to a fixed schema, listing invalid fields in ``bad_fields``."""
    request = col("request")
    parsed_df = _parse_endpoint_payloads(payloads_df, SINGLE_ENDPOINT).select(
        *payloads_df.columns,
        request.isNotNull().alias("is_object"),
        *[
            parse_lenient_number(request[name], data_type).alias(name)
            for name, data_type in field_types.items()
        ],
    )
    invalid_fields = matching_condition_names(
        {name: col(name).isNull() for name in field_types}
    )
    return (
        parsed_df.withColumns(
            {
                name: coerce_number(col(name), data_type)
                for name, data_type in field_types.items()
            }
        )
        .withColumn(
            "bad_fields",
            when(col("is_object"), invalid_fields).otherwise(lit(["body"])),
        )
        .withColumn("is_valid", size("bad_fields") == 0)
        .drop("is_object")
    )


def parse_baseline_requests(payloads_df: DataFrame) -> DataFrame:
    """Parse baseline requests into ``samples``, a map from feature to sorted values (null if invalid)."""
    request = col("request")
    samples = col("samples")
    raw_samples = when(
        request.isNotNull(), coalesce(request["numeric"], parse_json(lit("{}")))
    )
    sorted_samples = transform_values(
        raw_samples.try_cast("map<string,array<variant>>"),
        lambda _, values: sort_array(transform(values, json_number)),
    )
    df = _parse_endpoint_payloads(payloads_df, BASELINE_ENDPOINT).select(
        *payloads_df.columns, sorted_samples.alias("samples")
    )
    return df.withColumn(
        "samples", when(forall(map_values(samples), _has_no_nulls), samples)
    )


def _parse_endpoint_payloads(payloads_df: DataFrame, endpoint: str) -> DataFrame:
    return with_json_object(
        payloads_df.filter(col("endpoint") == endpoint), "body", "request"
    )


def _has_no_nulls(items: Column) -> Column:
    return forall(items, lambda item: item.isNotNull())
