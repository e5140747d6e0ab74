"""Jobs that validate and score raw request payloads and maintain the posted drift baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from holdfast.models.registry import ModelRegistry
from holdfast.operators.baseline_history import build_baseline_history
from holdfast.session import checkpointed
from holdfast.sources.datasets import write_dataset
from holdfast.sources.payloads import (
    parse_baseline_requests,
    explode_batch_records,
    parse_batch_requests,
    parse_single_records,
)

OK = "ok"
BAD_INPUT = "bad_input"
INFERENCE = "inference"
_RAW_REQUEST_COLUMNS = ("payload_id", "ts", "body")


def explode_batch_requests(
    payloads: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Explode well-formed batch requests into one row per record, and quarantine malformed requests."""
    records = checkpointed(
        explode_batch_records(parse_batch_requests(payloads), features)
    )
    malformed = records.filter(col("instance_count").isNull()).withColumnRenamed(
        "bad_body", "body"
    )
    write_dataset(
        malformed.select(*_RAW_REQUEST_COLUMNS, lit(BAD_INPUT).alias("reason")),
        f"{output_dir}/quarantine",
    )
    return records.filter(col("position").isNotNull()).drop(
        "instance_count", "bad_body"
    )


def batch_error_type() -> Column:
    """Aggregate a request's scored records to its error type, or null. One invalid record fails the whole request."""
    is_complete = count("predicted") == count("*")
    return when(F.max("instance_count").isNull(), BAD_INPUT).when(
        ~is_complete, INFERENCE
    )


def predict_batches(
    payloads: DataFrame, registry: ModelRegistry, output_dir: str
) -> DataFrame:
    """Score every batch request with the Production model, writing predictions and failures separately."""
    version, model = registry.load()
    scored = model.score(
        explode_batch_records(parse_batch_requests(payloads), model.request_fields)
    )
    requests = scored.groupBy("payload_id").agg(
        batch_error_type().alias("error_type"),
        F.max("instance_count").alias("instance_count"),
        # collect_list is safe here: each list comes from a single request body, so it is smaller than one input row.
        sort_array(collect_list(struct("position", "predicted", "probability"))).alias(
            "records"
        ),
    )
    is_ok = col("error_type").isNull()
    responses = checkpointed(
        requests.select(
            "payload_id",
            coalesce("error_type", lit(OK)).alias("status"),
            "instance_count",
            lit(str(version)).alias("model_version"),
            when(is_ok, col("records.predicted")).alias("predictions"),
            when(is_ok, col("records.probability")).alias("probabilities"),
        )
    )
    failed = responses.filter(col("status") != OK).withColumnRenamed(
        "status", "error_type"
    )
    write_dataset(
        failed.select("payload_id", "model_version", "error_type"),
        f"{output_dir}/rejects",
    )
    write_dataset(
        responses.filter(col("status") == OK).drop("status"),
        f"{output_dir}/predictions",
    )
    return responses


def validate_single_requests(
    payloads: DataFrame, field_types: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Validate single-record requests, writing valid ones as typed records and quarantining the rest."""
    validated = checkpointed(parse_single_records(payloads, field_types))
    write_dataset(
        validated.filter("is_valid").select("payload_id", "ts", *field_types),
        f"{output_dir}/records",
    )
    write_dataset(
        validated.filter("NOT is_valid").select(*_RAW_REQUEST_COLUMNS, "bad_fields"),
        f"{output_dir}/quarantine",
    )
    return validated.select("payload_id", "is_valid", "bad_fields", *field_types)


def update_baseline(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the baseline from the latest valid request, write invalid ones to rejects, and return the history."""
    baseline_requests = checkpointed(parse_baseline_requests(payloads))
    write_dataset(
        baseline_requests.filter(col("samples").isNull()).select(*_RAW_REQUEST_COLUMNS),
        f"{output_dir}/rejects",
    )
    history = write_dataset(
        build_baseline_history(baseline_requests), f"{output_dir}/history"
    )
    write_dataset(
        history.filter(col("valid_to").isNull()).drop("valid_to"),
        f"{output_dir}/baseline",
    )
    return history
