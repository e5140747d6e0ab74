"""Streaming jobs that score web forms and API calls with the models currently in the registry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from holdfast.functions.columns import union_by_name
from holdfast.models.registry import ModelRegistry
from holdfast.models.routing import model_label, route_and_score, with_latency
from holdfast.operators.forms import ACCEPTED, extract_form_features
from holdfast.operators.prediction_metrics import label_count_aggs
from holdfast.operators.run_history import PRODUCTION
from holdfast.plans.requests import INFERENCE, OK, batch_error_type
from holdfast.session import checkpointed, run_concurrently
from holdfast.sources.payloads import (
    BATCH_ENDPOINT,
    ENDPOINTS,
    parse_baseline_requests,
    explode_batch_records,
    parse_batch_requests,
    parse_single_records,
)
from holdfast.sources.production_table import ProductionTable
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.base import StreamJob, deduplicate_stream
from holdfast.telecom import FEATURE_TYPES, FEATURES, KEY, LABEL

NO_MODEL = "no_model"
POSTED = "posted"
INVALID = "invalid"
UNKNOWN_ENDPOINT = "unknown_endpoint"

_CALL_COLUMNS = ("payload_id", "ts", "endpoint")
_CALL_FIELDS_DDL = "payload_id bigint, ts timestamp, endpoint string, outcome string"
_CALL_LOG_SCHEMA = f"""{_CALL_FIELDS_DDL}, model_used string, predictions array<int>, scoring_s double,
    records bigint, correct bigint, numbers array<map<string, double>>, samples map<string, array<double>>"""


class FormScoring(StreamJob):
    """Validate web forms, score each with its routed model, and append them to the production table.

    The table uses the schema expected by drift checks and retraining: the submission ID is the
    key, and the prediction is stored in the label column. If no Production version is compatible
    with a form's fields, the form is quarantined instead of failing the stream.
    """

    def __init__(self, registry: ModelRegistry, base_dir: str) -> None:
        super().__init__(registry.spark, base_dir)
        self.registry = registry
        self.production = ProductionTable(
            self.spark, f"{base_dir}/production", SCHEMAS["production_records"]
        )
        self.quarantine = self.journal(
            "quarantine",
            "submission_id bigint, ts timestamp, reason string, form string",
        )

    def prepare(self, forms: DataFrame) -> DataFrame:
        validated = extract_form_features(
            forms.withColumn("form", to_json(struct("*"))), "form"
        )
        return deduplicate_stream(
            validated, "submission_id", "ts", "status", "form", *FEATURES
        )

    def update(self, forms: DataFrame, batch_id: int) -> None:
        status = col("status")
        if self.registry.load_for(FEATURES, PRODUCTION) is None:
            forms = forms.replace(ACCEPTED, NO_MODEL, "status")
        self.quarantine.append(
            forms.filter(status != ACCEPTED).withColumnRenamed("status", "reason"),
            batch_id,
        )
        scored = route_and_score(
            forms.filter(status == ACCEPTED).drop("form"),
            "submission_id",
            self.registry,
        )
        self.production.append(
            _to_production_rows(with_latency(scored), "submission_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.production.read()


class CallScoring(StreamJob):
    """Process raw API calls and log each one to ``calls`` with its ``outcome``.

    Batch requests are scored by the Production model. Valid single records are routed, scored and
    appended to the production table. Both are logged with their model, predictions and their records'
    share of the scoring time. A successful batch request also logs its numeric fields (``numbers``) and,
    if any record is labelled, its accuracy counts. A valid baseline update logs its ``samples``.
    All other calls are both logged and quarantined.
    """

    def __init__(self, registry: ModelRegistry, base_dir: str) -> None:
        super().__init__(registry.spark, base_dir)
        self.registry = registry
        self.calls = self.journal("calls", _CALL_LOG_SCHEMA)
        self.quarantine = self.journal("quarantine", f"{_CALL_FIELDS_DDL}, body string")
        self.production = ProductionTable(
            self.spark, f"{base_dir}/production", SCHEMAS["production_records"]
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        return deduplicate_stream(calls, *_CALL_COLUMNS, "body")

    def update(self, calls: DataFrame, batch_id: int) -> None:
        scoring_tasks = [
            partial(self._answer_batches, calls),
            partial(self._answer_singles, calls, batch_id),
        ]
        baselines = parse_baseline_requests(calls).withColumn(
            "outcome", when(isnull("samples"), INVALID).otherwise(POSTED)
        )
        unknown_endpoint_calls = calls.filter(
            ~col("endpoint").isin(*ENDPOINTS)
        ).withColumn("outcome", lit(UNKNOWN_ENDPOINT))
        log_entries = checkpointed(
            union_by_name(
                [
                    *run_concurrently(self.spark, scoring_tasks),
                    baselines,
                    unknown_endpoint_calls,
                ]
            ).drop("body")
        )
        rejected = log_entries.filter(~col("outcome").isin(OK, POSTED)).select(
            "payload_id", "outcome"
        )
        self.quarantine.append(calls.join(rejected, "payload_id"), batch_id)
        self.calls.append(log_entries, batch_id)

    def result(self) -> DataFrame:
        return self.calls.read()

    def _answer_batches(self, calls: DataFrame) -> DataFrame:
        version, model = self.registry.load()
        fields = list(dict.fromkeys([*FEATURES, *model.request_fields]))
        scored = model.score(
            explode_batch_records(parse_batch_requests(calls), fields, all_numbers=True)
        )
        requests = (
            with_latency(scored.drop("bad_body", *fields))
            .withColumn("prediction", col("predicted"))
            .groupBy("payload_id", "ts")
            .agg(
                coalesce(batch_error_type(), lit(OK)).alias("outcome"),
                F.sum("latency_s").alias("scoring_s"),
                # Each collected list comes from a single request body, so it is about the size of one input row.
                sort_array(collect_list(struct("position", "predicted")))[
                    "predicted"
                ].alias("predictions"),
                collect_list("numbers").alias("numbers"),
                *label_count_aggs(),
            )
        )
        is_served = col("outcome") == OK
        return requests.withColumns(
            {
                "endpoint": lit(BATCH_ENDPOINT),
                "model_used": model_label(PRODUCTION, version),
            }
            | {name: when(is_served, col(name)) for name in ("predictions", "numbers")}
            | {
                name: when(is_served & (col("labelled") > 0), col(name))
                for name in ("records", "correct")
            }
        )

    def _answer_singles(self, calls: DataFrame, batch_id: int) -> DataFrame:
        records = checkpointed(
            parse_single_records(calls, FEATURE_TYPES).drop("body", "bad_fields")
        )
        scored = with_latency(
            route_and_score(records.filter("is_valid"), "payload_id", self.registry)
        )
        is_served = col("predicted").isNotNull()
        self.production.append(
            _to_production_rows(scored.filter(is_served), "payload_id"), batch_id
        )
        responses = scored.select(
            *_CALL_COLUMNS,
            "model_used",
            when(is_served, OK).otherwise(INFERENCE).alias("outcome"),
            when(is_served, array("predicted")).alias("predictions"),
            col("latency_s").alias("scoring_s"),
        )
        invalid = records.filter("NOT is_valid").select(
            *_CALL_COLUMNS, lit(INVALID).alias("outcome")
        )
        return responses.unionByName(invalid, allowMissingColumns=True)


def _to_production_rows(scored: DataFrame, key_col: str) -> DataFrame:
    projected = scored.select(
        key_col, "ts", "model_used", "latency_s", *FEATURES, "predicted"
    )
    return projected.withColumnsRenamed({key_col: KEY, "predicted": LABEL})
