"""Jobs that score requests and forms with registered models.

Each job uses the model registry in its output directory. If a required stage has no model,
the job trains one first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.models.candidates import RandomForestCandidate, LogisticCandidate
from holdfast.models.registry import ModelRegistry
from holdfast.models.routing import routed_model_label
from holdfast.models.trained import TrainedModel, build_raw_table_pipeline
from holdfast.operators.run_history import PRODUCTION, STAGING, get_serving_versions
from holdfast.plans.preprocessing import FeatureTable
from holdfast.plans.requests import predict_batches
from holdfast.plans.training import fill_vacant_stages
from holdfast.session import resolve_output_dir
from holdfast.sources.tables import read_deduplicated_log, read_table, read_table_stream
from holdfast.streaming.monitor import ServingMonitor
from holdfast.streaming.scoring import FormScoring
from holdfast.telecom import FEATURES, KEY, LABEL

_INITIAL_CANDIDATES = {
    PRODUCTION: LogisticCandidate(),
    STAGING: RandomForestCandidate(trees=30),
}
_RAW_MODEL_JOB_ID = "initial-from-raw"


def batch_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each batch request with the Production model, returning its predictions or error type."""
    base_dir = resolve_output_dir(spark, output_dir)
    registry = _bootstrap_registry(spark, data_dir, base_dir, PRODUCTION)
    return predict_batches(
        read_deduplicated_log(spark, data_dir, "api_payloads"), registry, base_dir
    ).drop("probabilities")


def score_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict churn probability for each raw subscriber, using the encoders saved with the Production model."""
    base_dir = resolve_output_dir(spark, output_dir)
    raw_df = read_table(spark, data_dir, "subscribers")
    registry = ModelRegistry(spark, f"{base_dir}/registry")
    if registry.newest(PRODUCTION) is None:
        registry.save_model(
            _RAW_MODEL_JOB_ID,
            TrainedModel.of(
                build_raw_table_pipeline(_INITIAL_CANDIDATES[PRODUCTION]).fit(raw_df)
            ),
        )
        registry.register(
            _RAW_MODEL_JOB_ID, PRODUCTION, "Initial model of the raw subscribers"
        )
    version, model = registry.load()
    scored_df = model.score_raw(raw_df.drop(LABEL))
    return scored_df.select(
        KEY, "customer_id", lit(version).alias("version"), "probability", "predicted"
    )


def ab_route(
    spark: SparkSession, data_dir: str, registry_name: str = "retention_national"
) -> DataFrame:
    """Deterministically route submissions 80/20 between a registry's Production and Staging versions."""
    runs_df = read_table(spark, data_dir, "training_runs")
    in_registry = col("registry_name") == registry_name
    # Keep all runs of each matching job, since any of them may be the job's best run.
    serving_df = get_serving_versions(
        runs_df.join(
            runs_df.filter(in_registry).select("job_id"), "job_id", "left_semi"
        )
    )
    versions_df = serving_df.filter(in_registry).select(
        "production_version", "staging_version"
    )
    production_version, staging_version = versions_df.first() or (None, None)
    return (
        read_table(spark, data_dir, "survey_forms")
        .select("submission_id")
        .distinct()
        .withColumns(
            {
                "production_version": lit(production_version).cast("int"),
                "staging_version": lit(staging_version).cast("int"),
                "model_used": routed_model_label(
                    "submission_id", production_version, staging_version
                ),
            }
        )
    )


def survey_scoring_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream web forms through validation, routing and scoring into the production table."""
    base_dir = resolve_output_dir(spark, output_dir)
    job = FormScoring(
        _bootstrap_registry(spark, data_dir, base_dir, PRODUCTION, STAGING),
        f"{base_dir}/forms",
    )
    production_df = job.catch_up(read_table_stream(spark, data_dir, "survey_forms"))
    scored_df = production_df.select(KEY, "ts", *FEATURES, "model_used", LABEL)
    return scored_df.withColumnsRenamed({KEY: "submission_id", LABEL: "prediction"})


def serving_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and log a stream of raw API requests, tracking latency, errors, drift, accuracy and alerts per tick."""
    base_dir = resolve_output_dir(spark, output_dir)
    job = ServingMonitor(
        _bootstrap_registry(spark, data_dir, base_dir, PRODUCTION, STAGING),
        f"{base_dir}/monitor",
    )
    return job.catch_up(
        read_table_stream(spark, data_dir, "api_payloads"),
        read_table_stream(spark, data_dir, "payload_timings"),
    )


def _bootstrap_registry(
    spark: SparkSession, data_dir: str, base_dir: str, *stages: str
) -> ModelRegistry:
    registry = ModelRegistry(spark, f"{base_dir}/registry")
    baseline = FeatureTable(read_table(spark, data_dir, "feature_baseline"))
    fill_vacant_stages(
        registry, baseline, {stage: _INITIAL_CANDIDATES[stage] for stage in stages}
    )
    return registry
