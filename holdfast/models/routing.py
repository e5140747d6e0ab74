"""Split traffic between the Production and Staging models."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from holdfast.functions.draws import random_fraction
from holdfast.models.registry import ModelRegistry
from holdfast.operators.run_history import PRODUCTION, STAGING
from holdfast.session import checkpointed

PRODUCTION_SHARE = 0.8


def model_label(stage: str, version: int) -> Column:
    return lit(f"{stage}(v{version})")


def is_routed_to_production(
    key: str, production_share: float = PRODUCTION_SHARE
) -> Column:
    """Route deterministically by key, so a redelivered or replayed record takes the same route."""
    return random_fraction("route", key) < production_share


def routed_model_label(
    key: str,
    production_version: int | None,
    staging_version: int | None,
    production_share: float = PRODUCTION_SHARE,
) -> Column:
    """Return the label of the model that serves each record, given the Production and Staging versions."""
    if production_version is None:
        return lit(f"Registry({PRODUCTION})")
    if staging_version is None:
        return model_label(PRODUCTION, production_version)
    when_production = when(
        is_routed_to_production(key, production_share),
        model_label(PRODUCTION, production_version),
    )
    return when_production.otherwise(model_label(STAGING, staging_version))


def route_and_score(
    df: DataFrame,
    key: str,
    registry: ModelRegistry,
    production_share: float = PRODUCTION_SHARE,
) -> DataFrame:
    """Score each row with the current model for its route, adding ``model_used`` and ``model_version``.

    Versions that require columns missing from ``df`` are skipped. If no compatible Production
    version remains, all predictions are null.
    """
    models_by_stage = {
        stage: registry.load_for(df.columns, stage) for stage in (PRODUCTION, STAGING)
    }

    def score_with_stage(stage: str, routed_df: DataFrame) -> DataFrame:
        version, model = models_by_stage[stage]
        model_cols = {
            "model_used": model_label(stage, version),
            "model_version": lit(str(version)),
        }
        return model.score(routed_df).withColumns(model_cols)

    if models_by_stage[PRODUCTION] is None:
        null_predictions = {
            "probability": lit(None).cast("double"),
            "predicted": lit(None).cast("int"),
        }
        fallback_model_cols = {
            "model_used": routed_model_label(key, None, None),
            "model_version": lit(PRODUCTION),
        }
        return df.withColumns(null_predictions | fallback_model_cols)
    if models_by_stage[STAGING] is None:
        return score_with_stage(PRODUCTION, df)
    is_production = is_routed_to_production(key, production_share)
    return score_with_stage(PRODUCTION, df.filter(is_production)).union(
        score_with_stage(STAGING, df.filter(~is_production))
    )


def with_latency(scored_df: DataFrame) -> DataFrame:
    """Materialise the scores and add the mean scoring time per record as ``latency_s``."""
    start_time = time.perf_counter()
    scored_df = checkpointed(scored_df)
    elapsed = time.perf_counter() - start_time
    return scored_df.withColumn("latency_s", lit(elapsed / max(scored_df.count(), 1)))
