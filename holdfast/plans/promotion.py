"""Champion/challenger promotion: compare the Staging and Production models on replayed traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.models.registry import ModelRegistry
from holdfast.operators.run_history import PRODUCTION, STAGING
from holdfast.session import create_small_df

_COMPARISON_SCHEMA = """version int, stage_before string, labelled_rows bigint, correct bigint, only_correct bigint,
    accuracy double, stage_after string"""


def promote_if_better(
    registry: ModelRegistry, traffic: DataFrame, label: str
) -> DataFrame:
    """Score labelled records with both models in one pass, and promote Staging if it is more accurate.

    Only records that both models can score are counted. Returns one row per compared version and logs
    each as an evaluation; ``only_correct`` counts the records that only that version predicts correctly.
    Nothing is promoted if there is no Staging version, and the job fails if there is no Production version.
    """
    stages = [PRODUCTION, *([STAGING] if registry.newest(STAGING) else [])]
    versions, scored = {}, traffic
    for stage in stages:
        versions[stage], model = registry.load(stage)
        scored = model.score(scored).select(
            *scored.columns, (col("predicted") == col(label)).alias(f"_{stage}")
        )
    contingency_table = (
        scored.groupBy(*[col(f"_{stage}").alias(stage) for stage in stages])
        .count()
        .dropna()
        .collect()
    )

    results = []
    labelled_rows = sum(cell["count"] for cell in contingency_table)
    for stage, version in versions.items():
        correct = sum(cell["count"] for cell in contingency_table if cell[stage])
        only_correct = sum(
            cell["count"]
            for cell in contingency_table
            if [s for s in stages if cell[s]] == [stage]
        )
        metrics = {
            "labelled_rows": labelled_rows,
            "correct": correct,
            "only_correct": only_correct,
        }
        metrics["accuracy"] = correct / labelled_rows if labelled_rows else None
        registry.log_evaluation(version, metrics)
        results.append({"version": version, "stage_before": stage, **metrics})

    if results[-1]["correct"] > results[0]["correct"]:
        registry.move_to_production(versions[STAGING])
    current_stages = {entry.version: entry.stage for entry in registry.current()}
    return create_small_df(
        registry.spark,
        [row | {"stage_after": current_stages[row["version"]]} for row in results],
        _COMPARISON_SCHEMA,
    )
