"""Best runs, model registry versions and serving versions derived from a log of training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import finite_or_null, is_finite
from holdfast.functions.text import (
    format_fixed_point,
    format_french_datetime,
    format_percentage,
    truncate_text,
    format_yes_no,
)
from holdfast.operators.ordering import OrderedRows, Span, highest, lowest, total

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"
TRAINING, RETRAINING = "training", "retraining"


def get_first_tag(tags: Column, key: str) -> Column:
    return get(F.filter(tags, lambda tag: tag["k"] == key), 0)["v"]


def with_fold_summary(runs: DataFrame) -> DataFrame:
    """Add the count, mean and population standard deviation of each run's finite fold accuracies."""
    scores = col("_scores")
    num_folds = col("folds")
    mean = col("cv_mean")
    # Sum offsets from the minimum score so that the mean of identical scores has no rounding error.
    min_score = get(scores, 0)
    offset_sum = aggregate(
        scores, lit(0.0), lambda acc, score: acc + (score - min_score)
    )
    sum_of_squares = aggregate(
        scores, lit(0.0), lambda acc, score: acc + (score - mean) ** 2
    )
    return (
        runs.withColumn("_scores", sort_array(F.filter("fold_accuracy", is_finite)))
        .withColumn("folds", coalesce(array_size(scores), lit(0)))
        .withColumn("cv_mean", min_score + try_divide(offset_sum, num_folds))
        .withColumn("cv_std", sqrt(try_divide(sum_of_squares, num_folds)))
        .drop("_scores")
    )


def select_best_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Select each job's run with the highest finite test accuracy, breaking ties by earliest start.

    Besides the best run's ``columns``, the result has ``competitors`` (the number of runs with a
    finite accuracy), ``tied`` (the number of runs with the best accuracy) and ``finished_at``
    (the latest start or end time of any of the job's runs).
    """
    accuracy = col("test_accuracy")
    run_count = col("size")
    per_score_df = runs.groupBy(
        "job_id", finite_or_null(accuracy).alias("test_accuracy")
    ).agg(
        count("*").alias("size"),
        min_by(struct("run_id", *columns), struct("started_at", "run_id")).alias(
            "first_run"
        ),
        F.max(greatest("started_at", "ended_at")).alias("finished_at"),
    )
    per_job_df = per_score_df.groupBy("job_id").agg(
        max_by("first_run", accuracy).alias("winner"),
        F.max(accuracy).alias("test_accuracy"),
        F.sum(when(accuracy.isNotNull(), run_count)).alias("competitors"),
        max_by(run_count, accuracy).alias("tied"),
        F.max("finished_at").alias("finished_at"),
    )
    best_runs_df = per_job_df.filter(accuracy.isNotNull())
    return best_runs_df.select(
        "job_id", "winner.*", accuracy, "competitors", "tied", "finished_at"
    )


def registry_versions(runs: DataFrame, *columns: str) -> DataFrame:
    """Return each job's best run with its version, initial and current stage, and registry's ``latest_version``.

    A training job registers to Production if the registry has no Production version; otherwise
    it registers to Staging and archives the existing Staging versions. A retraining job registers
    to its requested stage and archives nothing. Production versions are never archived, so stages
    can be derived from one window over preceding rows and one over following rows.
    """
    best_runs_df = select_best_runs(
        runs, "registry_name", "job_kind", "deploy_stage", *columns
    ).drop("competitors", "tied")
    is_training = col("job_kind") == TRAINING
    deploy_stage = col("deploy_stage")
    finished_at = col("finished_at")
    archives_staging = is_training & (col("earlier_claims") > 0)
    version_history = (
        OrderedRows.of(best_runs_df, ["finished_at", "job_id"], by=["registry_name"])
        .scan(
            version=total(lit(1)),
            latest_version=total(lit(1), Span.ALL),
            earlier_claims=total(
                when(is_training | (deploy_stage == PRODUCTION), 1), Span.BEFORE
            ),
        )
        .scan(next_archiving=lowest(when(archives_staging, finished_at), Span.AFTER))
    )
    first_stage = (
        when(archives_staging, STAGING)
        .when(is_training, PRODUCTION)
        .otherwise(coalesce(deploy_stage, lit(STAGING)))
    )
    archived_at = when(first_stage == STAGING, col("next_archiving"))
    return version_history.rows.select(
        "registry_name",
        col("version").cast("int"),
        "run_id",
        finished_at.alias("registered_at"),
        first_stage.alias("first_stage"),
        when(archived_at.isNotNull(), ARCHIVED)
        .otherwise(first_stage)
        .alias("current_stage"),
        coalesce(archived_at, finished_at).alias("updated_at"),
        "latest_version",
        "test_accuracy",
        *columns,
    )


def assign_candidate_versions(runs: DataFrame) -> DataFrame:
    """Assign versions per registry and candidate, and add the accuracy change from the previous version.

    Every run with a finite test accuracy gets a version, whether or not it was its job's best run.
    """
    accuracy = col("test_accuracy")
    finished_df = runs.filter(is_finite(accuracy)).select(
        "registry_name", "candidate", "run_id", "started_at", accuracy
    )
    version_history = OrderedRows.of(
        finished_df, ["started_at", "run_id"], by=["registry_name", "candidate"]
    ).scan(
        version=total(lit(1)),
        previous=highest(struct("started_at", "run_id", accuracy), Span.BEFORE),
    )
    change = accuracy - col("previous.test_accuracy")
    return version_history.rows.select(
        *finished_df.columns,
        col("version").cast("int"),
        change.alias("accuracy_change"),
    )


def get_serving_versions(runs: DataFrame) -> DataFrame:
    """Return each registry's latest Production and Staging versions and the resulting routing mode."""

    def latest_version_aggs(stage: str) -> list[Column]:
        version = when(col("current_stage") == stage, col("version"))
        prefix = stage.lower()
        return [
            F.max(version).alias(f"{prefix}_version"),
            max_by("run_id", version).alias(f"{prefix}_run_id"),
        ]

    versions_df = registry_versions(runs).unionByName(
        runs.select("registry_name").distinct(), allowMissingColumns=True
    )
    routing = (
        when(col("production_version").isNull(), "unavailable")
        .when(col("staging_version").isNull(), "production_only")
        .otherwise("split")
    )
    serving_df = versions_df.groupBy("registry_name").agg(
        *latest_version_aggs(PRODUCTION), *latest_version_aggs(STAGING)
    )
    return serving_df.withColumn("routing", routing)


def build_model_catalog(runs: DataFrame, max_versions: int = 1_000) -> DataFrame:
    """List the latest ``max_versions`` versions of each registry with metadata from their source runs."""
    enriched_df = with_fold_summary(runs).withColumn(
        "model_name", get_first_tag(col("tags"), "model_name")
    )
    versions_df = registry_versions(enriched_df, "candidate", "model_name", "cv_mean")
    accuracy_text = format_fixed_point(col("test_accuracy"), 4)
    return versions_df.filter(
        col("version") > col("latest_version") - max_versions
    ).select(
        "registry_name",
        "version",
        "current_stage",
        "registered_at",
        "updated_at",
        "run_id",
        format_string("runs:/%s/model", "run_id").alias("source"),
        format_string(
            "Auto-registered %s with test accuracy %s", "candidate", accuracy_text
        ).alias("description"),
        "model_name",
        "cv_mean",
        "test_accuracy",
    )


def format_runs(runs: DataFrame) -> DataFrame:
    """Format the run history for display."""
    return runs.select(
        "run_id",
        format_percentage(finite_or_null(col("test_accuracy"))).alias("accuracy_text"),
        format_french_datetime(col("started_at")).alias("started_text"),
        format_yes_no(col("ended_at").isNotNull()).alias("finished"),
        truncate_text(get_first_tag(col("tags"), "note")).alias("note_text"),
    )
