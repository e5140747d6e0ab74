"""Fit and cross-validate candidates on a shared, cached training set."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import Semaphore

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, struct, to_json, when

from holdfast.functions.columns import named
from holdfast.functions.draws import random_bits
from holdfast.models.candidates import Candidate, Classifier
from holdfast.session import run_concurrently, get_shared_dir

_MOST_ROWS_PER_TASK = 500_000
_MOST_COMPACT_ROWS_PER_CORE = 16_000_000


def to_feature_vector(array_col: Column, width: int) -> Column:
    """Convert an array to the ``features`` vector. The size metadata saves MLlib from reading data to infer it."""
    return array_to_vector(array_col).alias(
        "features", metadata={"ml_attr": {"num_attrs": width}}
    )


def with_predictions(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with a ``probability`` and the ``predicted`` class.

    ``probability`` refers to class 1 for binary classifiers and to the predicted class otherwise. It is
    null if the classifier does not output probabilities.
    """
    passthrough_cols = [
        name
        for name in rows.columns
        if name not in ("features", "probability", "predicted")
    ]
    # Nest the input columns in a struct to avoid name collisions with the classifier's output columns.
    scored_df = classifier.transform(
        rows.select(struct(*map(named, passthrough_cols)).alias("row"), "features")
    )
    predicted = col("prediction").cast("int")
    probability = lit(None).cast("double")
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn("chances", vector_to_array(col("probability")))
        class_probs = col("chances")
        probability = when(F.size(class_probs) == 2, get(class_probs, 1)).otherwise(
            get(class_probs, predicted)
        )
    return scored_df.select(
        "row.*", probability.alias("probability"), predicted.alias("predicted")
    )


@dataclass(frozen=True)
class TrainingData:
    """Cached examples, their row counts by (fold, label), and the number of cores available to each fit.

    MLlib caches a copy of the rows for every fit, so the ``turns`` semaphore allows fewer concurrent fits
    as the dataset grows, down to one when a single fit saturates the cluster. Fits that cache compact copies
    acquire ``compact_turns`` instead, so their many short passes can overlap even on large datasets.
    """

    rows: DataFrame
    counts: dict[tuple[int, int], int]
    cores: int
    turns: Semaphore
    compact_turns: Semaphore

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self.counts})

    def shared_by(self, num_fits: int) -> TrainingData:
        return replace(self, cores=math.ceil(self.cores / num_fits))

    def fit(self, candidate: Candidate, without_fold: int | None = None) -> Classifier:
        class_sizes: Counter[int] = Counter()
        for (fold, label), count in self.counts.items():
            if fold != without_fold:
                class_sizes[label] += count
        train_df = (
            self.rows
            if without_fold is None
            else self.rows.filter(col("fold") != without_fold)
        )
        with self.compact_turns if candidate.is_compact else self.turns:
            return candidate.fit(
                train_df.coalesce(
                    _compute_task_count(class_sizes.total(), [candidate], self.cores)
                ),
                class_sizes,
            )

    def predict_fold(self, candidate: Candidate, fold: int) -> DataFrame:
        """Score one fold with a model trained on the other folds."""
        return with_predictions(
            self.fit(candidate, without_fold=fold),
            self.rows.filter(col("fold") == fold),
        )

    def fold_accuracy(self, candidate: Candidate, fold: int) -> float:
        is_correct = col("predicted") == col("label")
        return (
            self.predict_fold(candidate, fold)
            .agg(avg(is_correct.cast("int")))
            .first()[0]
        )

    def out_of_fold(self, candidate: Candidate) -> DataFrame:
        """Return out-of-fold predictions, scoring each example with the model trained without its fold."""
        shared_data = self.shared_by(len(self.folds))
        fold_jobs = [
            partial(shared_data.predict_fold, candidate, fold) for fold in self.folds
        ]
        return reduce(
            DataFrame.unionByName, run_concurrently(self.rows.sparkSession, fold_jobs)
        )


@contextmanager
def cached_examples(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    width: int,
    candidates: Sequence[Candidate],
    classes: int = 2,
) -> Iterator[TrainingData]:
    """Cache rows with a ``scaled`` array and an optional ``fold`` for repeated training passes.

    Rows are partitioned and sorted by a hash of their keys. Bagging samples by row position, so a
    partition recomputed after an executor loss must have the same row order.
    """
    spark = rows.sparkSession
    get_shared_dir(
        spark
    )  # MLlib checkpoints here to truncate the lineage of long fits.
    examples = rows.select(
        *keys,
        random_bits("example", to_json(struct(*keys))).alias("example_id"),
        (col("fold") if "fold" in rows.columns else lit(0)).alias("fold"),
        col(label)
        .cast("int")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}),
        to_feature_vector(col("scaled"), width),
    )
    row_count = rows.count()
    cores = spark.sparkContext.defaultParallelism
    if row_count < 2:
        raise ValueError("there are too few usable rows to train on")
    num_partitions = _compute_task_count(row_count, candidates, cores)
    cached_df = (
        examples.repartition(num_partitions, "example_id")
        .sortWithinPartitions("example_id")
        .persist()
    )
    try:
        counts = {
            (fold, value): count
            for fold, value, count in cached_df.groupBy("fold", "label")
            .count()
            .collect()
        }
        concurrency_limits = [
            max(1, cores * max_rows // row_count)
            for max_rows in (_MOST_ROWS_PER_TASK, _MOST_COMPACT_ROWS_PER_CORE)
        ]
        yield TrainingData(
            cached_df, counts, cores, *map(Semaphore, concurrency_limits)
        )
    finally:
        cached_df.unpersist()


def _compute_task_count(size: int, candidates: Sequence[Candidate], cores: int) -> int:
    max_useful_tasks = math.ceil(
        size / min(candidate.fewest_rows_per_task for candidate in candidates)
    )
    return max(1, min(cores, max_useful_tasks), math.ceil(size / _MOST_ROWS_PER_TASK))
