"""Tests for concurrency limits on model fitting."""

from dataclasses import dataclass
from functools import partial
from threading import Barrier

import pytest

from holdfast.models import fitting
from holdfast.models.candidates import (
    GradientBoostingCandidate,
    RandomForestCandidate,
    NeuralNetworkCandidate,
)
from holdfast.session import run_concurrently


@pytest.mark.parametrize(
    "kind", [RandomForestCandidate, GradientBoostingCandidate, NeuralNetworkCandidate]
)
def test_compact_fits_run_concurrently_when_dataset_uses_all_cores(
    spark, monkeypatch, kind
):
    barrier = Barrier(3, timeout=30)

    @dataclass(frozen=True)
    class BlockingCandidate(kind):
        def fit(self, examples, sizes):
            return barrier.wait()

    monkeypatch.setattr(fitting, "_MOST_ROWS_PER_TASK", 10)
    df = spark.range(10 * spark.sparkContext.defaultParallelism).selectExpr(
        "id", "id % 2 AS y", "array(0d) scaled"
    )
    with fitting.cached_examples(df, "y", ["id"], 1, [BlockingCandidate()]) as examples:
        assert sorted(
            run_concurrently(spark, [partial(examples.fit, BlockingCandidate())] * 3)
        ) == [0, 1, 2]
