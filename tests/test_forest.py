"""Tests for random forests trained without materializing bootstrap samples. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from holdfast.models.candidates import RandomForestCandidate
from holdfast.models.fitting import cached_examples, with_predictions
from holdfast.models.trained import fit_models
from tests.support import assert_rows_equal


def test_forest_is_independent_of_partition_count(spark):
    df = spark.range(9_000).selectExpr(
        "id", "int(id % 10 > id % 7) AS y", "array(id % 10, sin(id)) AS scaled"
    )
    with cached_examples(df, "y", ["id"], 2, [RandomForestCandidate()]) as examples:
        variants = [
            replace(
                examples,
                rows=examples.rows.repartition(num_partitions),
                cores=num_partitions,
            )
            for num_partitions in (1, 3)
        ]
        assert_rows_equal(
            *[
                with_predictions(
                    variant.fit(RandomForestCandidate(trees=10)), examples.rows
                )
                for variant in variants
            ]
        )


def test_class_weights_are_balanced(spark):
    df = spark.range(5_000).selectExpr("id", "int(id % 10 = 0) AS y", "1 AS useless")
    (model,) = fit_models(df, [RandomForestCandidate()], ["useless"], "y", ["id"])
    assert model.score(df).first().probability == pytest.approx(0.5, abs=0.01)


def test_leaves_with_same_prediction_are_merged(spark):
    df = spark.range(3_000).selectExpr(
        "id", "id % 3 AS x", "int(id % 10 < array(0, 8, 10)[id % 3]) AS y"
    )
    (model,) = fit_models(df, [RandomForestCandidate(trees=5)], ["x"], "y", ["id"])
    probabilities = dict(
        model.score(df).select("x", "probability").distinct().collect()
    )
    assert probabilities[0] < 0.5 < probabilities[1] == probabilities[2] < 1
