"""Tests for the nonlinear model candidates on synthetic data that a linear model cannot fit."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.sql.functions import avg, col

from holdfast.models.candidates import (
    GradientBoostingCandidate,
    RandomForestCandidate,
    NeuralNetworkCandidate,
)
from holdfast.models.fitting import cached_examples
from holdfast.models.trained import TrainedModel, fit_models
from holdfast.operators.sampling import (
    allocate_class_quotas,
    collect_class_sizes,
    is_in_stratified_sample,
)
from holdfast.plans.preprocessing import FeatureTable
from holdfast.sources.tables import read_table
from tests.support import assert_rows_equal, get_data_dir, create_df


@pytest.mark.parametrize(
    "candidate",
    [
        RandomForestCandidate(trees=20),
        GradientBoostingCandidate(max_trees=5),
        NeuralNetworkCandidate(),
    ],
    ids=lambda candidate: candidate.name,
)
def test_model_learns_circular_boundary_despite_invalid_rows_and_round_trips(
    spark, tmp_path, candidate
):
    rng = random.Random(0)
    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(1_300)]
    rows = [(x, 1_000 * y, 7, int(x * x + y * y > 0.64)) for x, y in points]
    rows += [
        (math.nan, 0.0, 7, 1),
        (0.0, math.inf, 7, 0),
        (None, None, None, None),
        (0.0, 0.0, 7, 2),
    ]
    schema = "id int, x double, y double, constant int, outside int"
    df = create_df(spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)])

    (model,) = fit_models(
        df.filter("id >= 300"), [candidate], ["x", "y", "constant"], "outside", ["id"]
    )
    model.save(spark, str(tmp_path))
    scored_df = TrainedModel.load(spark, str(tmp_path)).score(df)

    assert_rows_equal(scored_df, model.score(df))
    assert scored_df.filter("predicted IS NULL").count() == 3
    assert (
        scored_df.filter("id < 300")
        .agg(avg((col("predicted") == col("outside")).cast("int")))
        .first()[0]
        > 0.85
    )


@pytest.mark.parametrize("size", [600, 12_000])
def test_neural_network_uses_same_absolute_tolerance_for_any_dataset_size(
    spark, monkeypatch, size
):
    fit_calls = []
    original_fit = MultilayerPerceptronClassifier._fit

    def spy_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        losses = model.summary().objectiveHistory
        fit_calls.append((train_df.count(), losses[0] - losses[-1]))
        return model

    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", spy_fit)
    df = spark.range(size).selectExpr(
        "id", "id % 10 AS x", "int(id % 10 > id % 7) AS y"
    )
    fit_models(df, [NeuralNetworkCandidate(hidden_layers=(8, 4))], ["x"], "y", ["id"])
    row_counts, (*improvements, last_improvement) = zip(*fit_calls)
    assert set(row_counts) == {size} and last_improvement < 20 * 1e-4 <= min(
        improvements
    )


def test_boosting_stops_when_validation_loss_stops_improving(spark):
    table = FeatureTable(read_table(spark, get_data_dir("sf0.01"), "feature_baseline"))
    with cached_examples(
        table.standardised(),
        table.label,
        table.keys,
        len(table.features),
        [GradientBoostingCandidate()],
    ) as examples:
        num_trees = examples.fit(GradientBoostingCandidate()).getNumTrees
        quotas = allocate_class_quotas(
            collect_class_sizes(examples.rows, "label"),
            GradientBoostingCandidate.held_out_share,
        )
        is_validation = is_in_stratified_sample(
            examples.rows, "label", ["example_id"], quotas, "early stopping"
        )
        reference_gbt = GBTClassifier(
            maxIter=num_trees + 1, stepSize=0.05, maxBins=255, minInstancesPerNode=20
        )
        losses = reference_gbt.fit(
            examples.rows.filter(~is_validation)
        ).evaluateEachIteration(examples.rows.filter(is_validation))
    *improvements, last_improvement = (
        1 - after / before for before, after in pairwise(losses)
    )
    assert last_improvement <= 0 < min(improvements) < 1e-3


@pytest.mark.parametrize(
    ("real_leavers", "expected"),
    [(400, {0: 40, 1: 40}), (100, {0: 10, 1: 10}), (0, {0: 40})],
)
def test_boosting_validation_set_excludes_synthetic_rows_and_matches_class_ratio(
    spark, real_leavers, expected
):
    rows = [
        (row_id, row_id // 400, row_id if row_id >= 400 + real_leavers else None)
        for row_id in range(800)
    ]
    examples_df = create_df(
        spark, "example_id bigint, label int, synthetic_no bigint", rows
    )
    validation_df = examples_df.filter(
        GradientBoostingCandidate().is_held_out(examples_df, {0: 400, 1: 400})
    )
    assert collect_class_sizes(validation_df, "label") == expected
    assert validation_df.filter("synthetic_no IS NOT NULL").isEmpty()
