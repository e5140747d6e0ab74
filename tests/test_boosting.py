"""Compare histogram-based gradient boosting with MLlib's row-level GBTClassifier. All data is synthetic."""

import numpy as np
from pyspark.ml.classification import GBTClassifier

from holdfast.models.candidates import GradientBoostingCandidate
from holdfast.models.fitting import cached_examples, with_predictions
from tests.support import assert_rows_equal, create_df


def test_boosting_probabilities_match_mllib(spark):
    rng = np.random.default_rng(0)
    candidate = GradientBoostingCandidate(max_trees=12, max_depth=3)
    points = rng.normal(size=(2_000, 3)).round(2)
    labels = (points.sum(axis=1) + rng.normal(size=2_000) > 0).astype(int)
    df = create_df(
        spark,
        "id int, y int, scaled array<double>",
        zip(range(2_000), labels.tolist(), points.tolist()),
    )
    mllib_gbt = GBTClassifier(
        maxIter=12, maxDepth=3, stepSize=0.05, maxBins=255, minInstancesPerNode=20
    )
    with cached_examples(df, "y", ["id"], 3, [candidate]) as examples:
        is_held_out = candidate.is_held_out(
            examples.rows, dict(enumerate(np.bincount(labels).tolist()))
        )
        reference_model = mllib_gbt.fit(examples.rows.filter(~is_held_out))
        assert_rows_equal(
            with_predictions(examples.fit(candidate), examples.rows),
            with_predictions(reference_model, examples.rows),
        )
