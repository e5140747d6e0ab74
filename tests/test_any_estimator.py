"""Tests for training with custom estimators and any number of classes, and for saving the model as a single pipeline."""

import json
import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import col, lit

from holdfast.models.candidates import EstimatorCandidate
from holdfast.models.fitting import to_feature_vector
from holdfast.models.trained import fit_models
from holdfast.queries.serving import score_subscribers
from holdfast.sources.tables import table_path
from tests.support import assert_rows_equal, create_df

FRESH_SESSION_SCORING_SCRIPT = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


def make_blobs_df(spark, num_classes: int):
    labels = np.arange(150) % num_classes
    points = np.random.default_rng(0).normal(size=(150, 2)) + labels[:, None]
    rows = zip(range(150), labels.tolist(), points.tolist())
    df = create_df(spark, "id int, label int, point array<double>", rows).coalesce(1)
    return df.select(
        "*",
        (col("id") / 50).cast("int").alias("fold"),
        to_feature_vector(col("point"), 2),
    )


def test_non_probabilistic_model_scores_input_with_conflicting_column_names(spark):
    df = make_blobs_df(spark, 2).select(
        "id", "label", col("point")[0].alias("x"), lit("kept").alias("prediction")
    )
    (model,) = fit_models(
        df, [EstimatorCandidate("margin", LinearSVC(maxIter=3))], ["x"], "label", ["id"]
    )
    scored = model.score(df).select("prediction", "probability", "predicted").distinct()
    assert_rows_equal(scored, [("kept", None, 0), ("kept", None, 1)])


def test_saved_pipeline_scores_raw_rows_in_fresh_session(spark, odd_data, tmp_path):
    expected = score_subscribers(spark, odd_data, str(tmp_path)).drop("version")
    (pipeline_path,) = tmp_path.glob("registry/models/*/pipeline")
    script_args = [
        str(pipeline_path),
        table_path(odd_data, "subscribers"),
        f"{tmp_path}/scored",
    ]
    command = [sys.executable, "-c", FRESH_SESSION_SCORING_SCRIPT, *script_args]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert_rows_equal(
        spark.read.parquet(script_args[-1]).select(*expected.columns), expected
    )
