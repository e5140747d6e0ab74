"""Spark ML stages for feature encoding, scaling and prediction, so a single saved pipeline can score raw rows.

``PipelineModel.load`` restores them in any session that can import this package.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, col, get, lit, struct, when

from holdfast.functions.columns import alias_columns, named
from holdfast.models.candidates import Candidate, Classifier
from holdfast.models.fitting import to_feature_vector, cached_examples, with_predictions
from holdfast.models.saving import SavedStage
from holdfast.operators.encoding import FeatureBuilder, Recipe
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_rows import is_trainable
from holdfast.sources import files

# Intermediate columns passed between stages. The final stage drops them.
ENCODED, SCALED = "_encoded", "_scaled"


class FeatureSelection(Estimator):
    """Learns the categorical levels of a raw table and selects the encoded columns associated with the label."""

    def __init__(self, recipe: Recipe = Recipe()) -> None:
        super().__init__()
        self.recipe = recipe

    def _fit(self, raw_df: DataFrame) -> FeatureModel:
        return FeatureModel(FeatureBuilder.fit(raw_df, self.recipe))


class FeatureModel(SavedStage):
    """Adds the ``ENCODED`` struct, which holds the selected features and the label, if present."""

    def __init__(self, builder: FeatureBuilder) -> None:
        super().__init__()
        self.builder = builder

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        encoded = struct(
            *alias_columns(
                self.builder.feature_columns(raw_df) | self.builder.label_column(raw_df)
            )
        )
        return self.builder.encoder.with_codes(raw_df).select(
            *map(named, raw_df.columns), encoded.alias(ENCODED)
        )

    def store(self, spark: SparkSession, path: str) -> None:
        self.builder.save(spark, path)

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> Self:
        return cls(FeatureBuilder.load(spark, path))


class Scaling(Estimator):
    """Computes scaling statistics for the encoded features from the trainable rows."""

    def __init__(self, label: str) -> None:
        super().__init__()
        self.label = label

    def _fit(self, df: DataFrame) -> ScalingModel:
        encoded_df = df.select(f"{ENCODED}.*")
        feature_cols = [name for name in encoded_df.columns if name != self.label]
        return ScalingModel(
            Scaler.fit(
                encoded_df.filter(is_trainable(feature_cols, self.label)), feature_cols
            )
        )


class ScalingModel(SavedStage):
    """Adds the ``SCALED`` array, reading features from ``ENCODED`` if present and from top-level columns otherwise."""

    def __init__(self, scaler: Scaler) -> None:
        super().__init__()
        self.scaler = scaler

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_values = (
            [col(ENCODED)[name] for name in self.scaler.features]
            if ENCODED in df.columns
            else None
        )
        return df.withColumn(SCALED, self.scaler.point(feature_values))

    def store(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, path)

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> Self:
        return cls(Scaler.load(spark, path))


class Training(Estimator):
    """Fits a candidate on the scaled rows that have no missing features and a label of 0 or 1."""

    def __init__(self, candidate: Candidate, label: str, keys: Sequence[str]) -> None:
        super().__init__()
        self.candidate = candidate
        self.label = label
        self.keys = keys

    def _fit(self, df: DataFrame) -> PredictionModel:
        num_features = len(df.schema[ENCODED].dataType) - 1
        label = col(ENCODED)[self.label]
        valid_df = df.filter(_has_all_features(num_features) & label.isin(0, 1))
        scaled_df = valid_df.select(
            *self.keys, label.alias(self.label), col(SCALED).alias("scaled")
        )
        with cached_examples(
            scaled_df, self.label, self.keys, num_features, [self.candidate]
        ) as training_data:
            return PredictionModel(training_data.fit(self.candidate), num_features)


class PredictionModel(SavedStage):
    """Adds ``probability`` and ``predicted``, plus ``predicted_class`` if ``class_names`` is set.

    All of these are null for rows with a missing or invalid feature.
    """

    def __init__(
        self,
        classifier: Classifier,
        width: int,
        class_names: Sequence[str] | None = None,
    ) -> None:
        super().__init__()
        self.classifier = classifier
        self.width = width
        self.class_names = class_names

    def _transform(self, df: DataFrame) -> DataFrame:
        is_valid = _has_all_features(self.width)
        features_or_zeros = when(is_valid, col(SCALED)).otherwise(
            lit([0.0] * self.width)
        )
        scored_df = with_predictions(
            self.classifier,
            df.select("*", to_feature_vector(features_or_zeros, self.width)),
        )
        output_cols = {
            name: when(is_valid, col(name)) for name in ("probability", "predicted")
        }
        if self.class_names:
            output_cols["predicted_class"] = when(
                is_valid, get(lit(list(self.class_names)), col("predicted"))
            )
        return scored_df.withColumns(output_cols).drop(ENCODED, SCALED)

    def store(self, spark: SparkSession, path: str) -> None:
        self.classifier.write().save(f"{path}/classifier")
        files.write_json(
            spark,
            f"{path}/inputs.json",
            {"width": self.width, "class_names": self.class_names},
        )

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> Self:
        classifier = DefaultParamsReader.loadParamsInstance(f"{path}/classifier", spark)
        return cls(classifier, **files.read_json(spark, f"{path}/inputs.json"))


def _has_all_features(width: int) -> Column:
    return array_size(array_compact(SCALED)) == width
