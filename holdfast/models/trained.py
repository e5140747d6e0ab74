"""A trained classifier bundled with its fitted preprocessing steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.candidates import Candidate, Classifier
from holdfast.models.fitting import cached_examples
from holdfast.models.stages import (
    FeatureModel,
    FeatureSelection,
    PredictionModel,
    Scaling,
    ScalingModel,
    Training,
)
from holdfast.operators.encoding import FeatureBuilder, Recipe
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_rows import is_trainable
from holdfast.session import run_concurrently


def build_raw_table_pipeline(
    candidate: Candidate, config: Recipe = Recipe()
) -> Pipeline:
    """Build a Spark ML pipeline that runs feature selection, scaling and training on a raw table."""
    training = Training(candidate, config.label, [config.key])
    return Pipeline(stages=[FeatureSelection(config), Scaling(config.label), training])


@dataclass(frozen=True)
class TrainedModel:
    """A classifier and its preprocessing, saved and applied as one ``PipelineModel`` so inputs are always scaled."""

    classifier: Classifier
    scaler: Scaler
    builder: FeatureBuilder | None = None
    class_names: Sequence[str] | None = None

    @classmethod
    def of(cls, pipeline: PipelineModel) -> TrainedModel:
        *encoding_stages, scaling_stage, prediction_stage = pipeline.stages
        builder = encoding_stages[0].builder if encoding_stages else None
        return cls(
            prediction_stage.classifier,
            scaling_stage.scaler,
            builder,
            prediction_stage.class_names,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        return cls.of(PipelineModel.read().session(spark).load(f"{path}/pipeline"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline().write().session(spark).overwrite().save(f"{path}/pipeline")

    def pipeline(self) -> PipelineModel:
        """Build the scoring pipeline. It expects raw rows if the model has encoders, and feature rows otherwise."""
        prediction_stage = PredictionModel(
            self.classifier, len(self.scaler.features), self.class_names
        )
        encoding_stages = [FeatureModel(self.builder)] if self.builder else []
        return PipelineModel(
            [*encoding_stages, ScalingModel(self.scaler), prediction_stage]
        )

    @property
    def request_fields(self) -> list[str]:
        """The lowercase feature names, used as field names in scoring requests."""
        return [name.lower() for name in self.scaler.features]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` to feature rows; both are null if a feature is missing or invalid."""
        return replace(self, builder=None).pipeline().transform(df)

    def score_raw(self, raw_df: DataFrame) -> DataFrame:
        """Score raw rows using the encoders fitted during training."""
        if self.builder is None:
            raise ValueError(
                "this model was trained on ready-made features and has no encoders"
            )
        return self.pipeline().transform(raw_df)


def fit_models(
    df: DataFrame,
    candidates: Sequence[Candidate],
    feature_cols: Sequence[str],
    label: str,
    keys: Sequence[str],
) -> list[TrainedModel]:
    """Standardise the trainable rows of a feature table and fit each candidate on them."""
    valid_df = df.filter(is_trainable(feature_cols, label))
    scaler = Scaler.fit(valid_df, feature_cols)
    scaled_df = valid_df.select(*keys, label, scaler.point().alias("scaled"))
    with cached_examples(
        scaled_df, label, keys, len(feature_cols), candidates
    ) as training_data:
        classifiers = run_concurrently(
            df.sparkSession,
            [partial(training_data.fit, candidate) for candidate in candidates],
        )
    return [TrainedModel(classifier, scaler) for classifier in classifiers]
