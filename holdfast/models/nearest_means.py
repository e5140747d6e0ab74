"""A nearest-centroid classifier. It predicts the class with the closest mean and outputs no probabilities."""

from __future__ import annotations

from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, lit, struct

from holdfast.models.saving import SavedStage
from holdfast.sources import files


class NearestMeans(Estimator):
    """A cheap baseline that fits in one pass over ``features`` and ``label``, for any number of classes."""

    def _fit(self, examples: DataFrame) -> NearestMeansModel:
        means = (
            examples.groupBy("label").agg(Summarizer.mean(col("features"))).collect()
        )
        return NearestMeansModel(
            sorted((float(label), mean.toArray().tolist()) for label, mean in means)
        )


class NearestMeansModel(SavedStage):
    """Adds the ``prediction`` column. Ties are broken by the lowest label."""

    def __init__(self, means: list[tuple[float, list[float]]]) -> None:
        super().__init__()
        self.means = means

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_distance_struct(label: float, mean: list[float]) -> Column:
            squared_distance = sum(
                (col("prediction")[axis] - value) ** 2
                for axis, value in enumerate(mean)
            )
            return struct(squared_distance.alias("distance"), lit(label).alias("label"))

        nearest_label = array_min(
            array(*[build_distance_struct(*centroid) for centroid in self.means])
        )["label"]
        return df.withColumn("prediction", vector_to_array(col("features"))).withColumn(
            "prediction", nearest_label
        )

    def store(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/means.json", self.means)

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> Self:
        return cls(files.read_json(spark, f"{path}/means.json"))
