"""Persistence for fitted Python stages, compatible with ``PipelineModel.load``."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from holdfast.sources import files


class SavedStage(Model, MLReadable, MLWritable):
    """A fitted stage that saves its state to separate files alongside the Spark ML metadata."""

    @abstractmethod
    def store(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, path: str) -> Self: ...

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self.stage.uid,
            "sparkVersion": spark.version,
        }
        files.write_json(
            spark,
            f"{path}/metadata/part-00000",
            metadata | {"paramMap": {}, "defaultParamMap": {}},
        )
        self.stage.store(spark, path)


class _StageReader(MLReader):
    def __init__(self, kind: type[SavedStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavedStage:
        return self.kind.restore(self.sparkSession, path)
