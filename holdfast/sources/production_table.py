"""An append-only table of production records with exactly-once batch ingestion."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from holdfast.functions.times import utc_date
from holdfast.session import create_small_df
from holdfast.sources import files


@dataclass(frozen=True)
class ProductionTable:
    """A Parquet table partitioned by ``batch`` and by ``record_date``, the UTC date of ``ts``."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: str | int) -> bool:
        """Atomically append a batch unless it already exists, and return whether it was written.

        Columns are matched by name. Missing columns are filled with null, and unknown ones raise ``ValueError``.
        """
        batch_dir = f"{self.path}/batch={quote(str(batch_id), safe='')}"
        if files.exists(self.spark, batch_dir):
            return False
        schema = StructType.fromDDL(self.schema)
        unknown_cols = sorted(set(df.columns) - set(schema.names))
        if unknown_cols:
            raise ValueError(
                f"the table at {self.path} has no columns named {', '.join(unknown_cols)}"
            )
        aligned_df = df.select(
            *[
                (col(f.name) if f.name in df.columns else lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema
            ]
        )
        output_df = aligned_df.withColumn("record_date", utc_date(col("ts"))).hint(
            "rebalance", "record_date"
        )
        with files.publishing(self.spark, batch_dir) as temp_path:
            output_df.write.partitionBy("record_date").parquet(temp_path)
        return True

    def read(self) -> DataFrame:
        schema = f"{self.schema}, batch string, record_date date"
        if not files.exists(self.spark, self.path):
            return create_small_df(self.spark, [], schema).drop("batch")
        return self.spark.read.schema(schema).parquet(self.path).drop("batch")
