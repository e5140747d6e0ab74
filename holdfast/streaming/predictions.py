"""Streaming accuracy and drift metrics over scored records. A request may span multiple micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.functions.times import DAY, HOUR, floor_timestamp
from holdfast.kernels.arrivals import reduced
from holdfast.operators.distributions import ks_per_sample
from holdfast.operators.prediction_metrics import with_running_accuracy
from holdfast.operators.quantiles import compute_value_counts
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed
from holdfast.sources.result_tables import BucketedTable
from holdfast.streaming.base import StreamJob, deduplicate_stream
from holdfast.telecom import CONTINUOUS_FEATURES


class OnlineAccuracy(StreamJob):
    """Compute hourly and cumulative accuracy over all records of requests with at least one label.

    Record counts are buffered in a stream-stream join until the request's first label arrives.
    They are pre-aggregated before the join, so bulk requests do not cause task skew.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, period=365 * DAY)
        counts_ddl = "ts timestamp, records bigint, correct bigint"
        self.hours = self.period_table("hours", counts_ddl)
        totals_ddl = "total_rows bigint, total_correct bigint, accuracy double"
        self.series = self.period_table("series", f"{counts_ddl}, {totals_ddl}")

    def prepare(self, scored: DataFrame) -> DataFrame:
        records = deduplicate_stream(
            scored, "row_id", "request_id", "ts", "prediction", "true_label"
        ).select(
            "request_id",
            floor_timestamp(col("ts"), HOUR).alias("ts"),
            lit(1).cast("bigint").alias("records"),
            (col("prediction") == col("true_label"))
            .eqNullSafe(True)
            .cast("bigint")
            .alias("correct"),
        )
        pre_aggregate = partial(
            reduced, keys=["request_id", "ts"], records="sum", correct="sum"
        )
        labelled_requests = deduplicate_stream(
            scored.filter(col("true_label").isNotNull()), "request_id"
        )
        return records.mapInArrow(pre_aggregate, records.schema.toNullable()).join(
            labelled_requests, "request_id"
        )

    def update(self, counts: DataFrame, batch_id: int) -> None:
        self.hours.add(counts, ["ts"], batch_id)
        self.series.replace(with_running_accuracy(self.hours.read(), "ts"))

    def result(self) -> DataFrame:
        column_mapping = {
            "ts": "hour_start",
            "records": "hour_rows",
            "correct": "hour_correct",
        }
        return self.series.read().withColumnsRenamed(column_mapping)


class RequestDrift(StreamJob):
    """Compute per-request feature means and KS distances to the baseline, updating them as more records arrive.

    Each micro-batch rewrites the buckets containing its requests: only one or two if IDs increase over time.
    """

    def __init__(
        self,
        baseline: DataFrame,
        base_dir: str,
        features: Sequence[str] = CONTINUOUS_FEATURES,
        ids_per_bucket: int = 1_000_000,
        buckets: int = 1_024,
    ) -> None:
        super().__init__(baseline.sparkSession, base_dir)
        self.features = features
        self.baseline = checkpointed(compute_value_counts(baseline, features))

        def create_request_table(name: str, fields_ddl: str) -> BucketedTable:
            schema = f"request_id bigint, feature string, {fields_ddl}"
            return BucketedTable(
                self.spark,
                f"{base_dir}/{name}",
                schema,
                col("request_id"),
                ids_per_bucket,
                buckets,
            )

        self.values = create_request_table("values", "value double, n bigint")
        self.drift = create_request_table(
            "drift", "sample_count bigint, sample_mean double, ks double"
        )

    def prepare(self, scored: DataFrame) -> DataFrame:
        return deduplicate_stream(scored, "row_id", "request_id", *self.features)

    def update(self, records: DataFrame, batch_id: int) -> None:
        counts = compute_value_counts(records, self.features, ["request_id"])
        self.values.add(counts, ["request_id", "feature", "value"], batch_id)
        candidate_counts = self.values.read(self.values.partitions_of(records))
        sample_counts = checkpointed(
            salted_join(
                candidate_counts,
                records.select("request_id").distinct(),
                ["request_id"],
                "semi",
            )
        )
        drift = checkpointed(
            ks_per_sample(self.baseline, sample_counts, "request_id", ["feature"])
        )
        self.drift.upsert(drift, ["request_id", "feature"], batch_id)

    def result(self) -> DataFrame:
        return self.drift.read()
