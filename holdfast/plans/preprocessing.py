"""Preprocessing jobs that turn raw exports into persisted train and test sets."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, to_json

from holdfast.functions.columns import named, require_columns
from holdfast.operators.encoding import Encoder, FeatureBuilder, Recipe
from holdfast.operators.levels import encode_level
from holdfast.operators.sampling import (
    allocate_class_quotas,
    collect_class_sizes,
    is_in_stratified_sample,
)
from holdfast.operators.scaling import Scaler
from holdfast.operators.training_rows import (
    has_valid_features,
    is_trainable,
    union_for_training,
    generate_smote_samples,
)
from holdfast.session import run_concurrently, written_out
from holdfast.sources import files
from holdfast.sources.billing_export import billing_schema, parse_lines
from holdfast.sources.datasets import write_dataset
from holdfast.telecom import KEY, LABEL

logger = logging.getLogger(__name__)

TEST_FRACTION = 0.2
_EXAMPLE_ROWS = 5


def ingest_export(lines: DataFrame, output_dir: str, key: str = "line_id") -> DataFrame:
    """Overwrite the typed subscriber table with an export's records, and quarantine malformed lines.

    Each record's line ID is kept in the column named by ``key``.
    """
    records, malformed = parse_lines(lines, billing_schema())
    write_dataset(malformed, f"{output_dir}/quarantine")
    return write_dataset(
        records.withColumnRenamed("line_id", key), f"{output_dir}/subscribers"
    )


def write_encoded(
    raw_df: DataFrame, encoder: Encoder, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the encoded table and save the encoder's category levels and codes."""
    encoder.save(raw_df.sparkSession, output_dir)
    return write_dataset(
        encoder.transform(raw_df), f"{output_dir}/encoded", file_format
    )


@dataclass(frozen=True)
class FeatureTable:
    """A table of key, feature and label columns, with its fitted feature builder if available.

    The label is either binary (0 or 1) or an index into ``class_names``.
    """

    rows: DataFrame
    label: str = LABEL
    keys: Sequence[str] = (KEY,)
    builder: FeatureBuilder | None = None
    class_names: Sequence[str] | None = None

    def __post_init__(self) -> None:
        require_columns(self.rows, self.label, *self.keys)
        if not self.features:
            raise ValueError("the table has no feature columns")

    @classmethod
    def build(
        cls,
        raw_df: DataFrame,
        output_dir: str,
        config: Recipe = Recipe(),
        file_format: str = "parquet",
        sparse: bool = False,
    ) -> FeatureTable:
        """Encode a raw table and select its features, overwriting both output tables and the fitted state.

        If the configured key column is missing, a surrogate key is added and materialized so it is stable across scans.
        If ``sparse``, the encoded table is Parquet with a single one-hot vector, which supports any cardinality.
        """
        require_columns(raw_df, config.label)
        if config.key not in raw_df.columns:
            raw_df = written_out(
                raw_df.select(monotonically_increasing_id().alias(config.key), "*")
            )
        spark = raw_df.sparkSession
        builder = FeatureBuilder.fit(raw_df, config)
        encode = (
            builder.encoder.transform_to_vectors
            if sparse
            else builder.encoder.transform
        )
        features_df, _ = run_concurrently(
            spark,
            [
                lambda: write_dataset(
                    builder.transform(raw_df), f"{output_dir}/features", file_format
                ),
                lambda: write_dataset(
                    encode(raw_df),
                    f"{output_dir}/encoded",
                    "parquet" if sparse else file_format,
                ),
            ],
        )
        builder.save(spark, output_dir)
        return cls(features_df, config.label, [config.key], builder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Load a feature table that ``build`` wrote as Parquet."""
        builder = FeatureBuilder.load(spark, path)
        config = builder.encoder.recipe
        return cls(
            spark.read.parquet(f"{path}/features"), config.label, [config.key], builder
        )

    @classmethod
    def of_classes(
        cls, df: DataFrame, label: str, features: Sequence[str], keys: Sequence[str]
    ) -> FeatureTable:
        """Build a table from the labelled rows with finite features, indexing their distinct labels in sorted order."""
        valid_df = (
            df.select(*keys, *map(named, features), label)
            .filter(has_valid_features(features))
            .dropna(subset=label)
        )
        distinct_labels = (
            valid_df.select(label, col(label).cast("string")).distinct().collect()
        )
        class_names = [name for _, name in sorted(distinct_labels)]
        return cls(
            valid_df.withColumn(
                label, encode_level(col(label).cast("string"), class_names)
            ),
            label,
            keys,
            None,
            class_names,
        )

    @property
    def classes(self) -> int:
        return max(2, len(self.class_names or ()))

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name != self.label and name not in self.keys
        ]

    def usable(self) -> DataFrame:
        """Return the rows whose label is valid and whose features are all finite."""
        valid_df = self.rows.filter(
            is_trainable(self.features, self.label, self.classes)
        )
        return valid_df.withColumn(self.label, col(self.label).cast("int"))

    def standardised(self) -> DataFrame:
        """Return the valid rows' keys, label and ``scaled`` features, fitting the scaler on those same rows."""
        valid_df = self.usable()
        return valid_df.select(
            *self.keys,
            self.label,
            Scaler.fit(valid_df, self.features).point().alias("scaled"),
        )

    def extended_by(self, production: DataFrame) -> FeatureTable:
        """Union this table with production records on their shared columns, using predictions as pseudo-labels."""
        combined = union_for_training(self.rows, production, self.label)
        missing_features = [
            name for name in self.features if name not in combined.columns
        ]
        if missing_features:
            logger.warning(
                "production records lack the features %s, which are left out",
                ", ".join(missing_features),
            )
        return FeatureTable(
            combined,
            self.label,
            ["origin", *self.keys],
            self.builder and self.builder.without(missing_features),
        )

    def rebalanced(
        self, df: DataFrame, class_sizes: Mapping[int, int], scaler: Scaler
    ) -> DataFrame:
        """Scale ``df`` and balance its classes with SMOTE. Expects valid rows whose counts match ``class_sizes``."""
        scaled_df = df.select(*self.keys, self.label, scaler.point().alias("scaled"))
        synthetic_df = generate_smote_samples(
            scaled_df, self.label, self.keys, class_sizes
        )
        return scaled_df.unionByName(
            synthetic_df.select("synthetic_no", self.label, "scaled"),
            allowMissingColumns=True,
        )

    def split(self, test_fraction: float = TEST_FRACTION) -> TrainTestSplit:
        """Return a stratified split of the valid rows, materialized once because later steps scan them repeatedly."""
        valid_df = written_out(self.usable())
        class_sizes = collect_class_sizes(valid_df, self.label, self.classes)
        test_sizes = allocate_class_quotas(class_sizes, test_fraction)
        is_test = is_in_stratified_sample(
            valid_df, self.label, self.keys, test_sizes, "split"
        )
        train_sizes = {
            value: size - test_sizes[value] for value, size in class_sizes.items()
        }
        return TrainTestSplit(
            valid_df.filter(~is_test),
            valid_df.filter(is_test),
            train_sizes,
            sum(test_sizes.values()),
        )


@dataclass(frozen=True)
class TrainTestSplit:
    """A stratified random split of a feature table's valid rows."""

    train: DataFrame
    test: DataFrame
    train_sizes: dict[int, int]
    test_rows: int


@dataclass(frozen=True)
class TrainingSet:
    """Persisted model inputs. Both sets have a ``scaled`` column; synthetic train rows are keyed by ``synthetic_no``."""

    table: FeatureTable
    train: DataFrame
    test: DataFrame
    scaler: Scaler
    source_rows: int
    test_rows: int
    signature: dict
    unscaled_train: DataFrame

    @classmethod
    def prepare(
        cls, table: FeatureTable, output_dir: str, test_fraction: float = TEST_FRACTION
    ) -> TrainingSet:
        """Split, scale and rebalance. The scaler and SMOTE use only the train set, to avoid data leakage."""
        spark = table.rows.sparkSession
        split = table.split(test_fraction)
        scaler = Scaler.fit(split.train, table.features)
        train, test, signature, total_rows = run_concurrently(
            spark,
            [
                lambda: write_dataset(
                    table.rebalanced(split.train, split.train_sizes, scaler),
                    f"{output_dir}/train",
                ),
                lambda: write_dataset(
                    split.test.withColumn("scaled", scaler.point()),
                    f"{output_dir}/test",
                ),
                lambda: _build_model_signature(split.train, table),
                table.rows.count,
            ],
        )
        source_rows = sum(split.train_sizes.values()) + split.test_rows
        counts = {
            "source_rows": source_rows,
            "test_rows": split.test_rows,
            "unusable_rows": total_rows - source_rows,
        }
        logger.info("prepared a training set in %s: %s", output_dir, counts)
        scaler.save(spark, output_dir)
        files.write_json(spark, f"{output_dir}/row_counts.json", counts)
        return cls(
            table,
            train,
            test,
            scaler,
            source_rows,
            split.test_rows,
            signature,
            split.train,
        )


def _build_model_signature(train: DataFrame, table: FeatureTable) -> dict:
    """Return the model's input schema and a few example rows."""
    examples = (
        train.orderBy(*table.keys)
        .limit(_EXAMPLE_ROWS)
        .select(*map(named, table.features))
    )
    json_rows = examples.select(to_json(struct("*"))).collect()
    return {
        "schema": examples.schema.jsonValue(),
        "examples": [json.loads(text) for (text,) in json_rows],
    }
