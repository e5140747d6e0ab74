"""Training set assembly: union sources, filter invalid rows and oversample minority classes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, least, lit, struct, zip_with

from holdfast.functions.columns import (
    all_of,
    named,
    require_columns,
    union_with_source,
    normalize_column_names,
)
from holdfast.functions.draws import SEED, random_fraction, random_index
from holdfast.functions.numbers import is_finite
from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.ordering import with_global_row_number
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed


def has_valid_features(features: Sequence[str]) -> Column:
    """Return whether every feature is a finite number or a boolean. The result is never null."""
    return all_of(is_finite(named(name)) for name in features).eqNullSafe(True)


def is_trainable(features: Sequence[str], label: str, num_classes: int = 2) -> Column:
    return has_valid_features(features) & col(label).isin(
        *range(num_classes)
    ).eqNullSafe(True)


def get_minority_class(class_sizes: Mapping[int, int]) -> int:
    """Return the class (0 or 1) with fewer rows, or 1 on a tie."""
    return 0 if class_sizes.get(0, 0) < class_sizes.get(1, 0) else 1


def align_column_names(df: DataFrame, reference_names: Sequence[str]) -> DataFrame:
    """Normalize column names, adopting the casing of any case-insensitive match in ``reference_names``."""
    canonical_names = {name.lower(): name for name in reference_names}
    return df.toDF(
        *[
            canonical_names.get(name.lower(), name)
            for name in normalize_column_names(df.columns)
        ]
    )


def union_for_training(
    baseline: DataFrame, production: DataFrame, label: str
) -> DataFrame:
    """Union the labelled rows of both tables on their shared columns, with ``origin`` as the first column.

    If production has no label column it cannot be used for training, so only the baseline is
    returned, with all of its rows and columns.
    """
    baseline = baseline.toDF(*normalize_column_names(baseline.columns))
    production = align_column_names(production, baseline.columns)
    require_columns(baseline, label)
    if label not in production.columns:
        return union_with_source({"baseline": baseline}, "origin")

    baseline_types = dict(baseline.dtypes)
    production_types = dict(production.dtypes)
    # A union widens numeric types implicitly, but a boolean/numeric mismatch needs an explicit cast.
    shared_columns = [
        (
            named(name).cast("double")
            if (baseline_types[name] == "boolean")
            != (production_types[name] == "boolean")
            else named(name)
        )
        for name in baseline.columns
        if name in production_types
    ]
    combined = union_with_source(
        {
            "baseline": baseline.select(*shared_columns),
            "production": production.select(*shared_columns),
        },
        "origin",
    )
    return combined.filter(col(label).isNotNull())


def generate_smote_samples(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    class_sizes: Mapping[int, int],
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Generate the synthetic rows that oversample each class to the majority size, using SMOTE (Chawla et al., 2002).

    ``df`` holds its features in the ``scaled`` array, and ``class_sizes`` gives the row count per class.
    Each synthetic row is interpolated at fraction ``gap`` between a random ``base`` row and a random
    ``neighbour`` among its k nearest in the same class; both are returned as structs of ``keys``. A single
    nearest-neighbour search covers all classes. Single-row classes have no neighbours and are skipped.
    """
    majority_size = max(class_sizes.values(), default=0)
    minority_sizes = {
        value: size
        for value, size in sorted(class_sizes.items())
        if 1 < size < majority_size
    }
    synthetic_offsets = list(
        accumulate(
            (majority_size - size for size in minority_sizes.values()), initial=0
        )
    )
    is_minority = col(label).isin(list(minority_sizes))
    synthetic_no = col("synthetic_no")
    minority_df = (
        df.filter(is_minority)
        .select(label, struct(*keys), "scaled")
        .toDF("group", "key", "point")
    )
    minority_df = checkpointed(
        with_global_row_number(minority_df, ["group", "key"], "id")
    )

    def lookup_by_class(values: Iterable[int]) -> Column:
        """Look up the value for a synthetic row's class. Synthetic and real rows are both numbered in class order."""
        class_position = F.size(
            F.filter(lit(synthetic_offsets), lambda offset: offset < synthetic_no)
        )
        return element_at(lit(list(values)).cast("array<bigint>"), class_position)

    id_offset = lookup_by_class(accumulate(minority_sizes.values(), initial=0))
    class_size = lookup_by_class(minority_sizes.values())
    samples = (
        df.sparkSession.range(1, synthetic_offsets[-1] + 1)
        .toDF("synthetic_no")
        .select(
            synthetic_no,
            (
                id_offset + random_index(class_size, "base", synthetic_no, seed=seed)
            ).alias("id"),
            random_index(
                least(lit(k), class_size - 1), "neighbour", synthetic_no, seed=seed
            ).alias("neighbour_rank"),
            random_fraction("gap", synthetic_no, seed=seed).alias("gap"),
        )
    )
    pairs = samples.join(
        find_nearest_neighbours(minority_df, k, by="group"), ["id", "neighbour_rank"]
    )
    base_points = checkpointed(
        pairs.join(minority_df.withColumnRenamed("key", "base"), "id")
    )
    neighbour_points = minority_df.select("id", "key", "point").toDF(
        "neighbour_id", "neighbour", "end"
    )
    # Salt the join: all copies of a heavily duplicated point share the same few neighbours, which become hot keys.
    return salted_join(base_points, neighbour_points, ["neighbour_id"]).select(
        "synthetic_no",
        col("group").alias(label),
        "base",
        "neighbour",
        "gap",
        zip_with(
            "point", "end", lambda start, end: start + col("gap") * (end - start)
        ).alias("scaled"),
    )
