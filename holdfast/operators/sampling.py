"""Random splits, folds and samples of exact sizes.

Each row gets a pseudo-random value (its draw) derived from its unique key. Selecting the k lowest
draws of a class then only requires a threshold, which a few histogram passes can find. Rows are
assigned by comparing against that threshold, so they are neither sorted nor shuffled. A size is
off by one only if two keys' draws collide exactly at a threshold, which for a trillion rows
happens once in a million splits.

When there are too many classes to inline in an expression, class sizes and quotas stay in a
DataFrame and the draws are ranked instead. Both strategies select the same rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, shiftright, when

from holdfast.functions.columns import named, translate
from holdfast.functions.draws import RANDOM_BITS, SEED, random_bits
from holdfast.operators.ordering import OrderedRows, Span, total, with_global_row_number
from holdfast.operators.skew import lookup_join
from holdfast.session import checkpointed

MOST_INLINE_CLASSES = 50
_BITS_PER_SCAN = 10


def count_rows_per_class(rows: DataFrame, label: str) -> DataFrame:
    """Count the rows for each non-null label as ``class_rows``."""
    return (
        rows.filter(col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("class_rows"))
    )


def collect_class_sizes(
    rows: DataFrame, label: str, expected_classes: int = 0
) -> dict[Hashable, int] | None:
    """Collect ``count_rows_per_class`` into a dict sorted by label.

    Return None if the number of classes exceeds both ``expected_classes`` and
    ``MOST_INLINE_CLASSES``, in which case the counts should stay in a DataFrame.
    """
    max_classes = max(expected_classes, MOST_INLINE_CLASSES)
    sizes = count_rows_per_class(rows, label).take(max_classes + 1)
    return dict(sorted(map(tuple, sizes))) if len(sizes) <= max_classes else None


def class_weight(label: str, sizes: Mapping[Hashable, int]) -> Column:
    """Return balanced row weights, which give every class the same total and sum to the row count."""
    mean_class_size = sum(sizes.values()) / max(len(sizes), 1)
    return translate(
        col(label), {value: mean_class_size / size for value, size in sizes.items()}
    ).cast("double")


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return the labelled rows with their ``class_weight`` in a ``weight`` column."""
    labelled_df = rows.filter(col(label).isNotNull())
    sizes = collect_class_sizes(rows, label)
    if sizes is not None:
        return labelled_df.withColumn("weight", class_weight(label, sizes))
    classes_df = checkpointed(count_rows_per_class(rows, label))
    num_classes, total_rows = classes_df.agg(F.count("*"), F.sum("class_rows")).first()
    weight = (total_rows / num_classes / col("class_rows")).alias("weight")
    return lookup_join(labelled_df, classes_df, [label], num_classes).select(
        *map(named, rows.columns), weight
    )


def allocate_class_quotas(
    sizes: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    """Allocate a fraction of all rows, rounded up, among the classes using the largest remainder method."""
    total_rows = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total_rows)
    quotas = {value: size * sample_size // total_rows for value, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda value: (-(sizes[value] * sample_size % total_rows), value)
    )
    for value in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


def is_in_stratified_sample(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    quotas: Mapping[Hashable, int],
    salt: str,
    seed: int = SEED,
) -> Column:
    """Return a predicate that selects a uniform random sample from each class, sized exactly to its quota."""
    draw = random_bits(salt, *keys, seed=seed)
    thresholds = _find_sampling_thresholds(
        rows.select(col(label).alias("stratum"), draw.alias("draw")), quotas.items()
    )
    return draw < translate(
        col(label), {value: thresholds[value, quota] for value, quota in quotas.items()}
    )


def stratified_split(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled row to the train or test ``subset`` and add its class's test quota."""
    labelled_df = rows.filter(col(label).isNotNull())
    sizes = collect_class_sizes(rows, label)
    if sizes is None:
        classes_df = _with_quotas(
            checkpointed(count_rows_per_class(rows, label)), label, test_share
        )
        labelled_df = _rank_within_class(
            labelled_df, classes_df, label, random_bits("split", *keys, seed=seed)
        )
        quota = col("_quota")
        is_test = col("_rank") < col("_quota")
    else:
        quotas = allocate_class_quotas(sizes, test_share)
        quota = translate(col(label), quotas)
        is_test = is_in_stratified_sample(
            labelled_df, label, keys, quotas, "split", seed
        )
    subset = when(is_test, "test").otherwise("train").alias("subset")
    return labelled_df.select(
        *map(named, rows.columns), quota.cast("bigint").alias("class_test_rows"), subset
    )


def stratified_folds(
    rows: DataFrame, label: str, keys: Sequence[str], folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each labelled row a zero-based ``fold`` and add its class size.

    Fold sizes differ by at most one, both within each class and overall.
    """
    if folds < 2:
        raise ValueError("at least two folds are needed")
    labelled_df = rows.filter(col(label).isNotNull())
    sizes = collect_class_sizes(rows, label)
    draw = random_bits("fold", *keys, seed=seed)
    if sizes is None:
        return _assign_folds_by_rank(labelled_df, label, draw, folds)
    boundaries = {}
    # Assign remainder rows to folds round-robin, with each class continuing where the previous one stopped.
    for (value, size), offset in zip(
        sizes.items(), accumulate(sizes.values(), initial=0)
    ):
        fold_sizes = [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds)
        ]
        boundaries[value] = list(accumulate(fold_sizes[:-1]))

    draws_df = labelled_df.select(col(label).alias("stratum"), draw.alias("draw"))
    thresholds = _find_sampling_thresholds(
        draws_df,
        [(value, rank) for value, ranks in boundaries.items() for rank in ranks],
    )
    fold_by_label = {
        value: sum((draw >= thresholds[value, r]).cast("int") for r in ranks)
        for value, ranks in boundaries.items()
    }
    return labelled_df.withColumns(
        {
            "class_rows": translate(col(label), sizes).cast("bigint"),
            "fold": translate(col(label), fold_by_label).cast("int"),
        }
    )


def sample_fixed_size(
    rows: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` distinct keys, or all keys if there are fewer, keeping one row per key."""
    draw = random_bits("sample", key, seed=seed)
    # Prefilter so that only the lowest draws are shuffled. Increase the fraction if duplicate keys leave too few.
    fraction = 2 * max(size, 1) / max(rows.count(), 1)
    while True:
        candidates_df = rows.filter(draw < int(min(fraction, 1) * 2**RANDOM_BITS))
        draws_df = checkpointed(
            candidates_df.select(lit(0).alias("stratum"), draw.alias("draw")).distinct()
        )
        if fraction >= 1 or draws_df.count() >= size:
            return candidates_df.filter(
                draw < _find_sampling_thresholds(draws_df, [(0, size)])[0, size]
            ).dropDuplicates([key])
        fraction *= 4


def _with_quotas(classes_df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Compute the same quotas as ``allocate_class_quotas`` from the output of ``count_rows_per_class``.

    The intermediate products use decimals because they may overflow 64 bits.
    """
    (total_rows,) = classes_df.agg(F.sum("class_rows")).first()
    sample_size = math.ceil(Fraction(str(fraction)) * total_rows)
    product = f"CAST(class_rows AS DECIMAL(19)) * {sample_size}"
    base_quotas_df = classes_df.select(
        label,
        expr(f"{product} div {total_rows} whole"),
        expr(f"{product} % {total_rows} rest"),
    )
    unallocated = sample_size - base_quotas_df.agg(F.sum("whole")).first()[0]
    quota = col("whole") + (col("position") <= unallocated).cast("int")
    return with_global_row_number(base_quotas_df, [desc("rest"), label]).select(
        label, quota.alias("_quota")
    )


def _rank_within_class(
    labelled_df: DataFrame, classes_df: DataFrame, label: str, draw: Column
) -> DataFrame:
    """Add the zero-based ``_rank`` of each row's draw within its class, and join the columns of ``classes_df``."""
    window = OrderedRows.of(
        labelled_df.withColumn("_draw", draw), ["_draw"], by=[label]
    )
    return lookup_join(
        window.scan(_rank=total(lit(1), Span.BEFORE)).rows,
        classes_df,
        [label],
        classes_df.count(),
    )


def _assign_folds_by_rank(
    labelled_df: DataFrame, label: str, draw: Column, folds: int
) -> DataFrame:
    size = col("class_rows")
    classes_df = (
        OrderedRows.of(count_rows_per_class(labelled_df, label), [label])
        .scan(_dealt=total(size, Span.BEFORE))
        .rows
    )
    extra_rows = [
        (pmod(fold - col("_dealt"), lit(folds)) < size % folds).cast("int")
        for fold in range(folds - 1)
    ]
    boundaries = accumulate(
        expr(f"class_rows div {folds}") + extra for extra in extra_rows
    )
    fold = sum((col("_rank") >= boundary).cast("int") for boundary in boundaries).alias(
        "fold"
    )
    return _rank_within_class(labelled_df, classes_df, label, draw).select(
        *map(named, labelled_df.columns), size, fold
    )


def _find_sampling_thresholds(
    draws_df: DataFrame, targets: Iterable[tuple[Hashable, int]]
) -> dict[tuple[Hashable, int], int]:
    """For each (stratum, k) target, find a threshold with exactly k of the stratum's draws below it.

    Each pass builds a 1,024-bucket histogram of every unresolved interval, so a million rows take
    two passes and a trillion take five. Only the bucket counts are collected to the driver.
    """
    thresholds = dict.fromkeys(targets, 0)
    remaining_by_target = {target: target[1] for target in thresholds if target[1]}
    for shift in range(RANDOM_BITS - _BITS_PER_SCAN, -1, -_BITS_PER_SCAN):
        if not remaining_by_target:
            break
        intervals = {
            target: thresholds[target] >> (shift + _BITS_PER_SCAN)
            for target in remaining_by_target
        }
        unresolved_df = draws_df.filter(
            shiftright("draw", shift + _BITS_PER_SCAN).isin(set(intervals.values()))
        )
        histograms = defaultdict(list)
        for stratum, bucket, count in (
            unresolved_df.groupBy("stratum", shiftright("draw", shift))
            .count()
            .collect()
        ):
            histograms[stratum, bucket >> _BITS_PER_SCAN].append((bucket, count))
        for target, interval in intervals.items():
            remaining = remaining_by_target.pop(target)
            for bucket, count in sorted(histograms[target[0], interval]):
                if count > remaining:
                    thresholds[target] = bucket << shift
                    if remaining:
                        remaining_by_target[target] = remaining
                    break
                thresholds[target], remaining = (bucket + 1) << shift, remaining - count
    return thresholds
