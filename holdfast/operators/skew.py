"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROWS = 20_000
MOST_BROADCAST_ROWS = 500_000
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50
_SPLITS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts for a table's most frequent keys, indexed by key hash.

    The estimates come from a sample, so they may guide partitioning but must never affect results.
    An unlisted key has few rows or, at worst, a thousandth of the table.
    """

    key: Column
    sizes: dict[int, float]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
    ) -> HotKeys:
        key_hash = xxhash64(*keys)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows)
        sample_counts = (
            df.select(*keys).sample(fraction, seed=0).groupBy(key_hash).count()
        )
        top_keys = (
            sample_counts.filter(col("count") >= hot_key_rows * fraction)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            key_hash, {hash_value: count / fraction for hash_value, count in top_keys}
        )

    @property
    def is_hot(self) -> Column:
        return self.key.isin(list(self.sizes))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting any heavily skewed join keys in ``facts``.

    Fact rows with a hot key are salted by a hash of the whole row, and the matching lookup rows
    are replicated once per salt value. All other keys join as usual. ``facts`` is scanned twice,
    and the join keys must have the same types on both sides.
    """
    hot_keys = HotKeys.of(facts, on, hot_key_rows)
    if not hot_keys.sizes:
        return facts.join(lookup, list(on), how)

    # Use many small salt buckets per partition so the load stays even when several hash to the same partition.
    max_salts = _SPLITS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = [
        min(max_salts, math.ceil(size / hot_key_rows * _SPLITS_PER_PARTITION))
        for size in hot_keys.sizes.values()
    ]
    num_salts = when(
        hot_keys.is_hot,
        map_from_arrays(lit(list(hot_keys.sizes)), lit(salt_counts))[hot_keys.key],
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash("*"), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], lookup_row_count: int
) -> DataFrame:
    """Inner join a narrow lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    if lookup_row_count <= MOST_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(on))
    return salted_join(facts, lookup, on)
