"""Exact set similarity join across components, using prefix and positional filtering (Xiao et al., 2008).

Shingle sets have ``node`` and ``shingles`` columns. Labels have ``node`` and ``component`` columns; an
unlabeled node is its own component. Only edges between different components are considered, so a
large component that is already connected needs no pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    when,
)

from holdfast.functions.draws import random_fraction
from holdfast.operators.components import connected_components
from holdfast.operators.skew import salted_join
from holdfast.session import written_out

# Rows containing full shingle sets are wide, so a join key becomes hot at a low row count.
_HOT_SET_THRESHOLD = 1_000
_INITIAL_WAVE_SIZE = 8
_WAVE_GROWTH_FACTOR = 32


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs that meet the Jaccard threshold. ``other`` may be heavily skewed."""
    other_sets = shingle_sets.select(
        col("node").alias("other"), col("shingles").alias("other_shingles")
    )
    joined = salted_join(
        pairs, other_sets, ["other"], hot_key_rows=_HOT_SET_THRESHOLD
    ).join(shingle_sets, "node")
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("other_shingles")
    return joined.filter(
        (100 + threshold_pct) * overlap >= threshold_pct * total_size
    ).select(*pairs.columns)


def merge_linked_components(
    shingle_sets: DataFrame, labels: DataFrame, threshold_pct: int
) -> DataFrame:
    """Merge components connected by a similar pair in ``shingle_sets`` and return the updated labels.

    For each shingle, sets probe the prefix index in waves of increasing size, and components are merged
    after each wave. The first few probes connect a dense cluster, leaving no candidates for later waves.
    Every set is eventually probed, so the result is exact.
    """
    entries = written_out(
        _build_prefix_entries(
            written_out(with_component(shingle_sets, labels)), threshold_pct
        )
    )
    for (wave,) in sorted(entries.select("wave").dropna().distinct().collect()):
        pairs = written_out(_candidates(entries, wave))
        if pairs.isEmpty():
            continue
        edges = written_out(
            verify_candidate_pairs(pairs, shingle_sets, threshold_pct).select(
                "component", "other_component"
            )
        )
        if edges.isEmpty():
            continue
        merges = written_out(connected_components(edges.toDF("node", "other"))).toDF(
            "component", "merged"
        )
        new_labels = merges.select(col("component").alias("node"), "component").join(
            labels, "node", "anti"
        )
        labels, entries = (
            written_out(_apply_merges(df, merges))
            for df in (labels.unionByName(new_labels), entries)
        )
    return labels


def _build_prefix_entries(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each shingle that could be the rarest one a set shares with a match in another component.

    With shingles ordered rarest first, the overlap is then at most the length of the suffix starting at
    that shingle, which gives an upper bound on the matching set's size: the entry's ``reach``. Boilerplate
    shared by many documents sorts last and produces no entries unless it makes up most of a document.
    """
    postings = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    cross_component_postings = salted_join(
        postings, shingle_stats.filter("crosses").drop("crosses"), ["shingle"]
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    size = col("size").cast("bigint")
    max_match_size = col("reach")
    entries = cross_component_postings.withColumn(
        "reach", floor(suffix_length * (100 + threshold_pct) / threshold_pct) - size
    )
    # The smaller set of a pair is the probe side, so an entry with reach < size is indexed but never probes (null wave).
    scaled_rank = greatest(
        random_fraction("wave", "node") * col("holders") / _INITIAL_WAVE_SIZE, lit(1.0)
    )
    wave = when(
        max_match_size >= size, ceil(log(float(_WAVE_GROWTH_FACTOR), scaled_rank))
    )
    return (
        entries.filter(100 * max_match_size >= threshold_pct * size)
        .withColumn("wave", wave)
        .drop("holders")
    )


def _candidates(entries: DataFrame, wave: int) -> DataFrame:
    """Return the distinct candidate pairs for one wave, pruning components whose size bounds rule out a match."""
    column_mapping = {
        "node": "other",
        "component": "other_component",
        "size": "other_size",
        "reach": "other_reach",
    }
    probes = (
        entries.filter(col("wave") == wave)
        .drop("wave")
        .withColumnsRenamed(column_mapping)
    )
    probe_size = col("other_size")
    max_match_size = col("other_reach")
    component_bounds = entries.groupBy("shingle", "component").agg(
        F.min("size").alias("smallest"),
        F.max(least("size", "reach")).alias("largest_seeker"),
    )
    is_within_bounds = (col("smallest") <= max_match_size) & (
        probe_size <= col("largest_seeker")
    )
    is_cross_component = col("component") != col("other_component")
    component_probes = salted_join(probes, component_bounds, ["shingle"]).filter(
        is_cross_component & is_within_bounds
    )
    joined = salted_join(entries, component_probes, ["shingle", "component"])
    candidates = joined.filter(
        col("size").between(probe_size, max_match_size) & (probe_size <= col("reach"))
    )
    return candidates.select("node", "other", "component", "other_component").distinct()


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = salted_join(df, merges, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )
