"""Near-duplicate detection using LSH banding of similarity sketches, with exact verification.

1. Compute a fast similarity sketch for each document. Documents with identical shingle sets are
   linked immediately, and only one representative goes on to the later steps.
2. Documents that match in any band of the sketch share a bucket. Each is compared with the bucket's
   lowest-id document on their full shingle sets, so the cost is linear in the bucket size.
3. If a bucket's remaining members still span multiple components, it may contain more similar pairs.
   Those members go to ``overlap_search``, which finds them exactly without an all-pairs comparison.

With the default 40 bands of 5 bins, the false negative rate is about 1 in 8 million for a pair at
exactly 80% similarity and 1 in 15 billion at 85%. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, first, struct, to_json

from holdfast.llm.expressions import whole_text
from holdfast.llm.kernels.batches import per_row
from holdfast.llm.kernels.sketch import shingle_set, summarize
from holdfast.llm.overlap_search import (
    merge_linked_components,
    verify_candidate_pairs,
    with_component,
)
from holdfast.operators.components import connected_components
from holdfast.operators.skew import lookup_join, salted_join
from holdfast.session import written_out


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with ASCII letters lowercased.
    A shorter text forms a single shingle. Lowering ``percent`` requires more ``bands`` or fewer ``band_bins``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_bins: int = 5

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept``.

        Text that is null or has no words produces no shingles and is never linked. Rows sharing an
        id are treated as one document, which can be linked through any of its texts. A row with a
        null id has no component and is kept. Empty input produces an empty result.
        """
        sketch_fn = partial(
            summarize,
            width=self.shingle_words,
            bands=self.bands,
            band_bins=self.band_bins,
        )
        sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
        sketches = docs.select(
            "doc_id",
            per_row(sketch_fn, sketch_schema, whole_text().cast("binary")).alias(
                "sketch"
            ),
        )
        sketches = written_out(
            sketches.select(col("doc_id").cast("bigint").alias("node"), "sketch.*")
        )

        labels = self._components(docs, sketches.dropna(subset=["node", "digest"]))
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        canonical_labels = salted_join(labels, min_nodes, ["component"]).select(
            "node", col("lowest").alias("component")
        )
        return with_component(sketches, canonical_labels).select(
            col("node").alias("doc_id"),
            "n_shingles",
            col("component").alias("component_id"),
            col("node").eqNullSafe(col("component")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per near-duplicate group, preserving all columns.

        If several rows share the retained id, keep the first when ordered by text (nulls first) and
        then by the row's JSON representation. Rows with a null id are always kept.
        """
        id_counts = self.groups(docs).groupBy("doc_id", "kept").count()
        duplicate_ids = written_out(
            id_counts.filter(~col("kept") | (col("count") > 1)).select("doc_id", "kept")
        )
        rows = docs.select("doc_id", struct("*").alias("row"))
        repeated_kept_ids = duplicate_ids.filter("kept")
        deduplicated = rows.join(duplicate_ids, "doc_id", "anti")
        if not repeated_kept_ids.isEmpty():
            row_number = F.row_number().over(
                Window.partitionBy("doc_id").orderBy("row.text", to_json("row"))
            )
            ranked = rows.join(repeated_kept_ids, "doc_id", "semi").withColumn(
                "copy", row_number
            )
            deduplicated = deduplicated.union(
                ranked.filter(col("copy") == 1).drop("copy")
            )
        return deduplicated.select("row.*")

    def _components(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        exact_pairs = written_out(
            _pair_with_min_node(sketches.select("node", "digest"), "digest").drop(
                "digest"
            )
        )
        representatives = sketches.groupBy("digest").agg(
            F.min("node").alias("node"), first("buckets").alias("buckets")
        )
        members = written_out(
            _pair_with_min_node(
                representatives.select("node", explode("buckets").alias("bucket")),
                "bucket",
            )
        )
        pairs = written_out(members.select("node", "other").distinct())
        shingle_sets = self._shingle_sets(
            docs, pairs.select(explode(array("node", "other")).alias("node")).distinct()
        )
        labels = written_out(
            connected_components(
                verify_candidate_pairs(pairs, shingle_sets, self.percent).unionByName(
                    exact_pairs
                )
            )
        )

        is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
        unresolved_buckets = (
            with_component(members, labels)
            .groupBy("bucket")
            .agg(is_unresolved)
            .filter("is_open")
        )
        unresolved_nodes = (
            salted_join(members, unresolved_buckets, ["bucket"], "semi")
            .select("node")
            .distinct()
        )
        return merge_linked_components(
            _filter_to_nodes(shingle_sets, unresolved_nodes), labels, self.percent
        )

    def _shingle_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute full shingle sets only for ``nodes``, since a set is larger than its source text."""
        texts = docs.select(
            col("doc_id").cast("bigint").alias("node"),
            whole_text().cast("binary").alias("text"),
        )
        shingle_fn = partial(shingle_set, width=self.shingle_words)
        shingles = per_row(shingle_fn, "array<bigint>", col("text"), large_results=True)
        return written_out(
            _filter_to_nodes(texts, nodes).select("node", shingles.alias("shingles"))
        )


def _pair_with_min_node(members: DataFrame, key: str) -> DataFrame:
    """Pair each ``node`` with the minimum node for its key (as ``other``), excluding self-pairs."""
    node_bounds = members.groupBy(key).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    min_nodes = written_out(node_bounds.filter(col("other") < col("last")).drop("last"))
    return lookup_join(members, min_nodes, [key], min_nodes.count()).filter(
        col("node") != col("other")
    )


def _filter_to_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = written_out(nodes)
    return lookup_join(df, nodes, ["node"], nodes.count())
