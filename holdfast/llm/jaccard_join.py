"""Exact self-join of documents on the Jaccard similarity of their word shingles, using grouped prefix filtering.

1. Documents with identical shingle sets form an equivalence class, represented by its lowest id.
2. A document whose prefix contains only singleton shingles (found in no other document) cannot match.
   One compact shuffle identifies these, which prunes most documents in most corpora.
3. The remaining documents are grouped by set size and prefix. Group pairs are filtered, then
   expanded into candidate pairs of members, which are verified against their full shingle sets.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from holdfast.functions.draws import random_fraction
from holdfast.llm.expressions import whole_text
from holdfast.llm.kernels.batches import PACKED_SHARD_SCHEMA, per_row
from holdfast.llm.kernels.lone_shingles import (
    add_subtotals,
    count_singleton_shingles,
    sightings,
    size_and_digest,
)
from holdfast.llm.kernels.sketch import shingle_set
from holdfast.llm.overlap_search import verify_candidate_pairs, with_component
from holdfast.llm.prefix_groups import PrefixGroups, prefix_length
from holdfast.operators.components import connected_components
from holdfast.operators.skew import lookup_join, salted_join
from holdfast.session import written_out

_SHINGLES_PER_SHARD = 1_000_000
_HOT_KEY_THRESHOLD = 500
_WAVE_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class JaccardJoinResult:
    """The full join result in compact form, without expanding exact duplicates into pairs.

    ``membership`` holds each row's ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id with the
    same shingles. ``links`` holds each similar pair of classes once, as ``class_id`` and a lower ``other_id``.
    """

    membership: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``membership`` with ``n_links``, the number of other similar rows, including exact duplicates."""
        class_sizes_df = self.membership.groupBy("class_id").agg(
            count("*").alias("n_links")
        )
        symmetric_df = self.links.select("class_id", "other_id").union(
            self.links.select("other_id", "class_id")
        )
        neighbor_counts_df = salted_join(
            symmetric_df, class_sizes_df, ["class_id"]
        ).select("other_id", "n_links")
        duplicate_counts_df = class_sizes_df.withColumn("n_links", col("n_links") - 1)
        counts_df = (
            duplicate_counts_df.union(neighbor_counts_df)
            .groupBy("class_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        joined_df = salted_join(
            self.membership, counts_df, ["class_id"], "left"
        ).fillna(0, "n_links")
        return joined_df.select(*self.membership.columns, "n_links")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``, with no false negatives.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A to Z lowercased.
    A shorter text forms a single shingle. A null or wordless text has none and matches nothing.
    Rows that share an id are treated as one document, linked through any of its texts. A row with a
    null id has no class or component. Long texts are not truncated, and empty input gives empty output.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def similarities(self, docs: DataFrame) -> JaccardJoinResult:
        """Return all links. Their count is quadratic in near-duplicate cluster size; ``components`` avoids this."""
        texts_df = _select_node_texts(docs)
        classes_df = self._classes(texts_df)
        sets_df = self._linkable_sets(texts_df, classes_df)
        links_df = verify_candidate_pairs(
            PrefixGroups.of(sets_df, self.percent).all_pairs(), sets_df, self.percent
        )
        membership_df = classes_df.select("node", "size", "other").toDF(
            "doc_id", "n_shingles", "class_id"
        )
        return JaccardJoinResult(
            membership_df, written_out(links_df.distinct().toDF("class_id", "other_id"))
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
        texts_df = _select_node_texts(docs)
        classes_df = self._classes(texts_df)
        links_df = self._connecting_links(self._linkable_sets(texts_df, classes_df))
        labels_df = written_out(
            connected_components(links_df.union(classes_df.select("node", "other")))
        )
        min_ids_df = labels_df.groupBy("component").agg(F.min("node").alias("lowest"))
        relabeled_df = salted_join(labels_df, min_ids_df, ["component"]).select(
            "node", col("lowest").alias("component")
        )
        components_df = with_component(classes_df, relabeled_df).select(
            "node", "size", "component"
        )
        return components_df.toDF("doc_id", "n_shingles", "component_id")

    def _classes(self, texts_df: DataFrame) -> DataFrame:
        """Return each ``node`` with its shingle set ``size`` and ``other``, the lowest node with an identical set."""
        summarize = partial(size_and_digest, width=self.shingle_words)
        summary = per_row(summarize, "size bigint, digest binary", col("text"))
        digests_df = written_out(
            texts_df.select("node", summary.alias("summary")).select(
                "node", "summary.*"
            )
        )
        min_ids_df = digests_df.groupBy("digest").agg(F.min("node").alias("lowest"))
        class_id = when(col("node").isNotNull(), coalesce("lowest", "node")).alias(
            "other"
        )
        joined_df = salted_join(
            digests_df, min_ids_df, ["digest"], "left", hot_key_rows=_HOT_KEY_THRESHOLD
        )
        return written_out(joined_df.select("node", "size", class_id))

    def _linkable_sets(self, texts_df: DataFrame, classes_df: DataFrame) -> DataFrame:
        """Return the ``shingles`` of each class representative ``node`` that has a shared shingle in its prefix."""
        singleton_counts_df = self._lone_counts(
            texts_df.dropna(subset="node"), classes_df
        )
        representatives_df = classes_df.filter(
            (col("node") == col("other")) & (col("size") > 0)
        ).select("node", "size")
        by_node = representatives_df.unionByName(
            singleton_counts_df, allowMissingColumns=True
        ).groupBy("node")
        is_linkable = coalesce(F.sum("lone"), lit(0)) < prefix_length(
            F.max("size"), self.percent
        )
        nodes_df = written_out(
            by_node.agg(is_linkable.alias("is_linkable"))
            .filter("is_linkable")
            .select("node")
        )

        candidates_df = lookup_join(
            texts_df, nodes_df, ["node"], nodes_df.count()
        ).distinct()
        compute_shingles = partial(shingle_set, width=self.shingle_words)
        shingles = per_row(
            compute_shingles, "array<bigint>", col("text"), large_results=True
        )
        return written_out(candidates_df.select("node", shingles.alias("shingles")))

    def _lone_counts(self, texts_df: DataFrame, classes_df: DataFrame) -> DataFrame:
        """Count singleton shingles (``lone``) per ``node`` that has any. A node gets at most one subtotal per shingle."""

        def compute_num_shards(num_entries: Column) -> int:
            return (
                classes_df.agg(F.sum(num_entries)).first()[0] or 0
            ) // _SHINGLES_PER_SHARD + 1

        num_shards = compute_num_shards(col("size"))
        num_node_shards = compute_num_shards(least("size", lit(num_shards)))
        occurrences_df = texts_df.mapInArrow(
            partial(sightings, width=self.shingle_words, shards=num_shards),
            PACKED_SHARD_SCHEMA,
        )
        subtotals_df = occurrences_df.groupBy("shard").applyInArrow(
            lambda shard: count_singleton_shingles(shard, num_node_shards),
            PACKED_SHARD_SCHEMA,
        )
        return subtotals_df.groupBy("shard").applyInArrow(
            add_subtotals, "node bigint, lone bigint"
        )

    def _connecting_links(self, sets_df: DataFrame) -> DataFrame:
        """Return enough verified links to produce the same connected components as the full join.

        Likely pairs are verified first. Sets then probe other components in waves that grow
        geometrically within each ``crowd``, and components are merged between waves. Every set is
        assigned to a wave, so only pairs that are already connected are skipped.
        """
        groups = PrefixGroups.of(sets_df, self.percent)
        random_rank = greatest(random_fraction("turn", "node") * col("crowd"), lit(1.0))
        members_df = groups.members.withColumn(
            "wave", floor(log(float(_WAVE_GROWTH_FACTOR), random_rank))
        )
        links_df = written_out(
            verify_candidate_pairs(groups.likely_pairs(), sets_df, self.percent)
        )
        labeled_df = None
        for (wave,) in sorted(members_df.select("wave").distinct().collect()):
            if labeled_df is None:
                labeled_df = written_out(
                    with_component(members_df, connected_components(links_df))
                )
                entries_df = groups.open_entries(labeled_df)
            candidates_df = groups.foreign_pairs(
                entries_df, labeled_df, labeled_df.filter(col("wave") == wave)
            )
            if candidates_df.isEmpty():
                continue
            new_links_df = written_out(
                verify_candidate_pairs(candidates_df, sets_df, self.percent)
            )
            if not new_links_df.isEmpty():
                links_df = links_df.union(new_links_df)
                labeled_df = None
        return links_df


def _select_node_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("node"),
        whole_text().cast("binary").alias("text"),
    )
