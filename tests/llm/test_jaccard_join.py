from __future__ import annotations

import random

import duckdb
import pytest

from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.prefix_groups import PrefixGroups
from holdfast.llm.queries import jaccard_components
from holdfast.llm.queries_sql import JACCARD_COMPONENTS
from holdfast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def find_similar_texts(texts: list[str | None], join: JaccardJoin) -> list[set[int]]:
    shingle_sets = [build_shingles(text, join.shingle_words) for text in texts]
    return [
        {
            doc_id
            for doc_id, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= join.percent * len(left | right)
        }
        for left in shingle_sets
    ]


def reference_components(texts: list[str | None], join: JaccardJoin) -> list[tuple]:
    neighbors = find_similar_texts(texts, join)
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(build_shingles(text, join.shingle_words)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicates(count: int, seed: int) -> list[str]:
    """Generate texts from a small vocabulary by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(60, seed)
    texts = [rng.sample(vocabulary, size) for size in (8, 20, 30)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(len(words) < 5, 1)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_components_match_brute_force_on_sample_and_edge_case_texts(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.jaccard_join._SHINGLES_PER_SHARD", 5_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(),
        random_text(20_000),
        random_text(17_100),
        random_text(14_000),
    ]
    join = JaccardJoin(4, 85)
    docs = with_conflicting_columns(
        documents(spark, texts), "node", "size", "component_id"
    )
    assert_rows_equal(join.components(docs), reference_components(texts, join))


@pytest.mark.parametrize("join", [JaccardJoin(1, 85), JaccardJoin(2, 70)])
def test_components_match_brute_force_with_many_pairs_near_threshold(
    spark, split_up, monkeypatch, join
):
    monkeypatch.setattr("holdfast.operators.skew.MOST_BROADCAST_ROWS", 0)
    texts = generate_near_duplicates(300, join.percent)
    assert_rows_equal(
        join.components(documents(spark, texts)), reference_components(texts, join)
    )


def test_jaccard_components_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        assert_rows_equal(
            jaccard_components(spark, data_dir),
            connection.sql(JACCARD_COMPONENTS).to_arrow_table(),
        )


def test_links_and_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicates(150, 1), None, "", ""]
    join = JaccardJoin(1, 80)
    shingle_sets = [build_shingles(text, 1) for text in texts]
    neighbors = find_similar_texts(texts, join)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    result = join.similarities(documents(spark, texts))
    links = {
        (canonical_ids[doc_id], canonical_ids[neighbor_id])
        for doc_id, neighbor_ids in enumerate(neighbors)
        for neighbor_id in neighbor_ids
    }
    assert_rows_equal(result.links, [(src, dst) for src, dst in links if dst < src])
    expected_counts = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            canonical_ids[doc_id],
            len(neighbor_ids - {doc_id}),
        )
        for doc_id, neighbor_ids in enumerate(neighbors)
    ]
    assert_rows_equal(result.link_counts(), expected_counts)


def test_near_duplicates_with_unique_shingles_form_one_group(spark):
    shingles_df = create_df(
        spark,
        "node bigint, shingles array<bigint>",
        [(node, [*range(40), 100 + node]) for node in range(500)],
    )
    groups = PrefixGroups.of(shingles_df, 85)
    assert groups.members.select("group").distinct().count() == 1
    assert (groups.entries.count(), groups.likely_pairs().count()) == (6, 499)


def test_handles_null_and_duplicate_ids_and_pair_exactly_at_threshold(spark):
    rows = [
        (None, random_text(20)),
        (1, random_text(20)),
        (1, random_text(20)),
        (2, random_text(17)),
        (2, random_text(30, 1)),
        (3, random_text(29, 1)),
    ]
    rows += [(4, random_text(14)), (4, None), (None, None)]
    expected = [
        (None, 20, None),
        (1, 20, 1),
        (1, 20, 1),
        (2, 17, 1),
        (2, 30, 1),
        (3, 29, 1),
        (4, 14, 4),
        (4, 0, 4),
    ]
    result_df = JaccardJoin(1, 85).components(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    assert_rows_equal(result_df, [*expected, (None, 0, None)])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(percent=0)
