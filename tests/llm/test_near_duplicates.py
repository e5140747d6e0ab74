from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import duckdb
import numpy as np
import pytest

from holdfast.llm.kernels.sketch import shingle_set, similarity_sketch
from holdfast.llm.near_duplicates import NearDuplicateDetector
from holdfast.llm.overlap_search import merge_linked_components, with_component
from holdfast.llm.queries import near_duplicate_groups
from holdfast.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from holdfast.operators.skew import HOT_KEY_ROWS, salted_join
from holdfast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, records


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_components(shingle_sets: list[set]) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_variants(words: list[str], count: int, most_edits: int) -> list[str]:
    rng, texts = random.Random(count), []
    for variant_id in range(count):
        edit_positions = set(rng.sample(range(len(words)), rng.randint(1, most_edits)))
        texts.append(
            " ".join(
                f"new{variant_id}" if position in edit_positions else word
                for position, word in enumerate(words)
            )
        )
    return texts


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    estimates = []
    for seed in range(60):
        union = np.random.default_rng(seed).integers(-(2**63), 2**63, size)
        full_sketch = similarity_sketch(union, 200)
        subset_sketch = similarity_sketch(union[size // 5 :], 200)
        assert (
            len(set(subset_sketch.tolist())) == 200 and subset_sketch.max() < 400 << 48
        )
        estimates.append((full_sketch == subset_sketch).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.012)
        and np.std(estimates) < 1.2 * (0.16 / 200) ** 0.5
    )


def test_shingle_set_sizes_match_reference():
    for text in EDGE_CASE_TEXTS + ["a b c d", "a b c d e", "A b a B a b a b"]:
        assert len(shingle_set((text or "").encode(), 4)) == len(shingles(text, 4))


def test_groups_match_brute_force(spark, split_up, monkeypatch):
    monkeypatch.setattr("holdfast.operators.skew.MOST_BROADCAST_ROWS", 0)
    words = random_words(400, seed=1)
    passage = random_text(100, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_variants(random_words(100, seed=3), 150, most_edits=4),
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 10)],
        *[f"{passage} {random_text(size, seed=100 + size)}" for size in range(5, 60)],
        *[" ".join(random_words(103, seed=4)[:size]) for size in (103, 83, 66)],
        *["ONE\ttwo", "É b", "é b"],
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 4) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(brute_force_components(shingle_sets))
    ]
    assert_rows_equal(
        NearDuplicateDetector(shingle_words=4).groups(documents(spark, texts)), expected
    )


def test_near_duplicate_groups_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        assert_rows_equal(
            near_duplicate_groups(spark, data_dir),
            connection.sql(NEAR_DUPLICATE_GROUPS).to_arrow_table(),
        )


@pytest.mark.parametrize("hot_key_rows", [HOT_KEY_ROWS, 5])
def test_exact_search_finds_all_components_without_initial_labels(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(
        "holdfast.llm.overlap_search.salted_join",
        partial(salted_join, hot_key_rows=hot_key_rows),
    )
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(15), rng.randint(6, 12))) for _ in range(150)]
    shingles_df = create_df(
        spark,
        "node bigint, shingles array<bigint>",
        enumerate(map(sorted, shingle_sets)),
    )
    labels = merge_linked_components(
        shingles_df, create_df(spark, "node bigint, component bigint", []), 80
    )
    actual = {
        row["node"]: row["component"]
        for row in records(with_component(shingles_df, labels))
    }
    expected = brute_force_components(shingle_sets)
    assert 10 < len(set(expected)) < 140
    label_pairs = {(actual[node], label) for node, label in enumerate(expected)}
    assert len(set(actual.values())) == len(set(expected)) == len(label_pairs)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(100)
    schema = "doc_id bigint, text string"
    expected = [(1, text), (3, None), (4, None), (5, "other"), (None, text)]
    docs = create_df(
        spark,
        schema,
        [
            *expected,
            (1, text),
            (2, f"{text} more"),
            (2, "second text"),
            (6, "Second  text"),
        ],
    )
    conflicting_cols = "kept", "node", "row", "copy"
    assert_rows_equal(
        NearDuplicateDetector().drop(with_conflicting_columns(docs, *conflicting_cols)),
        with_conflicting_columns(create_df(spark, schema, expected), *conflicting_cols),
    )


def test_drop_breaks_ties_by_remaining_columns(spark):
    docs = create_df(
        spark,
        "doc_id bigint, text string, source string",
        [(1, "same", source) for source in "cab"],
    )
    assert_rows_equal(NearDuplicateDetector().drop(docs), [(1, "same", "a")])


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).collect() == []
