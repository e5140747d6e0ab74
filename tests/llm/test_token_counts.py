from __future__ import annotations

import math

import pytest
from tokenizers import Tokenizer, models

from holdfast.llm.kernels.unigram_trie import SPACE_MARK, ForwardTrie
from holdfast.llm.tables import resolve_vocabulary_path
from holdfast.llm.token_counts import (
    read_piece_scores,
    aggregate_token_counts,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TOKEN_SCORES = {"▁": -2.0, "a": -3.0, "b": -3.0, "▁a": -4.0, "ab": -2.5, "▁abb": -9.0}


def test_counts_and_totals_match_hand_computed_values(spark):
    docs = with_conflicting_columns(
        documents(spark, ["ab", "abb a", "aé", "", None]), "n_tokens"
    )
    counts_df = with_token_counts(docs, TOKEN_SCORES)
    assert counts_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "n_pre_tokens",
        "n_tokens",
        "log_probability",
    ]
    expected = [
        (0, 1, 2, -4.5),
        (1, 2, 4, -11.5),
        (2, 1, 3, -23.0),
        (3, 0, 0, 0.0),
        (4, 0, 0, 0.0),
    ]
    assert_rows_equal(counts_df.drop("text", "odd.name"), expected)
    assert_rows_equal(aggregate_token_counts(counts_df), [(5, 9, 2.25)])
    assert_rows_equal(
        aggregate_token_counts(with_token_counts(documents(spark, []), TOKEN_SCORES)),
        [(0, 0, None)],
    )


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(TOKEN_SCORES, -19.0, most_nodes=100)
    trie.count("abab abb ab abab")
    assert trie.nodes == len({"", "▁", "▁a", "▁ab", "▁aba", "▁abab", "▁abb"})


def test_long_word_count_is_exact_with_bounded_trie_size():
    trie = ForwardTrie(TOKEN_SCORES, -19.0, most_nodes=1_000)
    assert trie.count("abé" * 100_000) == (1, 1 + 3 * 100_000, -2.0 - 21.5 * 100_000)
    assert trie.nodes < 200


def test_trie_size_is_bounded_for_many_distinct_words():
    trie = ForwardTrie(TOKEN_SCORES, -19.0, most_nodes=1_000)
    assert (
        trie.count(random_text(30_000))[:2]
        == ForwardTrie(TOKEN_SCORES, -19.0, most_nodes=10**6).count(
            random_text(30_000)
        )[:2]
    )
    assert trie.nodes < 10_000


@pytest.mark.parametrize("trie_nodes", [50, 1_000_000])
def test_counts_match_reference_unigram_tokenizer(spark, trie_nodes):
    scores = read_piece_scores(resolve_vocabulary_path("piece_bpe_32k.model"))
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    byte_fallback = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", min(scores.values())), *byte_fallback, *scores.items()], 0, True
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts()[:40],
        "".join(load_sample_texts()[0].split()) * 9,
    ]
    normalized_texts = [
        SPACE_MARK + text.replace(" ", SPACE_MARK) if text else "" for text in texts
    ]
    counts_df = with_token_counts(
        documents(spark, texts).coalesce(2), scores, trie_nodes
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(len(tokenizer.encode(text)) for text in normalized_texts),
    )
