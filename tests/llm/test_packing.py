from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf
from tokenizers import Tokenizer
from holdfast.llm.kernels import byte_tokens
from holdfast.llm.kernels.bm25 import Bm25, TermCounts, HashedWords
from holdfast.llm.kernels.byte_tokens import CachingTokenizer
from holdfast.llm.packing import pack_by_retrieval, assemble_sequences
from holdfast.llm.queries import packed_pieces
from holdfast.llm.tables import read_ranks, read_table, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, records

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(VOCABULARY)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def batch_tokenizer() -> CachingTokenizer:
    return CachingTokenizer(read_ranks(resolve_vocabulary_path(VOCABULARY)))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aths'   \n\t1.é  \x85", max_size=20), min_size=1, max_size=6))
def test_caching_tokenizer_matches_reference_tokenizer(library, batch_tokenizer, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert batch_tokenizer.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("slots", [4, 1_024])
def test_cache_collisions_and_overflow_do_not_change_token_ids(
    library, monkeypatch, slots
):
    monkeypatch.setattr(byte_tokens, "_REMEMBERED_WORDS", slots)
    monkeypatch.setattr(byte_tokens, "_REMEMBERED_IDS", 2_000)
    tokenizer = CachingTokenizer(read_ranks(resolve_vocabulary_path(VOCABULARY)))
    rng = random.Random(0)
    fragments = [
        *"aZ s'\n\r\t\0.1é\u2003",
        "'ll",
        " counterrevolut",
        "ion",
        "ary",
        " the",
        "\n\n",
    ]
    for _ in range(300):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4)]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]


def reference_bm25_scores(
    texts: list[str], queries: dict[int, list[int]]
) -> dict[int, Counter]:
    """Score every non-seed document with the BM25 formula, using exact term counts."""
    words = HashedWords.of(pa.array(texts))
    inverted_index = defaultdict(dict)
    postings = np.column_stack(words.postings())
    for term, doc_id, count in postings[
        np.isin(postings[:, 0], sum(queries.values(), []))
    ].tolist():
        inverted_index[term][doc_id] = count
    length_norm = Bm25.k1 * (
        1 - Bm25.b + Bm25.b * words.per_text / words.per_text.mean()
    )
    scores = {seed: Counter() for seed in queries}
    for seed, term in (
        (seed, term) for seed, query in queries.items() for term in query
    ):
        idf = math.log(
            1
            + (len(texts) - len(inverted_index[term]) + 0.5)
            / (len(inverted_index[term]) + 0.5)
        )
        for doc_id in inverted_index[term].keys() - queries.keys():
            scores[seed][doc_id] += (
                idf
                * inverted_index[term][doc_id]
                * (Bm25.k1 + 1)
                / (inverted_index[term][doc_id] + length_norm[doc_id])
            )
    return scores


def test_term_counts_round_trip_exactly_including_large_counts():
    counts = [1, 14, 15, 16, 70_000]
    texts = [
        "a " * 20,
        "",
        " ".join(f"{word} " * count for word, count in zip(random_words(5), counts)),
        "?",
    ]
    decoded = TermCounts.of_column(
        TermCounts.of(HashedWords.of(pa.array(texts))).column()[1:]
    )
    expected = HashedWords.of(pa.array(texts[1:])).postings()
    assert sorted(zip(decoded.terms, decoded.texts(), decoded.counts)) == sorted(
        zip(*expected)
    )
    assert sorted(decoded.counts) == counts and decoded.words.tolist() == [
        0,
        sum(counts),
        0,
    ]


def test_packing_reads_every_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, [random_text(20, seed) for seed in range(10)]).withColumn(
        "text", count_reads("text")
    )
    assert packed_pieces(docs).filter("start = 0").count() == 10
    assert read_count.value == 10


def test_packs_each_token_once_and_fills_sequences(spark, split_up, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(),
        random_text(30_000),
        " the" * 1_023,
        " the" * 2_048,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "row", "shard", "tokens", "ids"
    )
    pieces = records(
        pack_by_retrieval(docs, resolve_vocabulary_path(VOCABULARY), shard_postings=200)
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (piece["start"], piece["length"] * 4) == (
            len(tokens_by_doc[piece["doc_id"]]),
            len(piece["ids"]),
        )
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert tokens_by_doc == {
        doc_id: [*library.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )
    assert (
        max(sequence_lengths.values()) == 1024
        and sum(length < 1024 for length in sequence_lengths.values()) <= 1
    )


def test_packs_all_heavily_duplicated_rows(spark):
    rows = (
        [(7, random_text(5, 1))] * 1_001
        + [(None, None)] * 900
        + [(doc_id, random_text(5, doc_id)) for doc_id in (-(2**63), 10, 2**63 - 1)]
    )
    pieces = records(
        packed_pieces(create_df(spark, "doc_id bigint, text string", rows))
    )
    assert Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    ) == Counter(doc_id for doc_id, _ in rows)
    assert all(piece["ids_crc32"] == crc32(piece["ids"]) for piece in pieces)


def test_related_documents_share_sequences(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(random_words(40, seed=doc_id % 8), k=20))
        for doc_id in range(320)
    ]
    sequences = records(
        assemble_sequences(
            pack_by_retrieval(
                documents(spark, texts), resolve_vocabulary_path(VOCABULARY), window=256
            )
        )
    )
    mixed_topic_sequences = [
        row for row in sequences if len({doc_id % 8 for doc_id in row["doc_ids"]}) > 1
    ]
    assert len(sequences) > 60 and len(mixed_topic_sequences) <= 14
    assert sum(len(row["ids"]) != 256 * 4 for row in sequences) <= 1


def test_result_is_independent_of_partitioning_and_sharding(spark):
    docs = documents(
        spark,
        [random_text(50)] * 300
        + [random_text(50, seed) for seed in range(300)]
        + [random_text(900)],
    )
    pieces = pack_by_retrieval(docs, resolve_vocabulary_path(VOCABULARY)).toArrow()
    assert_rows_equal(
        pack_by_retrieval(
            docs.repartition(3), resolve_vocabulary_path(VOCABULARY), shard_postings=500
        ),
        pieces,
    )


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(None, None), (1, ""), (1, "")]
    )
    assert_rows_equal(
        packed_pieces(docs).select("doc_id", "length", "offset"),
        [(1, 1, 0), (1, 1, 1), (None, 1, 2)],
    )
    assert packed_pieces(documents(spark, [])).collect() == []
