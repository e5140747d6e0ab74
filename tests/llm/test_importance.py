from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from holdfast.llm.importance import ImportanceSampler
from holdfast.llm.kernels.word_windows import WordNgramHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(
    text: str | None, max_ngram_size: int = 2, buckets: int = 10_000
) -> list[int]:
    words = tokenize(text)
    ngrams = [
        words[start : start + size]
        for size in range(1, max_ngram_size + 1)
        for start in range(len(words) - size + 1)
    ]
    return [crc32(b" ".join(ngram)) % buckets for ngram in ngrams]


def reference_importance_sample(
    rows: list[tuple], target_texts: list[str | None]
) -> list[tuple]:
    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    size_ratio = (source_counts.total() + 10_000) / (target_counts.total() + 10_000)
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[bucket] + 1)
                    / (source_counts[bucket] + 1)
                    * size_ratio
                )
            )
            for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(log_ratios), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(scored, rows) if len(tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return scored


@settings(deadline=None)
@given(
    st.lists(st.text("aB1 ,\nÉé漢🙂\x00", max_size=30), min_size=1, max_size=5),
    st.integers(1, 3),
)
@example(["é" * 5_000 + " x " + "yz" * 17, "", "ab " * 2_000], 2)
def test_histograms_count_every_ngram(texts, max_ngram_size):
    for text, histogram in zip(
        texts,
        WordNgramHasher(max_ngram_size, 97).histograms(pa.array(texts)).to_pylist(),
        strict=True,
    ):
        assert histogram["n_words"] == len(tokenize(text))
        assert dict(zip(histogram["buckets"], histogram["counts"])) == Counter(
            hash_ngrams(text, max_ngram_size, 97)
        )


def test_sample_matches_reference_on_edge_cases_and_duplicate_rows(spark, split_up):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(), random_text(40_000)]
    target_texts = [*texts[20:26], None, ""]
    rows = [
        *enumerate(texts),
        (None, texts[20]),
        *[(21, texts[21])] * 3,
        (-5, texts[30]),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "weight",
        "rank",
        "histogram",
        "copy",
    )
    assert_rows_equal(
        ImportanceSampler().draw(docs, documents(spark, target_texts)).select(*COLUMNS),
        reference_importance_sample(rows, target_texts),
    )


def test_selects_documents_similar_to_target_and_preserves_columns(spark):
    texts = [random_text(200, seed) for seed in range(40)]
    docs = with_conflicting_columns(documents(spark, texts), "rank")
    target_texts = texts[:10] * 200
    sampled_ids = [
        doc_id
        for doc_id, *_, rank in reference_importance_sample(
            list(enumerate(texts)), target_texts
        )
        if rank
    ]
    weighted_df = ImportanceSampler().weigh(docs, documents(spark, target_texts))
    assert_rows_equal(weighted_df.filter("weight > 0").select("doc_id"), zip(range(10)))
    assert_rows_equal(
        ImportanceSampler().select(docs, documents(spark, target_texts)),
        docs.filter(docs.doc_id.isin(sampled_ids)),
    )


def test_breaks_score_ties_by_lowest_id(spark):
    rows = [(doc_id, random_text(20)) for doc_id in range(600)]
    expected = reference_importance_sample(rows, [])
    assert max(Counter(score for *_, score, rank in expected if rank).values()) > 1
    result_df = ImportanceSampler().draw(
        create_df(spark, "doc_id bigint, text string", rows), documents(spark, [])
    )
    assert_rows_equal(result_df.select(*COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        ImportanceSampler()
        .draw(documents(spark, []), documents(spark, ["a b"]))
        .collect()
        == []
    )
