from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from holdfast.llm.byte_pairs import BytePairCodec
from holdfast.llm.kernels.byte_tokens import SPLIT_PATTERN
from holdfast.llm.kernels.prefix_bpe import PrefixEncoder
from holdfast.llm.queries import byte_pair_round_trip
from holdfast.llm.tables import read_ranks, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, create_df

VOCABULARIES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
TEXT_STRATEGY = st.text("aabethsl' \n\t12.é漢 🙂", max_size=40)
EMPTY_TABLE = np.zeros(0, np.int32)


@cache
def encoders(name: str) -> tuple[PrefixEncoder, tiktoken.Encoding]:
    ranks = read_ranks(resolve_vocabulary_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return PrefixEncoder(ranks), reference


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, st.integers(0, 45), st.integers(0, 10), TEXT_STRATEGY)
def test_incremental_edit_matches_full_encoding(
    name, text, start, delete_count, inserted_text
):
    encoder, reference = encoders(name)
    edited = text[:start] + inserted_text + text[start + delete_count :]
    table = encoder.edit(
        text,
        encoder.edit("", EMPTY_TABLE, 0, 0, text),
        start,
        delete_count,
        inserted_text,
    )
    assert table.tolist() == encoder.edit("", EMPTY_TABLE, 0, 0, edited).tolist()
    assert encoder.ids_of(table) == reference.encode_ordinary(edited)
    assert encoder.encode(pa.array([text, edited]))[
        1
    ].as_py() == reference.encode_ordinary(edited)


def test_prefix_table_encodes_every_prefix():
    encoder, reference = encoders(VOCABULARIES[0])
    word = "internationalizationnnnnnaaaaaaa"
    table = encoder.edit("", EMPTY_TABLE, 0, 0, word)
    assert all(
        encoder.ids_of(table[:end]) == reference.encode_ordinary(word[:end])
        for end in range(len(word))
    )


def test_json_and_tiktoken_vocabularies_have_same_ranks():
    assert read_ranks(resolve_vocabulary_path("byte_bpe_50k.json")) == read_ranks(
        resolve_vocabulary_path(VOCABULARIES[0])
    )


def test_round_trips_edge_case_and_sample_texts(spark, tmp_path):
    texts, (_, reference) = EDGE_CASE_TEXTS + load_sample_texts()[:40], encoders(
        VOCABULARIES[0]
    )

    def build_expected_row(text: str) -> tuple:
        ids = reference.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    data_dir = write_documents(
        with_conflicting_columns(documents(spark, texts), "ids").coalesce(2), tmp_path
    )
    assert_rows_equal(
        byte_pair_round_trip(spark, data_dir),
        [
            (doc_id, *build_expected_row(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_append_edit_and_decode_column_expressions(spark):
    codec, (_, reference) = BytePairCodec(
        spark, resolve_vocabulary_path(VOCABULARIES[0])
    ), encoders(VOCABULARIES[0])
    text, table = col("text"), col("table")
    encoded_df = (
        documents(spark, ["The inter", None])
        .coalesce(1)
        .withColumn("table", codec.prefix_table(text))
    )
    appended = codec.ids_of(codec.append(text, table, lit("national")))
    edited = codec.decode(
        codec.ids_of(codec.edit(text, table, lit(None), lit(3), lit("An")))
    )
    assert_rows_equal(
        encoded_df.select(appended.alias("ids"), edited.alias("bytes")),
        [
            (reference.encode_ordinary("The international"), b"An inter"),
            (reference.encode_ordinary("national"), b"An"),
        ],
    )
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([64],), ([64, 99_999],), ([64, None],)]
    ).coalesce(1)
    assert_rows_equal(
        ids_df.select(codec.decode(col("ids"))), [(b"",), (b"a",), (None,), (None,)]
    )
    assert documents(spark, []).select(codec.encode(text)).collect() == []
