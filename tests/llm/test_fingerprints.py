from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm.fingerprints import (
    format_fingerprint,
    compare_with_next,
    containment,
    count_covered_bytes,
    fingerprint,
)
from holdfast.llm.kernels.gear import chunks, gear_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, records


def test_gear_hashes_match_sequential_rolling_hash():
    data = random_text(40).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(bytes([byte]))[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_input_and_stay_near_target_size():
    for data in (random_text(20_000).encode(), b"a" * 10_000):
        chunk_list = list(chunks(data, 64))
        assert b"".join(chunk_list) == data and all(
            16 <= len(chunk) <= 256 for chunk in chunk_list[:-1]
        )
    sizes = [len(chunk) for chunk in chunks(random_text(20_000).encode(), 64)]
    assert 60 < statistics.mean(sizes) < 90 and statistics.stdev(sizes) < 45


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = random_text(2_000)
    other_text = random_text(2_000, seed=1)
    cases = [
        (text, text.upper().replace(" ", " \n"), 1, 1),
        (text, "x" + text, 0.98, 1),
        (text, other_text + text + other_text, 0.96, 1),
        (text, text[6_000:] + text[:6_000], 0.94, 1),
        (text + other_text, text, 0.47, 0.51),
        (text, other_text, 0, 0),
        (None, "", 1, 1),
        (None, text, 0, 0),
        (text, None, 0, 0),
    ]
    df = create_df(spark, "part string, whole string, low double, high double", cases)
    containment_ratio = containment(fingerprint(col("part")), fingerprint(col("whole")))
    for row in df.select("low", "high", containment_ratio.alias("share")).collect():
        assert row.low <= row.share <= row.high


def plain_chunks(text: str | None) -> set[bytes]:
    """Return the distinct chunks of about 64 bytes, using a byte-by-byte reference chunker."""
    gear_table = [int(gear_hashes(bytes([byte]))[0]) for byte in range(256)]
    chunk_list, rolling_hash = [b""], 0
    for byte in b" ".join((text or "").lower().encode().split()):
        rolling_hash, chunk_list[-1] = (
            2 * rolling_hash + gear_table[byte]
        ) % 2**32, chunk_list[-1] + bytes([byte])
        size = len(chunk_list[-1])
        if size == 256 or (
            size > 16 and rolling_hash < (2**25 if size <= 64 else 2**27)
        ):
            chunk_list.append(b"")
    return set(chunk_list) - {b""}


def test_similarity_to_next_document_matches_reference(spark):
    rng = random.Random(0)
    passages = [random_text(size, size) for size in range(5, 90, 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(40)],
    ]
    chunk_sets = list(map(plain_chunks, texts))
    expected = []
    for doc_id, (doc_chunks, next_chunks) in enumerate(
        zip(chunk_sets, chunk_sets[1:] + chunk_sets[:1])
    ):
        similarity = (
            sum(map(len, doc_chunks & next_chunks)) / sum(map(len, doc_chunks))
            if doc_chunks
            else float(not next_chunks)
        )
        expected.append((doc_id, len(doc_chunks), similarity))
    result_df = compare_with_next(
        with_conflicting_columns(
            documents(spark, texts), "row", "home", "chunks", "next_text"
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", F.size("chunks"), "near_next"), expected
    )


def test_handles_null_and_duplicate_ids_single_row_and_empty_input(spark):
    def pair_with_next(*rows: tuple):
        return compare_with_next(
            create_df(spark, "doc_id bigint, text string", rows)
        ).select("doc_id", "next_text")

    assert_rows_equal(
        pair_with_next((None, "z"), (2, "b"), (1, None), (2, "b")),
        [(1, "b"), (2, "b"), (2, "z"), (None, "")],
    )
    assert_rows_equal(pair_with_next((5, "a")), [(5, "a")])
    assert_rows_equal(pair_with_next(), [])


def test_fingerprints_edge_case_texts(spark):
    chunk_set = fingerprint(col("text"))
    df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"hex": format_fingerprint(chunk_set), "n": count_covered_bytes(chunk_set)}
    )
    actual = {(row["text"], row["hex"], row["n"]) for row in records(df)}
    assert len(actual) == len(set(EDGE_CASE_TEXTS))
    assert {text for text, hex_digits, _ in actual if not hex_digits} == {
        None,
        "",
        " ",
        "\n\n\t \r\n",
    }
    assert {n for text, _, n in actual if text == "one two"} == {7}
    assert documents(spark, []).select(chunk_set).collect() == []
