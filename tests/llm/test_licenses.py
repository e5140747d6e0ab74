from __future__ import annotations

import random
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdfast.llm.license_signatures import SIGNATURES, Priority, Signature
from holdfast.llm.licenses import find_licenses, summarize_licenses
from holdfast.llm.queries import BASE_PHRASES, license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    load_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, create_df, records

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3": ["agpl-3"],
    "See the GNU General Public License for details.": ["gpl"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "SPDX-License-Identifier: MIT OR BSD-3-Clause": ["bsd-3-clause", "mit"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This is not released under the MIT license. All rights reserved.": ["proprietary"],
    "Tous droits réservés.": ["proprietary"],
    "Er kam mit dem Zug, and we submit licenses.": [],
}


def summarize_matches(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = [
        (signature.label, signature.pattern.split()) for signature in BASE_PHRASES
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_keeps_most_specific_license_match(spark):
    summary = summarize_licenses(
        find_licenses(
            with_conflicting_columns(
                documents(spark, LICENSE_NOTICES), "label", "keyword", "n_words"
            )
        )
    )
    assert not uses_python_udf(summary)
    assert_rows_equal(
        summary.select("doc_id", "labels"), enumerate(LICENSE_NOTICES.values())
    )


def test_every_signature_match_contains_its_keyword():
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:
        # Strip lookarounds: they only narrow a pattern, and the Hypothesis generator cannot honour them.
        pattern = re.sub(r"\(\?<?[!=][^)]*\)", "", signature.pattern)

        @settings(
            deadline=None,
            max_examples=6,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(pattern, fullmatch=True), st.just(signature.keyword))
        def assert_contains_keyword(match, keyword):
            assert keyword in match.split(" ")

        assert_contains_keyword()


def test_suppression_by_priority_containment_and_rule_order(spark):
    signatures = [
        Signature("inner", "b", "b c"),
        Signature("outer", "b", "a b c"),
        Signature("same span", "b", "a . c"),
        Signature("overlapping peer", "d", "c d"),
        Signature("weak before", "e", "e f", Priority.FAMILY),
        Signature("strong", "g", "f g", Priority.WORDING),
        Signature("weak after", "h", "g h"),
        Signature("gated", "absent", "h"),
    ]
    matches = find_licenses(documents(spark, ["a b c d e f g h; B, C"]), signatures)
    unsuppressed_df = matches.filter("not suppressed").select(
        "label", "first_word", "last_word"
    )
    assert_rows_equal(
        unsuppressed_df,
        [
            ("outer", 0, 2),
            ("overlapping peer", 2, 3),
            ("strong", 5, 6),
            ("inner", 8, 9),
        ],
    )


def reference_matches(text: str) -> list[tuple]:
    """Match every signature against the text and compare all pairs of matches to flag the suppressed ones."""
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
    )
    matches = [
        (
            rule,
            signature.priority,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
        )
        for rule, signature in enumerate(SIGNATURES)
        for match in regex.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    ]

    def suppresses(other: tuple, match: tuple) -> bool:
        (rule, priority, first, last), (
            match_rule,
            match_priority,
            match_first,
            match_last,
        ) = (other, match)
        if priority != match_priority:
            return (
                priority > match_priority
                and first <= match_last
                and match_first <= last
            )
        return (
            first <= match_first
            and match_last <= last
            and ((first, last) != (match_first, match_last) or rule < match_rule)
        )

    return [
        (match[0], *match[2:], any(suppresses(other, match) for other in matches))
        for match in matches
    ]


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    rng = random.Random(0)
    notices = [notice.split() for notice in LICENSE_NOTICES]
    fragments = [
        " ".join(words[rng.randrange(3) : rng.randint(3, 16)]) for words in notices * 10
    ]
    texts = [
        *EDGE_CASE_TEXTS[:11],
        *LICENSE_NOTICES,
        *[" ".join(rng.sample(fragments, 5)) for _ in range(150)],
    ]
    matches = find_licenses(documents(spark, texts)).dropna(subset="rule")
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text or "")
    ]
    assert_rows_equal(
        matches.select("doc_id", "rule", "first_word", "last_word", "suppressed"),
        expected,
    )


def test_base_phrase_scan_matches_reference(spark, tmp_path):
    phrase_edge_cases = [
        "cc by nc " * 3_000,
        "écc by nc",
        "CC_BY_NC",
        "under the mit licenses",
        f"{random_text(50_000)} cc by nc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_NOTICES,
        *phrase_edge_cases,
        *load_sample_texts(),
    ]
    result = license_scan(
        spark, write_documents(documents(spark, texts), tmp_path)
    ).toArrow()
    expected = [
        (doc_id, *summarize_matches(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.drop_columns(["labels", "score"]), expected)
    for row in records(result):
        assert 0 <= row["score"] <= 1 and set(row["base_labels"].split(",")) <= {
            "",
            *row["labels"].split(","),
        }


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(None, "GPLv3"), (None, None), (1, "CC0"), (1, "CC0"), (1, "x")],
    )
    expected = [
        (None, 1, ["gpl-3"], 0.85),
        (None, 0, [], 0.0),
        (1, 1, ["cc0"], 0.85),
        (1, 1, [], 0.0),
    ]
    assert_rows_equal(summarize_licenses(find_licenses(docs)), expected)
    assert find_licenses(documents(spark, [])).collect() == []
