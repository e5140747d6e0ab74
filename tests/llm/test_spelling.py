from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from holdfast.llm.gram_index import GramIndex
from holdfast.llm.kernels.variable_grams import END, START, GramDictionary
from holdfast.llm.spelling import SpellingVariants, extract_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, create_df


def is_one_edit_apart(left: str, right: str) -> bool:
    pos = len(commonprefix([left, right]))
    return left != right and (
        left[pos + 1 :] in (right[pos:], right[pos + 1 :])
        or left[pos:] == right[pos + 1 :]
    )


def reference_spelling_groups(
    occurrences: list[str | None], min_length: int = 7
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= min_length and n >= 2
    }
    neighbors = {
        word: [
            other
            for other in counts
            if abs(len(other) - len(word)) < 2 and is_one_edit_apart(word, other)
        ]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w in counts
    ]


def test_decompose_extends_frequent_grams_and_drops_subsumed_grams():
    lengths, anchors = GramDictionary(2, frozenset({"un", "uni", "er"})).decompose(
        "univers"
    )
    assert (list(lengths), anchors) == (
        [2, 4, 0, 0, 2, 3, 0, 2, 0],
        [START + "u", "s" + END],
    )


def test_dictionary_keeps_only_frequent_grams(spark):
    words = create_df(
        spark, "word string", [(f"{letter}ing",) for letter in "abcdefgh"]
    )
    assert GramIndex(rarity=8).dictionary(words).frequent == {
        "in",
        "ng",
        "g" + END,
        "ing",
        "ng" + END,
    }


@pytest.mark.parametrize(
    "index",
    [
        GramIndex(),
        GramIndex(rarity=30, shard_words=25),
        GramIndex(1, 3, rarity=8),
        GramIndex(1, 1),
    ],
)
def test_groups_match_brute_force_on_dense_vocabulary(spark, index):
    rng = random.Random(index.rarity)
    words = [
        "".join(rng.choices("abé🙂", [8, 4, 1, 1], k=rng.randint(1, 10)))
        for _ in range(1_300)
    ]
    occurrences = [
        word
        for word in words
        for _ in range(rng.choices([1, 2, 20, 200], [5, 30, 8, 1])[0])
    ] + [None] * 2
    actual = SpellingVariants(index.least_length, index=index).group(
        create_df(spark, "word string", zip(occurrences))
    )
    assert_rows_equal(
        actual, reference_spelling_groups(occurrences, index.least_length)
    )


def test_handles_correction_chains_ties_and_long_words(spark):
    counts = {
        "Because": 200,
        "becauze": 20,
        "bekauze": 2,
        "cabbage": 20,
        "babbage": 20,
        "gabbage": 2,
        "ÉCOLIER": 2,
    }
    long_word = "ab" * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{word}, " * n for word, n in counts.items()],
        *[f"{long_word} {long_word}c"] * 2,
    ]
    actual = SpellingVariants().group(
        extract_words(with_conflicting_columns(documents(spark, texts), "word", "n"))
    )
    expected = [
        ("because", None, "because", 200, 1, None),
        ("becauze", "because", "because", 20, 2, 200),
        ("bekauze", "becauze", "because", 2, 1, 20),
        ("cabbage", None, "cabbage", 20, 2, None),
        ("babbage", None, "babbage", 20, 2, None),
        ("gabbage", "babbage", "babbage", 2, 2, 20),
        ("Écolier", None, "Écolier", 2, 0, None),
        (long_word, None, long_word, 2, 1, None),
        (f"{long_word}c", None, f"{long_word}c", 2, 1, None),
    ]
    assert_rows_equal(actual, expected)


def test_empty_input_and_invalid_min_word_length(spark):
    assert SpellingVariants().group(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="least_length"):
        SpellingVariants(least_length=5)
