"""Tests for toxicity scoring and lexicon learning. All abusive sentences are synthetic test data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.llm.kernels.fuzzy_terms import TermAutomaton
from holdfast.llm.queries import toxicity_scores
from holdfast.llm.tables import read_table
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, LexiconLearner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, records

LEXICON = Lexicon.of({"idiot": 0.8, "worthless": 0.8}, innocent=frozenset({"idiom"}))
LABELS_SCHEMA = "doc_id bigint, toxic int"
WORD_STRATEGY = st.text("abc", max_size=6)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY.filter(bool), st.integers(0, 2)),
    st.lists(WORD_STRATEGY),
)
def test_automaton_matches_only_terms_within_max_edit_distance(max_edits, words):
    automaton = TermAutomaton(max_edits)
    for word in words:
        distances = sorted((term, edit_distance(word, term)) for term in max_edits)
        assert list(automaton.matches(word)) == [
            (term, edits) for term, edits in distances if edits <= max_edits[term]
        ]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "What an IDIOT.",
        "you id!ot",
        "such w0rthles junk",
        "I said: you idiot",
        f'"Hi." {random_text(50_000)} idiot',
    ]
    harmless = [
        'She wrote "you idiot" on it.',
        "> you worthless\nPlease stop.",
        "The word idiot is rude.",
        "An idiom.",
    ]
    docs = with_conflicting_columns(
        documents(spark, abusive + harmless + EDGE_CASE_TEXTS), "score", "hits", "row"
    )
    scored = sorted(records(LEXICON.score(docs)), key=lambda row: row["doc_id"])
    assert [
        row["text"] for row in scored if row["score"] >= TOXICITY_THRESHOLD
    ] == abusive
    (hit,) = scored[2]["hits"]
    assert (hit["place"], hit["word"], hit["term"], hit["edits"]) == (
        1,
        "w0rthles",
        "worthless",
        2,
    )
    assert {row["score"] for row in scored[-len(EDGE_CASE_TEXTS) :]} == {0.0}
    assert_rows_equal(LEXICON.filter(docs), docs.filter(col("doc_id") >= len(abusive)))


def reference_score(
    words: list[str], terms: dict[str, float], allowlist: set[str]
) -> float:
    """Return the toxicity score of the words joined by single spaces. Each quoted word must have its own quotes."""
    unquoted = [word.strip('"') for word in words]
    max_probs = dict.fromkeys(terms, 0.0)

    def distance_to_cue(pos: int, cue: str) -> int:
        return min(
            [7, *[abs(i - pos) for i, word in enumerate(unquoted) if word == cue]]
        )

    for pos, word in enumerate(unquoted):
        edits = {
            term: edit_distance(word, term) for term in terms if word not in allowlist
        }
        matches = [
            (not n, terms[term] * 0.7**n, term)
            for term, n in edits.items()
            if n <= min(2, len(term) // 4)
        ]
        for _, prob, term in sorted(matches)[-1:]:
            if word == words[pos] and distance_to_cue(pos, "you") < distance_to_cue(
                pos, "said"
            ):
                prob = 1 - (1 - prob) ** 2
            else:
                prob *= 0.15 ** ((7 - distance_to_cue(pos, "said")) / 6) * (
                    1 if word == words[pos] else 0.2
                )
            max_probs[term] = max(max_probs[term], prob)
    return 1 - math.prod(1 - prob for prob in max_probs.values())


def test_scores_match_reference(spark):
    rng = random.Random(0)
    terms = {"zog": 0.4, "zorgle": 0.9, "zorgles": 0.5, "blarghful": 0.6}
    vocabulary = [
        *terms,
        "zag",
        "zorgl",
        "zirgle",
        "zorglez",
        "blargful",
        "blorgfull",
        "said",
        "you",
        *["and"] * 20,
    ]
    tokens = [*vocabulary, *vocabulary, *[f'"{word}"' for word in vocabulary]]
    texts = [rng.choices(tokens, k=i % 30) for i in range(300)]
    scored = Lexicon.of(terms, frozenset({"zirgle"})).score(
        documents(spark, map(" ".join, texts))
    )
    assert_rows_equal(
        scored.select("doc_id", "score"),
        enumerate(reference_score(words, terms, {"zirgle"}) for words in texts),
    )


def test_learner_matches_reference_em_over_all_candidates(spark):
    rng = random.Random(0)
    terms = [
        f"{first * 3}{second * 3}" for first in "abcdefghij" for second in "klmnopqrst"
    ]
    toxic = [set(rng.sample(terms, rng.choice([1, 2, 90]))) for _ in range(40)]
    clean = [{"fine", rng.choice(terms[:3])} for _ in range(400)]
    doc_freq = Counter(word for words in toxic + clean for word in words)
    probs, background_prob = {
        term: doc_freq[term] / (doc_freq[term] + 2) / 2 for term in terms[3:]
    }, 40 / 440 / 2
    for _ in range(5):
        doc_weights = [
            1
            / (
                1
                - (1 - background_prob) * math.prod(1 - probs.get(w, 0) for w in words)
            )
            for words in toxic
        ]
        term_weights = {
            term: sum(
                weight for weight, words in zip(doc_weights, toxic) if term in words
            )
            for term in probs
        }
        probs = {
            term: prob * term_weights[term] / (doc_freq[term] + 2)
            for term, prob in probs.items()
        }
        background_prob *= sum(doc_weights) / 442
    labels = create_df(spark, LABELS_SCHEMA, [(i, int(i < 40)) for i in range(440)])
    lexicon = LexiconLearner(least_chance=0, iterations=5).fit(
        documents(spark, map(" ".join, toxic + clean)), labels
    )
    assert {
        term: probs_by_edits[0] for term, probs_by_edits in lexicon.chances.items()
    } == pytest.approx(probs)


def test_learner_keeps_toxic_terms_and_drops_cooccurring_words(spark):
    rng = random.Random(0)
    common_words = random_words(200)
    terms = ["zorgle", "wuzzy", "quux"]
    clean = [" ".join(rng.choices([*common_words, "fuzzy"], k=30)) for _ in range(200)]
    toxic = [
        " ".join([*rng.choices(common_words, k=30), rng.choice(terms)])
        for _ in range(60)
    ]
    duplicates = [f"{random_text(30, seed=9)} zorgle wuzzy"] * 5
    labels = [(i, int(i >= len(clean))) for i in range(265)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (264, 0),
    ]
    lexicon = LexiconLearner().fit(
        documents(spark, [*clean, *toxic, *duplicates]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert set(lexicon.chances) == set(terms) and lexicon.innocent == {"fuzzy"}
    assert lexicon.chances["zorgle"][1] > 0.6 > lexicon.chances["wuzzy"][1]


def test_duplicate_doc_ids_count_as_one_example(spark):
    rng = random.Random(0)
    common_words = random_words(100)
    schema = "doc_id bigint, text string"
    rows = [
        (i, " ".join(rng.choices(common_words, k=30) + ["zorgle"] * (i < 20)))
        for i in range(100)
    ]
    labels = create_df(spark, LABELS_SCHEMA, [(i, int(i < 20)) for i in range(100)])
    lexicon = LexiconLearner().fit(create_df(spark, schema, rows), labels)
    assert set(lexicon.chances) == {"zorgle"}
    assert (
        LexiconLearner().fit(
            create_df(spark, schema, rows + [rows[0], (1, None)] * 500), labels
        )
        == lexicon
    )


def test_insufficient_labels_return_empty_lexicon(spark):
    docs = documents(spark, ["idiot", None])
    assert LexiconLearner().fit(docs, create_df(spark, LABELS_SCHEMA, [])) == Lexicon(
        {}
    )
    assert LexiconLearner().fit(
        docs, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
    ) == Lexicon({})
    assert LEXICON.score(documents(spark, [])).collect() == []


def test_held_out_precision_and_recall(spark):
    data_dir = get_data_dir("sf0.1")
    predictions = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in predictions.collect())
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    ), confusion
