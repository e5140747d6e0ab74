from __future__ import annotations

import re
from collections import Counter

from pyspark.sql.functions import assert_true, col, isnull

from holdfast.llm.quality import RuleCascade, RuleProfile
from holdfast.llm.quality_rules import (
    N_WORDS,
    REPETITIVE,
    DEFAULT_RULES,
    TEXT,
    TOO_SHORT,
    WORDS,
    Measure,
)
from holdfast.llm.queries import quality_verdicts
from holdfast.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    uses_python_udf,
    load_sample_texts,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, get_data_dir, get_query_plan, records

# Synthetic, deliberately corrupted texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(19),
    "repetitive": f"{random_text(10)} {random_text(40, 1)} {random_text(10)}",
    "symbol_heavy": " | ".join(random_words(40)),
    "stuttering": " ".join(f"{word} {word}" for word in random_words(40)),
    "odd_word_length": " ".join(word * 9 for word in random_words(40)),
    "shouting": random_text(40).upper(),
    "mostly_digits": " ".join(map(str, range(1_000, 1_040))),
    "broken_encoding": random_text(40).replace("a", "�"),
    "placeholder": f"Lorem ipsum dolor {random_text(40)}",
    "duplicate_lines": "".join(
        f"{word}\nsubscribe to our newsletter\n" for word in random_words(20)
    ),
    "bullet_list": "".join(f"- {word}\n" for word in random_words(40)),
    "teasers": "".join(f"{random_text(5, seed)}...\n" for seed in range(8)),
}


def reference_quality_stats(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_stats_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *load_sample_texts(),
        "a " * 8,
        "a " * 9,
        random_text(20),
        random_text(100_000),
    ]
    result = quality_verdicts(spark, write_documents(documents(spark, texts), tmp_path))
    assert not uses_python_udf(result) and "Exchange" not in get_query_plan(result)
    result = result.toArrow()
    assert_rows_equal(
        result.drop_columns("kept"),
        [
            (doc_id, *reference_quality_stats(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert not any(row["kept"] and row["base_failed"] for row in records(result))


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*LOW_QUALITY_TEXTS.values(), None, random_text(40), random_text(40)]
        ),
        "kept",
        "words",
    )
    assert_rows_equal(
        RuleCascade().judge(docs).select("doc_id", "rejected_by"),
        enumerate([*LOW_QUALITY_TEXTS, "too_short", None, None]),
    )
    assert_rows_equal(
        RuleCascade(DEFAULT_RULES[::-1]).filter(docs),
        docs.filter(col("doc_id") > len(LOW_QUALITY_TEXTS)),
    )


def test_later_rules_do_not_run_on_rejected_rows(spark):
    raising_rule = Measure(
        "fragile", (N_WORDS,), lambda n_words: assert_true(n_words >= 20).isNotNull()
    )
    assert (
        RuleCascade([TOO_SHORT, raising_rule])
        .filter(documents(spark, ["short", random_text(30)]))
        .count()
        == 1
    )


def test_best_order_uses_marginal_rejections_and_marginal_cost():
    cheap_rule, redundant_rule = (
        Measure(name, (TEXT,), isnull) for name in ("cheap", "twin")
    )
    word_rule_a, word_rule_b = (
        Measure(name, (WORDS,), isnull) for name in ("wordy", "wordy_too")
    )
    costs = {
        TEXT: 0,
        WORDS: 100,
        cheap_rule: 10,
        redundant_rule: 11,
        word_rule_a: 20,
        word_rule_b: 20,
    }
    outcomes = {
        frozenset({"cheap", "twin"}): 50,
        frozenset({"wordy"}): 60,
        frozenset({"wordy_too"}): 2,
    }
    assert RuleProfile(costs, outcomes).best_order(
        [word_rule_b, word_rule_a, redundant_rule, cheap_rule]
    ) == (cheap_rule, word_rule_a, word_rule_b, redundant_rule)


def test_profile_reports_costs_and_rejections(spark):
    docs = documents(
        spark, ["short"] * 5 + [random_text(20_000, seed) for seed in range(10)]
    ).repartition(1)
    profile = RuleProfile.of(docs, [REPETITIVE, TOO_SHORT])
    assert profile.outcomes == {frozenset({"too_short"}): 5, frozenset(): 10}
    assert profile.costs[REPETITIVE] > profile.costs[TOO_SHORT]
    assert (
        RuleCascade.fit(documents(spark, []), [REPETITIVE, TOO_SHORT])
        .judge(documents(spark, []))
        .collect()
        == []
    )


def test_filter_decisions_agree_with_quality_labels(spark):
    docs, labels = (
        read_table(spark, get_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    result_df = RuleCascade().judge(docs.join(labels, "doc_id"))
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in result_df.select("quality", "kept").collect()
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, False] < 0.1 * confusion_matrix[1, True]
    )
