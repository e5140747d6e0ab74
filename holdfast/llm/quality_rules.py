"""Text quality measures and the rejection rules built on them, all as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.expressions import array_sum, let, whole_text

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True, eq=False)
class Measure:
    """A value computed from other measures. A rule is a boolean measure that is true for texts to reject.

    A ``shared`` measure is expensive and used by several others, so it is computed at most once per row.
    """

    name: str
    inputs: tuple[Measure, ...]
    formula: Callable[..., Column]
    shared: bool = False


def _to_long(value: Column) -> Column:
    return value.cast("bigint")


def _count_characters(text: Column, character_class: str) -> Column:
    return _to_long(
        length(text) - length(regexp_replace(text, f"[{character_class}]+", ""))
    )


def _count_matching_lines(lines: Column, pattern: str) -> Column:
    return size(F.filter(lines, lambda line: line.rlike(pattern)))


def _joined_length(strings: Column) -> Column:
    return _to_long(length(concat_ws("", strings)))


def _has_mostly_duplicate_lines(lines: Column) -> Column:
    return _joined_length(array_distinct(lines)) < 0.5 * _joined_length(lines)


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text. N-grams are compared by hash."""
    start_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    # Index the words individually: a slice inside the lambda would copy the whole array for every n-gram.
    ngram_hashes = transform(
        start_words,
        lambda _, i: xxhash64(*[words[i + offset] for offset in range(WINDOW_WORDS)]),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == get(sorted_ngrams, i + 1).hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return array_sum(span_lengths)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(ngram_hashes, count_from_hashes)


TEXT = Measure("text", (), whole_text, shared=True)
WORDS = Measure(
    "words",
    (TEXT,),
    lambda text: regexp_extract_all(text, lit(_WORD_PATTERN), 0),
    shared=True,
)
LINES = Measure(
    "lines",
    (TEXT,),
    lambda text: F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    shared=True,
)

N_WORDS = Measure("n_words", (WORDS,), lambda words: _to_long(size(words)))
WORD_CHARS = Measure("word_chars", (WORDS,), _joined_length)
N_SYMBOLS = Measure(
    "n_symbols", (TEXT,), lambda text: _count_characters(text, "#*$%&|<>")
)
N_DUP_LINES = Measure(
    "n_dup_lines",
    (LINES,),
    lambda lines: _to_long(size(lines) - size(array_distinct(lines))),
)
N_REPEAT_WORDS = Measure("n_repeat_words", (WORDS,), _count_repeated_words)

TOO_SHORT = Measure("too_short", (N_WORDS,), lambda words: words < 20)
REPETITIVE = Measure(
    "repetitive",
    (N_REPEAT_WORDS, N_WORDS),
    lambda repeated, words: 100 * repeated > 30 * words,
)

DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Measure(
        "symbol_heavy",
        (N_SYMBOLS, N_WORDS),
        lambda symbols, words: symbols > 0.2 * words,
    ),
    Measure(
        "stuttering",
        (WORDS,),
        lambda words: _count_consecutive_repeats(words) > 0.3 * size(words),
    ),
    Measure(
        "odd_word_length",
        (WORD_CHARS, N_WORDS),
        lambda chars, words: ~chars.between(2 * words, 20 * words),
    ),
    Measure(
        "shouting",
        (TEXT,),
        lambda text: _count_characters(text, r"\p{Lu}") > 0.3 * length(text),
    ),
    Measure(
        "mostly_digits",
        (TEXT,),
        lambda text: _count_characters(text, "0-9") > 0.5 * length(text),
    ),
    Measure(
        "broken_encoding",
        (TEXT,),
        lambda text: _count_characters(text, r"�\x00-\x08") > 0.01 * length(text),
    ),
    Measure("placeholder", (TEXT,), lambda text: text.contains("Lorem ipsum dolor")),
    Measure("duplicate_lines", (LINES,), _has_mostly_duplicate_lines),
    Measure(
        "bullet_list",
        (LINES,),
        lambda lines: _count_matching_lines(lines, r"\A\s*[-*•] ")
        > 0.9 * size(lines) + 0.5,
    ),
    Measure(
        "teasers",
        (LINES,),
        lambda lines: _count_matching_lines(lines, r"(\.\.\.|…)\r?\z")
        > 0.3 * size(lines) + 2,
    ),
)
