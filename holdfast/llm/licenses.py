"""Rule-based license detection with prioritized signatures, in pure Spark SQL.

Text is normalized to words (sequences of ASCII letters, digits and non-ASCII characters) separated by
single spaces, with ASCII letters lowercased. A signature's regex runs only on texts that contain its
keyword, so a typical document skips all of the hundreds of patterns. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode_outer,
    inline_outer,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from holdfast.functions.columns import translate
from holdfast.llm.expressions import let, find_indices, whole_text, with_struct_fields
from holdfast.llm.license_signatures import (
    CONFIDENCE_BY_PRIORITY,
    SIGNATURES,
    Priority,
    Signature,
)
from holdfast.operators.skew import MOST_BROADCAST_ROWS
from holdfast.session import create_small_df

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule int, label string, priority int, keyword string, pattern string"
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def find_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return one row per match with the document key, ``rule`` (an index into ``signatures``), ``label``,
    ``priority``, zero-based ``first_word`` and ``last_word``, and a ``suppressed`` flag.

    A match is suppressed if it overlaps a higher-priority match or is contained in one of the same
    priority. Ties go to the earlier rule. Documents are keyed by ``doc_id``, ``text_hash`` and
    ``n_words``, so duplicate rows count once and null ids are treated like any other id. A document
    with no matches, such as one with null or empty text, produces one row with a null ``rule``.
    """
    if len(signatures) > MOST_BROADCAST_ROWS:
        raise ValueError("too many signatures to send to every executor")
    rule_rows = [
        asdict(signature) | {"rule": rule_id}
        for rule_id, signature in enumerate(signatures)
    ]
    rules = create_small_df(docs.sparkSession, rule_rows, _RULE_SCHEMA)
    keywords = split(
        lit(" ".join(sorted({signature.keyword for signature in signatures}))), " "
    )

    lowercased = F.translate(whole_text(), ascii_uppercase, ascii_lowercase)
    text_summary = let(
        trim(regexp_replace(lowercased, _SEPARATOR_PATTERN, " ")),
        lambda text: _summarize_text(text, keywords),
    )
    texts = with_struct_fields(
        docs.select("doc_id", "text", xxhash64(whole_text()).alias("text_hash")),
        text_summary,
    )
    candidates = texts.withColumn("keyword", explode_outer("keywords")).join(
        broadcast(rules), "keyword", "left"
    )
    spans = _find_word_spans(
        col("text"), concat(lit("(?<![^ ])(?:"), "pattern", lit(")(?![^ ])"))
    )
    matches = candidates.select(
        *_DOCUMENT_COLUMNS, "rule", "label", "priority", inline_outer(spans)
    )
    is_match = col("first_word").isNotNull()
    matches = matches.withColumns(
        {name: when(is_match, col(name)) for name in ("rule", "label", "priority")}
    )

    flagged = matches.distinct().withColumns(
        {
            "suppressed": when(is_match, _is_suppressed()),
            "any_match": F.max(is_match).over(Window.partitionBy(*_DOCUMENT_COLUMNS)),
        }
    )
    return flagged.filter(is_match | ~col("any_match")).drop("any_match")


def summarize_licenses(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each document's ``n_words``, unsuppressed ``labels``, their top ``score`` (0 if none) and ``extra_aggs``."""
    is_valid_match = ~col("suppressed") & col("label").isNotNull()
    confidence = translate(
        col("priority"),
        {int(priority): value for priority, value in CONFIDENCE_BY_PRIORITY.items()},
    )
    summary = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_set(when(is_valid_match, col("label")))).alias("labels"),
        F.max(when(is_valid_match, confidence).otherwise(0.0)).alias("score"),
        *extra_aggs,
    )
    return summary.drop("text_hash")


def _summarize_text(text: Column, keywords: Column) -> Column:
    def build_summary(words: Column) -> Column:
        n_words = when(text == "", 0).otherwise(size(words)).cast("bigint")
        matched_keywords = array_intersect(words, keywords)
        return struct(
            text.alias("text"),
            n_words.alias("n_words"),
            matched_keywords.alias("keywords"),
        )

    return let(split(text, " "), build_summary)


def _find_word_spans(text: Column, pattern: Column) -> Column:
    """Return the word span of each match. Angle brackets are safe markers because normalized text has none."""

    def extract_spans(words: Column) -> Column:
        start_indices = find_indices(words, lambda word, _: word.startswith("<"))
        end_indices = find_indices(words, lambda word, _: word.endswith(">"))
        return arrays_zip(start_indices, end_indices).cast(
            "array<struct<first_word: int, last_word: int>>"
        )

    marked_words = split(regexp_replace(text, pattern, lit("<$0>")), " ")
    return when(regexp_like(text, pattern), let(marked_words, extract_spans))


def _is_suppressed() -> Column:
    """Flag suppressed matches using each document's running max end (forward) and min start (backward) by priority."""
    start = col("first_word")
    end = col("last_word")
    priority = col("priority")
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = doc_window.orderBy(start, end.desc(), priority.desc(), "rule")
    backward_window = doc_window.orderBy(start.desc(), end, priority, desc("rule"))

    def is_suppressed_at(level: int) -> Column:
        is_contained = F.max(when(priority == level, end)).over(forward_window) >= end
        overlaps_left = F.max(when(priority > level, end)).over(forward_window) >= start
        overlaps_right = (
            F.min(when(priority > level, start)).over(backward_window) <= end
        )
        return is_contained | overlaps_left | overlaps_right

    return coalesce(
        translate(
            priority, {level: is_suppressed_at(level) for level in map(int, Priority)}
        ),
        lit(False),
    )
