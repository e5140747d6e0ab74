"""Column expressions that parse a message into unquoted text and ``>`` quote levels."""

from __future__ import annotations

from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.expressions import let, find_indices

_QUOTE_PREFIX_CHARS = "> \t"
# Matches the end of the attribution line that email and forum clients insert before a quotation.
_ATTRIBUTION_PATTERN = (
    r"(?i)\b(?:wrote|writes|a écrit|escribió|schrieb[^:]{0,200}) ?:\s*+\z"
)
_SENTENCE_TERMINATORS = ".!?。！？"


def parse_quote_levels(text: Column) -> Column:
    """Return each line's quote ``depth`` and ``body``, dropping attribution lines that introduce a deeper quotation."""

    def parse_line(line: Column) -> Column:
        def with_depth(body: Column) -> Column:
            prefix = left(line, octet_length(line) - octet_length(body))
            depth = octet_length(prefix) - octet_length(replace(prefix, lit(">")))
            return struct(
                depth.alias("depth"),
                when(depth > 0, body).otherwise(line).alias("body"),
            )

        return let(ltrim(line, lit(_QUOTE_PREFIX_CHARS)), with_depth)

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            line_after_next = get(lines, index + 2)
            next_depth = greatest(
                next_line.depth, when(_is_blank(next_line), line_after_next.depth)
            )
            return when(
                next_depth > line.depth, ~line.body.rlike(_ATTRIBUTION_PATTERN)
            ).otherwise(True)

        return F.filter(lines, should_keep)

    return let(transform(split(text, "\n"), parse_line), drop_attributions)


def strip_quotations(text: Column) -> Column:
    """Remove quotations, their attribution lines, and leading and trailing line breaks from a message."""
    unquoted_lines = F.filter(parse_quote_levels(text), lambda line: line.depth == 0)
    return btrim(array_join(unquoted_lines.body, "\n"), lit("\r\n"))


def extract_passages(text: Column) -> Column:
    """Return the ``depth``, hash (``passage``) and length (``letters``) of every line and sentence.

    Lines match quotations that were trimmed at line boundaries. Sentences, which can span the lines
    of a paragraph, match quotations that were rewrapped. Case, spaces and inner punctuation are ignored.
    """

    def split_paragraphs(lines: Column) -> Column:
        def is_paragraph_start(line: Column, index: Column) -> Column:
            return _is_blank(line) | ~line.depth.eqNullSafe(get(lines, index - 1).depth)

        def split_at(starts: Column) -> Column:
            ends = concat(F.slice(starts, 2, size(starts)), array(size(lines)))
            index_ranges = zip_with(
                starts, ends, lambda start, end: sequence(start, end - 1)
            )
            return transform(
                index_ranges,
                lambda paragraph: transform(paragraph, lambda index: lines[index]),
            )

        return let(find_indices(lines, is_paragraph_start), split_at)

    def hash_passages(paragraph: Column) -> Column:
        def build_passage_struct(passage: Column) -> Column:
            depth = paragraph[0].depth.alias("depth")
            return struct(
                depth,
                xxhash64(passage).alias("passage"),
                length(passage).alias("letters"),
            )

        normalised = regexp_replace(
            lower(array_join(paragraph.body, "\n")),
            rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_TERMINATORS}]+",
            "",
        )
        return transform(
            array_remove(
                array_distinct(let(normalised, _split_lines_and_sentences)), ""
            ),
            build_passage_struct,
        )

    return flatten(
        transform(let(parse_quote_levels(text), split_paragraphs), hash_passages)
    )


def _split_lines_and_sentences(paragraph: Column) -> Column:
    lines = transform(
        split(paragraph, "\n"), lambda line: btrim(line, lit(_SENTENCE_TERMINATORS))
    )
    return concat(
        lines,
        split(replace(paragraph, lit("\n"), lit("")), f"[{_SENTENCE_TERMINATORS}]"),
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line.body, lit(whitespace)) == ""
