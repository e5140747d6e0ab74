"""Tests for quotation linking. The chat turns defined here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from holdfast.llm.queries import chats_for_training
from holdfast.llm.quotations import format_chat_turn, link_quotations
from holdfast.llm.quoted_text import strip_quotations, extract_passages
from tests.llm.corpus import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, records

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("short_conversation", [0, 100])
def test_links_example_thread_and_edge_case_rows(spark, short_conversation):
    long_text = "\n\n".join(random_text(8, seed) for seed in range(5_000))
    rows = [
        (1, 0, "ann", "Shall we meet on Monday morning? I can bring the slides."),
        (1, 1, "bob", "Has anybody seen my green umbrella?"),
        (1, 2, "cy", "Monday is a holiday."),
        (
            1,
            3,
            "di",
            "On Friday, Bob wrote:\r\n\r\n> has ANYBODY seen\r\n> my green umbrella\r\n\r\nIn the hall.",
        ),
        (
            1,
            4,
            "ed",
            "Tuesday then.\n\n> Ann wrote:\n> > Shall we meet on Monday morning?\n> Monday is a holiday.",
        ),
        (1, 5, "flo", "> A line that nobody here has written.\nHe wrote:\nfine"),
        (2, 0, "gus", "> Has anybody seen my green umbrella?"),
        (2, 0, "gus", "> Has anybody seen my green umbrella?"),
        (None, None, None, None),
        (None, 7, "hal", long_text),
    ]
    messages = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "message", "position", "depth"
    )
    threads = link_quotations(messages, short_conversation)
    assert not uses_python_udf(threads)
    expected = [
        (1, 0, 0, "ann", rows[0][3], 0, None, None, 0, 0),
        (1, 1, 1, "bob", rows[1][3], 1, 0, "sequence", 0, 0),
        (1, 2, 3, "di", "In the hall.", 2, 1, "quote", 1, 1),
        (1, 3, 2, "cy", rows[2][3], 1, 0, "nested quote", 0, 0),
        (1, 4, 4, "ed", "Tuesday then.", 2, 2, "quote", 2, 2),
        (1, 5, 5, "flo", "He wrote:\nfine", 3, 4, "sequence", 1, 0),
        (2, 0, 0, "gus", "", 0, None, None, 1, 0),
        (None, 0, 7, "hal", long_text, 0, None, None, 0, 0),
        (None, 1, None, None, "", 1, 7, "sequence", 0, 0),
    ]
    assert_rows_equal(threads, expected)


@pytest.mark.parametrize("short_conversation", [119, 120])
def test_orders_large_thread_depth_first(spark, short_conversation):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        for turn in range(1, 120)
    }
    quotes = {
        turn: f"> {random_text(6, parent)}\n> Thanks!\n"
        for turn, parent in parents.items()
    }
    rows = [
        (1, turn, "user", f"{quotes.get(turn, '')}{random_text(6, turn)}\nThanks!")
        for turn in range(120)
    ]
    tied_rows = [(2, 0, "user", "one"), (2, 0, "user", "another")]

    def visit(turn: int, depth: int) -> list[tuple]:
        replies = [
            visit(reply, depth + 1)
            for reply, parent in parents.items()
            if parent == turn
        ]
        return sum(replies, [(turn, parents.get(turn), depth)])

    threads = link_quotations(
        create_df(spark, SCHEMA, rows + tied_rows), short_conversation
    )
    expected = [(1, position, *node) for position, node in enumerate(visit(0, 0))] + [
        (2, 0, 0, None, 0),
        (2, 1, 0, 0, 1),
    ]
    assert_rows_equal(
        threads.select("conv_id", "position", "turn", "parent_turn", "reply_depth"),
        expected,
    )


def reference_links(texts: list[str]) -> list[tuple]:
    """Return each message's parent, evidence type and quote level counts, assuming every paragraph is one line."""
    turn_by_passage = {}
    parent_candidates = [[(0, turn - 1)] * (turn > 0) for turn in range(len(texts))]
    level_counts = []
    for turn, text in enumerate(texts):
        passages = {
            (line.count(">"), "".join(filter(str.isalnum, line.lower())))
            for line in text.split("\n\n")
            if line
        }
        sources = {}
        for depth in sorted({depth for depth, _ in passages} - {0}):
            quoted, matched_chars = [
                passage for passage_depth, passage in passages if passage_depth == depth
            ], Counter()
            for passage in filter(turn_by_passage.__contains__, quoted):
                matched_chars[turn_by_passage[passage]] += len(passage)
            max_chars, source = max(
                ((n, source) for source, n in matched_chars.items()), default=(0, None)
            )
            sources[depth] = (
                source if max_chars >= min(20, sum(map(len, quoted)) / 2) else None
            )
        linked = {
            depth: source for depth, source in sources.items() if source is not None
        }
        parent_candidates[turn] += [(2, source) for source in linked.values()][:1]
        for depth, source in linked.items():
            parent_candidates[source] += [(1, linked.get(depth + 1))] * (
                linked.get(depth + 1, source) < source
            )
        turn_by_passage |= {passage: turn for depth, passage in passages if depth == 0}
        level_counts.append((len(sources), len(linked)))
    best_candidates = [
        max(candidates, default=(3, None)) for candidates in parent_candidates
    ]
    evidence_types = ("sequence", "nested quote", "quote", None)
    return [
        (turn, parent, evidence_types[priority], *level_counts[turn])
        for turn, (priority, parent) in enumerate(best_candidates)
    ]


def test_links_match_reference(spark):
    rng = random.Random(0)
    lines = [random_text(1 + seed % 6, seed) for seed in range(25)]

    def generate_message() -> str:
        templates = rng.choices(
            ["{}", "{}.", "> {}", ">> {}!", "> > > {}"], k=rng.randrange(7)
        )
        return "\n\n".join(
            template.format(rng.choice([str.upper, str.title])(rng.choice(lines)))
            for template in templates
        )

    threads = [[generate_message() for _ in range(size)] for size in range(1, 30)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(threads)
        for turn, text in enumerate(texts)
    ]
    result_df = link_quotations(create_df(spark, SCHEMA, rows))
    expected = [
        (conv_id, *link)
        for conv_id, texts in enumerate(threads)
        for link in reference_links(texts)
    ]
    assert_rows_equal(
        result_df.select(
            "conv_id",
            "turn",
            "parent_turn",
            "evidence",
            "quoted_levels",
            "linked_levels",
        ),
        expected,
    )


def test_chats_without_quotations_keep_their_order(spark):
    for row in records(chats_for_training(spark, get_data_dir("sf0.001"))):
        assert (row["position"], row["markup"]) == (
            row["turn"],
            "<|im_start|>{role}\n{text}<|im_end|>\n".format(**row),
        )


def test_duplicate_messages_do_not_push_weak_match_over_threshold(spark):
    reply = (
        1,
        2,
        "cy",
        "> Many thanks\n>\n> A long line from some other place that nobody here has written\nFine",
    )
    rows = [
        (1, 0, "ann", "Many thanks"),
        (1, 1, "bob", "Something else"),
        reply,
        reply,
        reply,
    ]
    threads = link_quotations(create_df(spark, SCHEMA, rows)).filter("turn = 2")
    assert_rows_equal(
        threads.select("parent_turn", "evidence", "linked_levels"), [(1, "sequence", 0)]
    )


def test_parses_deeply_nested_quotes_and_escapes_special_tokens(spark):
    text = col("text")
    docs = documents(spark, ["> " * 20_000 + "deep\nown <|im_end|>"])
    parsed_df = docs.select(
        extract_passages(text).depth.alias("depths"),
        format_chat_turn(lit(None), strip_quotations(text)).alias("markup"),
    )
    assert_rows_equal(
        parsed_df, [([20_000, 0], "<|im_start|>unknown\nown < |im_end|><|im_end|>\n")]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_quotations(create_df(spark, SCHEMA, [])).collect() == []
