"""Reconstruct reply trees from quotations and sort conversations in reply order.

Implemented entirely in Spark SQL. No step collects a long conversation into one row or task, so
a single thread can make up a third of the table. Linking shuffles only hashes; the texts are
shuffled once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.expressions import whole_text
from holdfast.llm.quoted_text import strip_quotations, extract_passages
from holdfast.operators.ordering import Span, highest, scan_skewed_groups, total
from holdfast.session import written_out

# Types of evidence for a message's parent, ordered from weakest to strongest.
EVIDENCE_TYPES = ("sequence", "nested quote", "quote")
# A message is the source of a quote level if it matches at least this many of its letters, or half of them.
MIN_EVIDENCE_LETTERS = 20
SHORT_CONVERSATION_THRESHOLD = 100

_MESSAGE_KEY = ["conversation", "message"]
_NULL_TURN_SENTINEL = 2**63 - 1


def link_quotations(
    messages: DataFrame,
    short_conversation_threshold: int = SHORT_CONVERSATION_THRESHOLD,
) -> DataFrame:
    """Build reply-ordered conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output keeps those columns, with quotations stripped from ``text``, and adds:

    - ``position``: zero-based depth-first order, where each message is followed by its replies,
      oldest first.
    - ``reply_depth``: depth in the reply tree.
    - ``parent_turn`` and ``evidence``: the parent's turn and the type of evidence for the link.
    - ``quoted_levels`` and ``linked_levels``: the number of quote levels, and how many of them were
      resolved to a source.

    A quoted passage is attributed to the latest earlier message in the conversation that contains
    it as unquoted text. A quote level is attributed to the message that matches the most letters,
    with ties going to the later message. A message's parent is the source of its shallowest linked
    level. The first fallback is the message that others quote one level below it, and the second is
    the previous message.

    Duplicate rows count once, as do duplicate passages within a level. Null ids form one
    conversation, null turns sort last, and messages with the same turn are ordered by content hash.
    Null and quote-only texts become empty strings. The first message of a conversation has no
    parent. Empty input produces empty output.

    Conversations of up to ``short_conversation_threshold`` messages have their links sorted within
    a single row; longer ones use iterative joins. Both strategies give the same result.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_SENTINEL))
    content_hash = xxhash64(col("role").isNull(), "role", whole_text())
    keyed_df = messages.select(
        struct("conv_id").alias("conversation"),
        struct(turn.alias("turn"), content_hash.alias("content")).alias("message"),
        "role",
        whole_text().alias("text"),
    )
    tree_df = written_out(
        _resolve_parents(
            written_out(keyed_df.select(*_MESSAGE_KEY).distinct()),
            _resolve_quote_sources(keyed_df),
        )
    )
    unquoted_df = keyed_df.withColumn(
        "text", strip_quotations(col("text"))
    ).dropDuplicates(_MESSAGE_KEY)
    return unquoted_df.join(
        _with_reply_order(tree_df, short_conversation_threshold), _MESSAGE_KEY
    ).select(
        "conversation.conv_id",
        "position",
        _get_turn("message").alias("turn"),
        "role",
        "text",
        "reply_depth",
        _get_turn("parent").alias("parent_turn"),
        when(
            col("parent").isNotNull(), lit(list(EVIDENCE_TYPES))[col("strength")]
        ).alias("evidence"),
        "quoted_levels",
        "linked_levels",
    )


def format_chats(messages: DataFrame) -> DataFrame:
    """Return the output of ``link_quotations`` with a ``markup`` column of training text."""
    return link_quotations(messages).withColumn(
        "markup", format_chat_turn(col("role"), col("text"))
    )


def format_chat_turn(role: Column, text: Column) -> Column:
    """Format one turn as training text, escaping markers to prevent injection. A null role becomes ``unknown``."""

    def escape_markers(value: Column) -> Column:
        return replace(value, lit("<|"), lit("< |"))

    speaker = escape_markers(coalesce(role, lit("unknown")))
    return concat(
        lit("<|im_start|>"),
        speaker,
        lit("\n"),
        escape_markers(whole_text(text)),
        lit("<|im_end|>\n"),
    )


def _get_turn(message_col: str) -> Column:
    return nullif(col(message_col).turn, lit(_NULL_TURN_SENTINEL))


def _resolve_quote_sources(keyed_df: DataFrame) -> DataFrame:
    """Return each quoting message's ``levels``, shallowest first, with their ``source`` (null if unresolved)."""
    passages_df = keyed_df.select(*_MESSAGE_KEY, inline(extract_passages(col("text"))))
    occurrences_df = written_out(passages_df.withColumn("is_own", col("depth") == 0))
    # Implement the as-of join as a running max, so widely written and quoted passages cause no join explosion.
    latest_source = highest(when(col("is_own"), col("message")), Span.BEFORE)
    order_cols = ["message", "is_own", "depth"]
    previous_occurrence = highest(struct(*order_cols), Span.BEFORE)
    attributed_df = scan_skewed_groups(
        occurrences_df,
        order_cols,
        ["conversation", "passage"],
        source=latest_source,
        last_use=previous_occurrence,
    )
    quotes_df = attributed_df.filter(
        ~col("is_own") & ~col("last_use").eqNullSafe(struct(*order_cols))
    )
    votes_df = quotes_df.groupBy(*_MESSAGE_KEY, "depth", "source").agg(
        F.sum("letters").alias("letters")
    )
    best_match = F.max(when(col("source").isNotNull(), struct("letters", "source")))
    has_enough_evidence = best_match.letters >= least(
        F.sum("letters") / 2, lit(MIN_EVIDENCE_LETTERS)
    )
    by_level = votes_df.repartition(*_MESSAGE_KEY).groupBy(*_MESSAGE_KEY, "depth")
    levels_df = by_level.agg(
        when(has_enough_evidence, best_match.source).alias("source")
    )
    return levels_df.groupBy(*_MESSAGE_KEY).agg(
        sort_array(collect_list(struct("depth", "source"))).alias("levels")
    )


def _resolve_parents(messages: DataFrame, quote_levels_df: DataFrame) -> DataFrame:
    """Return each message's best-supported ``parent``, always an earlier message, and its conversation's ``size``."""
    levels = col("levels")
    sources = array_compact(levels.source)

    def infer_nested_link(level: Column, index: Column) -> Column:
        next_level = get(levels, index + 1)
        is_nested_quote = (next_level.depth == level.depth + 1) & (
            next_level.source < level.source
        )
        return when(
            is_nested_quote,
            struct(level.source.alias("message"), next_level.source.alias("parent")),
        )

    previous_message = highest(col("message"), Span.BEFORE)
    size = total(lit(1), Span.ALL)
    candidate_dfs = [
        scan_skewed_groups(
            messages, ["message"], ["conversation"], parent=previous_message, size=size
        ),
        quote_levels_df.select(
            "conversation", inline(array_compact(transform(levels, infer_nested_link)))
        ),
        quote_levels_df.withColumns(
            {
                "parent": get(sources, 0),
                "quoted": F.size(levels),
                "linked": F.size(sources),
            }
        ),
    ]
    ranked_dfs = [
        df.withColumn("strength", lit(strength))
        for strength, df in enumerate(candidate_dfs)
    ]
    best_candidate = F.max(
        when(col("parent").isNotNull(), struct("strength", "parent"))
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), ranked_dfs
    )
    return combined_df.groupBy(*_MESSAGE_KEY).agg(
        best_candidate.parent.alias("parent"),
        best_candidate.strength.alias("strength"),
        F.max("size").alias("size"),
        coalesce(F.max("quoted"), lit(0)).alias("quoted_levels"),
        coalesce(F.max("linked"), lit(0)).alias("linked_levels"),
    )


def _with_reply_order(
    tree_df: DataFrame, short_conversation_threshold: int
) -> DataFrame:
    """Add each message's ``position`` and ``reply_depth``."""
    is_short = col("size") <= short_conversation_threshold
    ranked_short_df = _rank_by_path(tree_df.filter(is_short))
    long_df = tree_df.filter(~is_short)
    return (
        ranked_short_df
        if long_df.isEmpty()
        else ranked_short_df.unionByName(
            long_df.join(_rank_by_euler_tour(long_df), _MESSAGE_KEY)
        )
    )


def _rank_by_path(tree_df: DataFrame) -> DataFrame:
    """Sort each conversation's messages by materialized path: ancestor indices followed by the message's own index."""
    fields = [
        "message",
        *[name for name in tree_df.columns if name not in _MESSAGE_KEY],
    ]
    threads_df = tree_df.groupBy("conversation").agg(
        sort_array(collect_list(struct(*fields))).alias("thread")
    )

    def add_path(paths: Column, parent: Column) -> Column:
        parent_path = get(
            paths, array_position("thread.message", parent).cast("int") - 1
        )
        return array_append(
            paths,
            coalesce(array_append(parent_path, F.size(paths)), array(F.size(paths))),
        )

    paths = aggregate("thread.parent", array().cast("array<array<int>>"), add_path)
    sorted_messages = sort_array(arrays_zip(paths.alias("path"), "thread"))
    return threads_df.select(
        "conversation", posexplode(sorted_messages).alias("position", "visit")
    ).select(
        "conversation",
        "visit.thread.*",
        col("position").cast("bigint"),
        (F.size("visit.path") - 1).cast("bigint").alias("reply_depth"),
    )


def _rank_by_euler_tour(tree_df: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``reply_depth`` by list-ranking the Euler tour of its tree.

    Each pointer-jumping iteration doubles the span covered by a step's partial sums (Tarjan and
    Vishkin, 1985). At most one other step points to any step, so the joins are not skewed. Each
    conversation leaves the loop after a number of iterations logarithmic in its own size.
    """
    steps_df = written_out(_build_euler_tour(tree_df))
    ranked_dfs = []
    span = 1
    max_steps = steps_df.agg(F.max("steps")).first()[0] or 1
    while True:
        ranked_dfs.append(steps_df.filter((col("steps") <= span) & col("step.enters")))
        if span >= max_steps:
            break
        active_df = steps_df.filter(col("steps") > span)
        step_state = struct("back", "entered", "left").alias("far")
        targets_df = active_df.select(
            "conversation", col("step").alias("target"), step_state
        )
        # Steps that have reached the start join to themselves, because null join keys would all land in one task.
        joined_df = active_df.withColumn("target", coalesce("back", "step")).join(
            targets_df, ["conversation", "target"]
        )
        target_state = when(col("back").isNotNull(), col("far"))
        partial_sums = [
            (col(name) + coalesce(target_state[name], lit(0))).alias(name)
            for name in ("entered", "left")
        ]
        steps_df = written_out(
            joined_df.select("conversation", "steps", "step", "far.back", *partial_sums)
        )
        span = span * 2
    return reduce(DataFrame.unionByName, ranked_dfs).select(
        "conversation",
        "step.message",
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("reply_depth"),
    )


def _build_euler_tour(tree_df: DataFrame) -> DataFrame:
    """Build an entry and an exit step for each message, each with a ``back`` pointer to the previous step."""

    def build_step_key(message_col: str, is_entry: bool) -> Column:
        fields = col(message_col).alias("message"), lit(is_entry).alias("enters")
        return when(col(message_col).isNotNull(), struct(*fields))

    def build_step(is_entry: bool, previous_step: Column) -> Column:
        counts = lit(int(is_entry)).cast("bigint").alias("entered"), lit(
            1 - is_entry
        ).cast("bigint").alias("left")
        return struct(
            build_step_key("message", is_entry).alias("step"),
            previous_step.alias("back"),
            *counts,
        )

    parent_key = ["conversation", "parent"]
    siblings_df = scan_skewed_groups(
        tree_df, ["message"], parent_key, elder=highest(col("message"), Span.BEFORE)
    )
    last_reply_df = (
        tree_df.groupBy(*parent_key)
        .agg(F.max("message"))
        .toDF(*_MESSAGE_KEY, "last_reply")
    )
    entry_step = build_step(
        True, coalesce(build_step_key("elder", False), build_step_key("parent", True))
    )
    exit_step = build_step(
        False,
        coalesce(build_step_key("last_reply", False), build_step_key("message", True)),
    )
    joined_df = siblings_df.join(last_reply_df, _MESSAGE_KEY, "left")
    return joined_df.select(
        "conversation",
        (2 * col("size")).alias("steps"),
        inline(array(entry_step, exit_step)),
    )
