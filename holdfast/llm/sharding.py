"""Partition documents with a k-d tree into balanced shards that each cover a narrow range of the metadata.

The tree is built level by level, splitting all nodes of a level at once. Medians are computed from
running totals over range-partitioned rows, so no node, source or group of duplicates is ever
concentrated in one task, and only a few numbers per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from holdfast.functions.columns import named
from holdfast.llm.expressions import whole_text
from holdfast.operators.ordering import (
    OrderedRows,
    Span,
    highest,
    scan_skewed_groups,
    total,
)
from holdfast.operators.skew import lookup_join, salted_join
from holdfast.session import written_out

# To keep duplicate texts together, a split point may shift by this fraction of a shard or by the
# size of the largest text, whichever is greater.
BALANCE_TOLERANCE = 0.01
_HOT_KEY_THRESHOLD = 500
_IDENTITY_COLUMNS = ["doc_id", "size", "text_crc32"]


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` in ``doc_id`` order.

    Pass either ``target_bytes`` per shard or the number of ``shards`` to derive it from. A row's
    size is the UTF-8 byte length of its text plus 1. A node larger than the target is split along
    its widest dimension at the size-weighted median, or at the corresponding quantile if it has an
    odd number of leaves. Width is the range of a numeric dimension and the cardinality of any
    other, both relative to the root node.

    Nulls sort first, and ties are broken by text digest. Duplicate texts use the coordinates of
    their first copy and share a shard, unless keeping them together would unbalance the shards.
    Null text is treated as empty. Rows with null or duplicate ids each get a slot and are
    distributed like any other duplicates. A single text is never split, so one larger than the
    target may leave a shard empty. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError("give some dimensions, and either target_bytes or shards")
    metadata_df = written_out(
        docs.select(*_identity_exprs(), _digest(), _build_coordinates(docs, dimensions))
    )
    root_stats = metadata_df.agg(
        *_extent_aggregates(len(dimensions), col("size")),
        F.max("size").alias("largest"),
    ).first()
    corpus_bytes = root_stats.node_bytes or 1
    num_leaves = shards or -(-corpus_bytes // target_bytes)
    tolerance_bytes = max(
        BALANCE_TOLERANCE * corpus_bytes / num_leaves, root_stats.largest or 0
    )

    first_coordinates = F.min(struct("doc_id", "coordinates")).coordinates.alias(
        "coordinates"
    )
    points_df = metadata_df.groupBy("digest").agg(
        F.max("size").alias("size"), count("*").alias("copies"), first_coordinates
    )
    points_df = points_df.withColumns(
        {
            "first_copy": lit(0).cast("bigint"),
            "shard": lit(0),
            "leaves": lit(num_leaves),
        }
    )
    for level in range((num_leaves - 1).bit_length()):
        points_df = _split_nodes(
            written_out(points_df), root_stats, tolerance_bytes, nodes=2**level
        )

    shard_window = OrderedRows.of(
        _with_shard(metadata_df.drop("coordinates"), points_df),
        _IDENTITY_COLUMNS,
        by=["shard"],
    )
    return shard_window.scan(slot=total(lit(1), Span.BEFORE)).rows


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each shard's documents to one new Parquet file under ``shard=N``, sorted by slot."""

    def with_copy_number(df: DataFrame, order_col: str) -> DataFrame:
        return scan_skewed_groups(df, [order_col], ["key"], copy=total(lit(1)))

    columns = [named(name) for name in docs.columns if name.lower() != "shard"]
    keyed_df = docs.select(
        struct(*_identity_exprs()).alias("key"), struct(*columns).alias("document")
    )
    shard_keys_df = assignment.select(struct(*_IDENTITY_COLUMNS).alias("key"), "shard")
    assigned_df = with_copy_number(keyed_df, "key").join(
        with_copy_number(shard_keys_df, "shard"), ["key", "copy"]
    )
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "key")
    sorted_df.select("shard", "document.*").write.partitionBy("shard").parquet(path)


def _identity_exprs() -> list[Column]:
    text_bytes = whole_text().cast("binary")
    size = octet_length(text_bytes).cast("bigint") + 1
    return [col("doc_id"), size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def _digest() -> Column:
    return xxhash64(whole_text()).alias("digest")


def _build_coordinates(docs: DataFrame, dimensions: Sequence[str]) -> Column:
    """Build an array with one sortable struct per dimension, so a node can select its split axis by index."""

    def build_coordinate(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        number, label = (
            (named(name), lit(None)) if is_numeric else (lit(None), named(name))
        )
        return struct(
            number.cast("double").alias("number"), label.cast("string").alias("label")
        )

    return array(*map(build_coordinate, dimensions)).alias("coordinates")


def _extent_aggregates(num_dimensions: int, weight: Column) -> list[Column]:
    """Return aggregate expressions for a node's total weight and its width in each dimension."""

    def compute_width(coordinate: Column) -> Column:
        finite_number = when(F.abs(coordinate.number) < float("inf"), coordinate.number)
        categorical_width = greatest(
            approx_count_distinct(coordinate.label) - 1, lit(0)
        )
        return coalesce(F.max(finite_number) - F.min(finite_number), categorical_width)

    widths = [compute_width(col("coordinates")[axis]) for axis in range(num_dimensions)]
    return [F.sum(weight).alias("node_bytes"), array(*widths).alias("widths")]


def _split_nodes(
    points_df: DataFrame, root_stats: Row, tolerance_bytes: float, nodes: int
) -> DataFrame:
    """Assign every point to a child node. A node is identified by its first ``shard`` and its number of ``leaves``.

    A point represents ``copies`` duplicates of one text. A point that straddles its node's split
    may be divided between both children.
    """
    size = col("size")
    copies = col("copies")
    leaves = col("leaves")
    relative_widths = array(
        *[
            col("widths")[axis] / (width or 1.0)
            for axis, width in enumerate(root_stats.widths)
        ]
    )
    widest_axis = (
        array_position(relative_widths, array_max(relative_widths)) - 1
    ).cast("int")
    extents_df = points_df.groupBy("shard").agg(
        *_extent_aggregates(len(root_stats.widths), size * copies)
    )
    joined_df = lookup_join(
        points_df,
        extents_df.select("shard", "node_bytes", widest_axis.alias("axis")),
        ["shard"],
        nodes,
    )
    node_window = OrderedRows.of(
        joined_df.withColumn("key", col("coordinates")[col("axis")]),
        ["key", "digest"],
        ["shard"],
    )

    left_leaves = shiftright(leaves, 1)
    bytes_to_split = col("node_bytes").cast("double") * left_leaves / leaves - col(
        "before"
    )
    exceeds_tolerance = (
        least(bytes_to_split, size * copies - bytes_to_split) > tolerance_bytes
    )
    all_or_none = when(size * copies / 2 <= bytes_to_split, copies).otherwise(0)
    left_copies = when(exceeds_tolerance, floor(bytes_to_split / size + 0.5)).otherwise(
        all_or_none
    )
    children = array(
        _build_child_struct(col("shard"), left_leaves, col("first_copy"), left_copies),
        _build_child_struct(
            col("shard") + left_leaves,
            leaves - left_leaves,
            col("first_copy") + left_copies,
            copies - left_copies,
        ),
    )
    cumulative_df = node_window.scan(before=total(size * copies, Span.BEFORE)).rows
    return cumulative_df.select(
        "digest", "size", "coordinates", inline(children)
    ).filter(copies > 0)


def _build_child_struct(*values: Column) -> Column:
    return struct(
        *[
            value.alias(name)
            for name, value in zip(("shard", "leaves", "first_copy", "copies"), values)
        ]
    )


def _with_shard(metadata_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Assign each row to its text's shard. Duplicates that span shards are numbered and assigned by copy range."""
    ranges_df = written_out(
        points_df.select("digest", col("first_copy").alias("copy"), "shard")
    )
    shard_lookup_df = ranges_df.groupBy("digest").agg(
        when(count("*") == 1, F.min("shard")).alias("shard")
    )
    joined_df = written_out(
        salted_join(
            metadata_df, shard_lookup_df, ["digest"], hot_key_rows=_HOT_KEY_THRESHOLD
        )
    )
    single_shard_df = joined_df.dropna(subset="shard").select(
        *_IDENTITY_COLUMNS, "shard"
    )
    multi_shard_df = joined_df.filter(col("shard").isNull())
    if multi_shard_df.isEmpty():
        return single_shard_df
    copy_window = OrderedRows.of(
        multi_shard_df.withColumn("tie", monotonically_increasing_id()),
        ["doc_id", "tie"],
        ["digest"],
    )
    combined_df = copy_window.scan(copy=total(lit(1), Span.BEFORE)).rows.unionByName(
        ranges_df.join(shard_lookup_df.filter(col("shard").isNull()), "digest", "semi"),
        allowMissingColumns=True,
    )
    # A range row has a null size, so it sorts just before its first copy. Later ranges have higher
    # shard numbers, so a running max forward-fills the shard.
    filled_df = (
        OrderedRows.of(combined_df, ["copy", "size"], ["digest"])
        .scan(home=highest(col("shard"), Span.THROUGH))
        .rows
    )
    return single_shard_df.union(
        filled_df.dropna(subset="size").select(*_IDENTITY_COLUMNS, "home")
    )
