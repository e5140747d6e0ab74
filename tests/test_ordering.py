"""Tests for the operators that mitigate data skew by spreading large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, spark_partition_id, when

from holdfast.operators.components import connected_components
from holdfast.operators.ordering import (
    OrderedRows,
    Span,
    highest,
    lowest,
    scan_skewed_groups,
    total,
    with_descending_rank,
    with_global_row_number,
)
from holdfast.operators.skew import HotKeys, lookup_join, salted_join
from tests.support import assert_rows_equal, create_df, get_query_plan, to_sorted_tuples

WINDOW_FRAMES = {
    Span.BEFORE: (Window.unboundedPreceding, -1),
    Span.THROUGH: (Window.unboundedPreceding, 0),
    Span.AFTER: (1, Window.unboundedFollowing),
    Span.ALL: (Window.unboundedPreceding, Window.unboundedFollowing),
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key and some null keys and values."""
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None, "a", "b", "y", "z"]
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 6)]))
        for position in range(400)
    ]
    return create_df(
        spark, "name string, place int, value int", rng.sample(rows, len(rows))
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("in_chunks", [True, False])
def test_chunked_scan_matches_native_window_functions(skewed, request, in_chunks):
    if in_chunks:
        request.getfixturevalue("split_up")
    aggregates, expected = {}, {}
    for frame, bounds in WINDOW_FRAMES.items():
        window = Window.partitionBy("name").orderBy("place").rowsBetween(*bounds)
        for scan_agg, native_agg in ((total, F.sum), (highest, F.max), (lowest, F.min)):
            name = f"{scan_agg.__name__}_{frame.name}"
            aggregates[name], expected[name] = scan_agg(
                col("value"), frame
            ), native_agg("value").over(window)
    chunked_window = OrderedRows.of(skewed, ["place"], by=["name"])
    assert (chunked_window.chunks > 1) == in_chunks
    sum_cols = [name for name in expected if name.startswith("total")]
    assert_rows_equal(
        chunked_window.scan(**aggregates).rows,
        skewed.withColumns(expected).fillna(0, sum_cols),
    )


def test_chunked_scan_spreads_hot_key_across_partitions(skewed, split_up):
    scanned_df = (
        OrderedRows.of(skewed, ["place"], by=["name"]).scan(number=total(lit(1))).rows
    )
    assert max_partition_fraction(scanned_df.filter(col("number") > 0)) < 0.35


def test_skewed_scan_chunks_only_hot_keys(skewed, split_up):
    assert len(HotKeys.of(skewed, ["name"], hot_key_rows=100).sizes) == 1
    scanned_df = scan_skewed_groups(
        skewed, ["place"], ["name"], hot_key_rows=100, number=total(lit(1))
    )
    assert_rows_equal(
        scanned_df,
        skewed.withColumn(
            "number", F.row_number().over(Window.partitionBy("name").orderBy("place"))
        ),
    )
    assert max_partition_fraction(scanned_df.filter(col("number") > 0)) < 0.35


def test_lookup_join_broadcasts_only_small_tables(spark, skewed, split_up):
    lookup_df = create_df(spark, "name string, code int", [("hot", 1), ("a", 2)])
    broadcast_join_df, shuffle_join_df = (
        lookup_join(skewed, lookup_df, ["name"], row_count) for row_count in (2, 10**9)
    )
    assert "Broadcast" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_rows_equal(broadcast_join_df, shuffle_join_df)


def test_row_number_and_rank_match_native_window_functions(skewed, split_up):
    order_by = [desc_nulls_last("value"), "place"]
    row_number = F.row_number().over(Window.orderBy(*order_by))
    assert_rows_equal(
        with_global_row_number(skewed, order_by),
        skewed.withColumn("position", row_number),
    )
    rank = when(col("value").isNotNull(), F.rank().over(Window.orderBy(order_by[0])))
    assert_rows_equal(
        with_descending_rank(skewed, col("value"), "rank"),
        skewed.withColumn("rank", rank),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, split_up, how):
    lookup_df = create_df(
        spark,
        "name string, code int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["name"], how, hot_key_rows=20),
        skewed.join(lookup_df, "name", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, split_up):
    lookup_df = create_df(spark, "name string, code int", [("hot", 1)])
    assert (
        max_partition_fraction(
            salted_join(skewed, lookup_df, ["name"], hot_key_rows=100)
        )
        < 0.6
    )


@pytest.mark.parametrize("edges_per_task", [10, 1_000])
def test_connected_components_of_path_star_and_pair_graphs(spark, edges_per_task):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, 100) for n in range(101, 140)]
        + [(-1, -2), (-2, -1), (500, 500)]
    )
    nodes_by_component = {}
    for node, component in to_sorted_tuples(
        connected_components(
            create_df(spark, "node long, other long", edges), edges_per_task
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(61)),
        list(range(100, 140)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
