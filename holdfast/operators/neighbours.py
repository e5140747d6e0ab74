"""Distributed k-nearest-neighbour search for every row of a table, without a cross join.

A k-d tree partitions the points into cells of similar size. Each row is first searched within its
own cell, which gives an upper bound on the distance to its k-th neighbour. Only rows whose search
radius crosses a cell boundary are then queried against the cells it overlaps. Duplicates of a point
beyond the first k + 1 skip the search, since their neighbours are other duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
)

from holdfast.functions.draws import random_bits
from holdfast.kernels.space import find_k_nearest, to_neighbour_lists, to_matrix
from holdfast.operators.cells import KDTreePartitioner
from holdfast.operators.skew import lookup_join, salted_join
from holdfast.session import checkpointed

ROWS_PER_CELL = 25_000
APPROXIMATE_RADIUS_FACTOR = 0.5

# Partition small tables too, so that the search behaves consistently at every scale.
_MIN_CELLS = 4

_NEIGHBOURS_SCHEMA = "neighbours array<struct<distance: double, neighbour_id: bigint>>"


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int = 5,
    reach: float = 1.0,
    cell_rows: int = ROWS_PER_CELL,
    by: str | None = None,
) -> DataFrame:
    """Return ``neighbour_rank``, ``neighbour_id`` and ``distance`` for the k nearest neighbours of each ``id``.

    Each row must have a unique ``id`` and a finite ``point``. ``reach`` scales the search radius:
    at 1 the result is exact. Below 1, cells outside the reduced radius are skipped, which avoids most
    of the cross-cell search; reported distances are then at most ``1 / reach`` times the true ones.
    If ``by`` is given, neighbours must have the same value in that column. ``points_df`` is scanned
    multiple times.
    """
    points_df = points_df.select(
        "id", "point", (to_json(array(by)) if by else lit("")).alias("group")
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("group", "point").orderBy("id")
    )
    # Spark also applies this limit before the shuffle, so a heavily duplicated point does not overload one task.
    capped_df = checkpointed(
        points_df.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k + 1)
    )
    row_count, max_copies = capped_df.agg(count("*"), F.max("copy_no")).first()

    search_df = capped_df.select("id", "point", "group", col("group").alias("cell"))
    partitioner = KDTreePartitioner.fit(
        search_df,
        row_count,
        max(min(cell_rows, row_count // _MIN_CELLS), k + 1),
        fewest_rows=k + 1,
    )
    within_cell_df = checkpointed(_search_within_cell(partitioner.route(search_df), k))
    neighbours_df = _refine_from_other_cells(
        within_cell_df,
        _build_cross_cell_queries(within_cell_df, partitioner, reach),
        k,
        cell_rows,
    )
    if max_copies == k + 1:
        neighbours_df = neighbours_df.unionByName(
            _assign_duplicate_neighbours(points_df, capped_df, k)
        )

    ranked_df = neighbours_df.select(
        "id", posexplode("neighbours").alias("index", "neighbour")
    )
    return ranked_df.select(
        "id",
        (col("index") + 1).alias("neighbour_rank"),
        "neighbour.neighbour_id",
        "neighbour.distance",
    ).filter(col("distance") < np.inf)


def _search_within_cell(partitioned_df: DataFrame, k: int) -> DataFrame:
    """Add each row's k nearest ``neighbours`` within its own ``cell``."""

    def search_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        matrix = to_matrix(table["point"])
        indices, distances = find_k_nearest(matrix, matrix, k + 1)
        is_self = (indices == np.arange(len(ids))[:, None]) & (distances == 0)
        non_self_positions = np.argsort(is_self, axis=1, kind="stable")[:, :k]
        indices = np.take_along_axis(indices, non_self_positions, 1)
        distances = np.take_along_axis(distances, non_self_positions, 1)
        return table.append_column(
            "neighbours", to_neighbour_lists(ids[indices], distances)
        )

    return partitioned_df.groupBy("cell").applyInArrow(
        search_cell, f"{partitioned_df.schema.toDDL()}, {_NEIGHBOURS_SCHEMA}"
    )


def _build_cross_cell_queries(
    within_cell_df: DataFrame, partitioner: KDTreePartitioner, reach: float
) -> DataFrame:
    """Emit one query per row for each other ``cell`` that may contain a point closer than its k-th neighbour."""
    radius = (element_at("neighbours.distance", -1) * reach).alias("radius")
    queries_df = within_cell_df.select(
        "id", "point", col("cell").alias("home"), col("group").alias("cell"), radius
    )
    return checkpointed(
        partitioner.route(queries_df)
        .filter(col("cell") != col("home"))
        .select("id", "point", "cell")
    )


def _refine_from_other_cells(
    within_cell_df: DataFrame, queries_df: DataFrame, k: int, queries_per_bucket: int
) -> DataFrame:
    """Run the cross-cell queries and merge the results with the within-cell neighbours.

    Each cell's queries are salted into buckets of at most roughly ``queries_per_bucket`` rows,
    and the cell's points are replicated to every bucket.
    """

    def search_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        matrix = to_matrix(table["point"])
        is_query = table["is_visitor"].to_numpy()
        indices, distances = find_k_nearest(matrix[is_query], matrix[~is_query], k)
        return pa.table(
            {
                "id": ids[is_query],
                "neighbours": to_neighbour_lists(ids[~is_query][indices], distances),
            }
        )

    bucket_counts_df = checkpointed(
        queries_df.groupBy("cell").agg(
            ceil(count("*") / queries_per_bucket).alias("parties")
        )
    )
    queried_cell_count = bucket_counts_df.count()
    query_salt = random_bits("party", "id") % col("parties")
    all_salts = explode(sequence(lit(0), col("parties") - 1))
    queries_df, candidates_df = (
        lookup_join(df, bucket_counts_df, ["cell"], queried_cell_count).select(
            "id", "point", "cell", salt.alias("party"), query_flag
        )
        for df, salt, query_flag in (
            (queries_df, query_salt, lit(True).alias("is_visitor")),
            (within_cell_df, all_salts, lit(False).alias("is_visitor")),
        )
    )
    cross_cell_df = (
        candidates_df.unionByName(queries_df)
        .groupBy("cell", "party")
        .applyInArrow(search_bucket, f"id bigint, {_NEIGHBOURS_SCHEMA}")
    )
    # Each row has one list of k neighbours per cell searched.
    top_k = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, k)
    return (
        within_cell_df.select("id", "neighbours")
        .unionByName(cross_cell_df)
        .groupBy("id")
        .agg(top_k.alias("neighbours"))
    )


def _assign_duplicate_neighbours(
    points_df: DataFrame, capped_df: DataFrame, k: int
) -> DataFrame:
    """Assign the first k copies of a point as the neighbours of every duplicate beyond the first k + 1."""
    neighbour = struct(lit(0.0).alias("distance"), col("id").alias("neighbour_id"))
    duplicate_groups_df = (
        capped_df.groupBy("group", "point")
        .agg(
            sort_array(collect_list(neighbour)).alias("links"),
            F.max("id").alias("last_searched"),
        )
        .filter(size("links") > k)
    )
    duplicates_df = salted_join(points_df, duplicate_groups_df, ["group", "point"])
    return duplicates_df.filter(col("id") > col("last_searched")).select(
        "id", F.slice("links", 1, k).alias("neighbours")
    )
