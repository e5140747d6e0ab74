"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, min_by

from holdfast.functions.draws import random_bits
from holdfast.kernels.union_find import label_components
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed, written_out

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the bigint edges (``node``, ``other``) with its ``component``, a representative node.

    Each iteration merges every node into the neighbour with the lowest random value, which shrinks
    the graph by a constant factor regardless of its diameter. Once at most ``edges_per_task``
    edges remain, a single task labels them with union-find. Nodes that have only self-loops
    are omitted.
    """
    node, other = col("node"), col("other")
    endpoints = array(node, other)
    contractions = []
    while (
        edges := written_out(edges.filter(node != other).distinct())
    ).count() > edges_per_task:
        candidates = edges.withColumn("choice", explode(endpoints)).select(
            explode(endpoints).alias("node"), "choice"
        )
        representative = min_by(
            "choice", random_bits("contraction", "choice", seed=len(contractions))
        )
        contractions.append(
            checkpointed(candidates.groupBy("node").agg(representative.alias("into")))
        )
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, contractions[-1]), contractions[-1]
        )
        edges = edges.select(
            least(node, other).alias("node"), greatest(node, other).alias("other")
        )

    labels = edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        labeled_nodes = salted_join(
            contraction, labels.withColumnRenamed("node", "into"), ["into"], "left"
        )
        labels = written_out(
            labeled_nodes.select(
                "node", coalesce("component", "into").alias("component")
            )
        )
    return labels


def _relabel_and_reverse_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    """Replace each edge's ``node`` with its representative, and reverse the edge."""
    return salted_join(edges, contraction, ["node"]).select(
        col("other").alias("node"), col("into").alias("other")
    )
