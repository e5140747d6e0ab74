"""Partition each group's points into k-d tree cells whose size does not grow with the table."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from holdfast.functions.draws import random_bits, random_fraction
from holdfast.kernels.space import KDTree, route_to_leaves, build_cell_trees
from holdfast.session import checkpointed

# Each tree splits a cell into at most about FAN_OUT child cells, sampling _SAMPLES_PER_CELL points per child.
FAN_OUT = 4_096
_SAMPLES_PER_CELL = 32
_ROUTED_AT_ONCE = 200_000


@dataclass(frozen=True)
class KDTreePartitioner:
    """A multi-level k-d tree partitioner. A cell is identified by its path, and each group has its own root cell.

    The ``top`` trees are small enough to be serialized with every task. Cells that are still too large
    are split further by trees that are built on the executors and stored in the ``deeper`` DataFrames.
    """

    top: dict[str, KDTree]
    deeper: tuple[tuple[DataFrame, int], ...] = ()

    @classmethod
    def fit(
        cls, points: DataFrame, num_rows: int, cell_rows: int, fewest_rows: int
    ) -> KDTreePartitioner:
        """Fit the partitioner to ``num_rows`` rows of ``id``, ``point`` and their group's root ``cell``."""
        min_leaf_size = min(fewest_rows, _SAMPLES_PER_CELL // 4)
        target_sizes = [cell_rows]
        while target_sizes[0] * FAN_OUT < num_rows:
            target_sizes.insert(0, target_sizes[0] * FAN_OUT)

        def sample_points(target_rows: int) -> DataFrame:
            return points.filter(
                random_fraction("cells", "id") < _SAMPLES_PER_CELL / target_rows
            )

        def build_next_level(
            partitioner: KDTreePartitioner, target_rows: int
        ) -> DataFrame:
            def build_region_trees(region: pa.Table) -> pa.Table:
                trees = build_cell_trees(
                    region, min(target_rows, _SAMPLES_PER_CELL), min_leaf_size
                )
                return pa.table(
                    {"cell": list(trees), "tree": list(map(json.dumps, trees.values()))}
                )

            regions = partitioner.route(sample_points(target_rows)).groupBy("cell")
            return checkpointed(
                regions.applyInArrow(build_region_trees, "cell string, tree string")
            )

        partitioner = cls(
            build_cell_trees(
                sample_points(target_sizes[0]).toArrow(),
                min(target_sizes[0], _SAMPLES_PER_CELL),
                min_leaf_size,
            )
        )
        for region_rows, target_rows in zip(target_sizes, target_sizes[1:]):
            num_salts = region_rows // _ROUTED_AT_ONCE + 1
            partitioner = replace(
                partitioner,
                deeper=(
                    *partitioner.deeper,
                    (build_next_level(partitioner, target_rows), num_salts),
                ),
            )
        return partitioner

    def route(self, points: DataFrame) -> DataFrame:
        """Route each row from its root ``cell`` to its leaf cell, and to all others within its ``radius``, if any."""
        top_trees = self.top
        schema = points.schema.toNullable()

        def route_top_level(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                route_to_leaves(top_trees, batch) for batch in batches if len(batch)
            )

        def route_deeper_level(rows: pa.Table, trees: pa.Table) -> pa.Table:
            trees_by_cell = {
                row["cell"]: json.loads(row["tree"]) for row in trees.to_pylist()
            }
            return route_to_leaves(trees_by_cell, rows) if len(rows) else rows

        routed = points.mapInArrow(route_top_level, schema)
        for trees, num_salts in self.deeper:
            # Salt the rows to split up large cells, and replicate each cell's tree for every salt value.
            salted = routed.withColumn(
                "party", (random_bits("party", "id") % num_salts).cast("int")
            )
            replicated_trees = trees.withColumn(
                "party", explode(sequence(lit(0), lit(num_salts - 1)))
            )
            cogrouped = salted.groupBy("cell", "party").cogroup(
                replicated_trees.groupBy("cell", "party")
            )
            routed = cogrouped.applyInArrow(
                route_deeper_level, salted.schema.toNullable()
            ).drop("party")
        return routed
