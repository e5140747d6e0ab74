"""Union-find connected components for a graph that fits in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def label_components(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with its ``component``, given edges as (``node``, ``other``) pairs."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in edges:
        for src, dst in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
