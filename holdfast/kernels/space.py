"""A k-d tree, used both to partition points into cells and to find nearest neighbours within a cell."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A tree is either a leaf id or a tuple of (axis, split value, lower subtree, upper subtree).
KDTree = int | tuple

_SEARCH_LEAF_SIZE = 96


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    combined = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    )
    return combined.flatten().to_numpy().reshape(len(points), -1)


def to_neighbour_lists(ids: np.ndarray, distances: np.ndarray) -> pa.ListArray:
    """Combine id and distance matrices into one list of (distance, neighbour_id) structs per row."""
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), ids.ravel()], ["distance", "neighbour_id"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * ids.shape[1], neighbours
    )


def build_kd_tree(points: np.ndarray, leaf_size: int, min_leaf_size: int) -> KDTree:
    """Recursively split the points near the median of their highest-variance axis, down to ``leaf_size``.

    Splits lie midway between two distinct values. This keeps binary and count features away from
    the boundaries, so most searches end in the leaf where they start.
    """
    leaf_ids = count()

    def build_subtree(subset: np.ndarray) -> KDTree:
        if len(subset) > leaf_size:
            for axis in np.argsort(-subset.std(axis=0), kind="stable"):
                values = np.sort(subset[:, axis])
                candidates = np.flatnonzero(values[:-1] < values[1:]) + 1
                candidates = candidates[
                    (candidates >= min_leaf_size)
                    & (candidates <= len(subset) - min_leaf_size)
                ]
                if len(candidates):
                    index = candidates[np.argmin(np.abs(candidates - len(subset) / 2))]
                    split_value = max(
                        (values[index - 1] + values[index]) / 2,
                        np.nextafter(values[index - 1], np.inf),
                    )
                    is_lower = subset[:, axis] < split_value
                    return (
                        int(axis),
                        float(split_value),
                        build_subtree(subset[is_lower]),
                        build_subtree(subset[~is_lower]),
                    )
        return next(leaf_ids)

    return build_subtree(points)


def find_leaves_within_radius(
    tree: KDTree, points: np.ndarray, radii: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf id with the indices of the points inside the leaf or strictly within their radius of it."""
    squared_radii = np.zeros(len(points)) if radii is None else radii**2
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, indices, squared_distances = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        axis, split_value, lower, upper = node
        offsets = points[indices, axis] - split_value
        for child, is_same_side in ((lower, offsets < 0), (upper, offsets >= 0)):
            child_squared_distances = squared_distances.copy()
            child_squared_distances[:, axis] = np.where(
                is_same_side, squared_distances[:, axis], offsets**2
            )
            should_visit = is_same_side | (
                child_squared_distances.sum(axis=1) < squared_radii[indices]
            )
            if should_visit.any():
                stack.append(
                    (
                        child,
                        indices[should_visit],
                        child_squared_distances[should_visit],
                    )
                )


def build_cell_trees(
    sample: pa.Table, leaf_size: int, min_leaf_size: int
) -> dict[str, KDTree]:
    """Build a k-d tree from the points of each ``cell``."""
    sorted_sample = sample.sort_by("id")
    points_by_cell = {
        cell: to_matrix(sorted_sample["point"].take(indices))
        for cell, indices in _group_indices_by_cell(sorted_sample)
    }
    return {
        cell: build_kd_tree(points, leaf_size, min_leaf_size)
        for cell, points in points_by_cell.items()
    }


def route_to_leaves(
    trees: Mapping[str, KDTree], batch: pa.Table | pa.RecordBatch
) -> pa.Table | pa.RecordBatch:
    """Replicate each row to every leaf of its cell's tree within its radius. A cell without a tree is a single leaf."""
    points = to_matrix(batch["point"])
    row_indices = []
    leaf_names = []
    radii = (
        np.asarray(batch["radius"])
        if "radius" in batch.schema.names
        else np.zeros(len(batch))
    )
    for cell, cell_indices in _group_indices_by_cell(batch):
        for leaf, leaf_indices in find_leaves_within_radius(
            trees.get(cell, 0), points[cell_indices], radii[cell_indices]
        ):
            row_indices.append(cell_indices[leaf_indices])
            leaf_names.append(f"{cell}/{leaf}")
    cells = pa.array(leaf_names).take(
        np.repeat(np.arange(len(leaf_names)), list(map(len, row_indices)))
    )
    return batch.take(np.concatenate(row_indices)).set_column(
        batch.schema.get_field_index("cell"), "cell", cells
    )


def _group_indices_by_cell(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray]]:
    cells = pc.unique(batch["cell"])
    cell_codes = np.asarray(pc.index_in(batch["cell"], cells), np.int64)
    return zip(
        cells.to_pylist(),
        np.split(
            np.argsort(cell_codes, kind="stable"), np.bincount(cell_codes).cumsum()
        ),
    )


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest points. Missing neighbours have infinite distance."""
    tree = build_kd_tree(points, _SEARCH_LEAF_SIZE, k)
    indices_by_leaf = dict(find_leaves_within_radius(tree, points))
    neighbours = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        leaf_distances = np.linalg.norm(
            queries[query_indices, None, :] - points[indices_by_leaf[leaf]], axis=2
        )
        candidate_distances = np.hstack([distances[query_indices], leaf_distances])
        candidates = np.hstack(
            [
                neighbours[query_indices],
                np.broadcast_to(indices_by_leaf[leaf], leaf_distances.shape),
            ]
        )
        top_k = np.argsort(candidate_distances, axis=1, kind="stable")[:, :k]
        neighbours[query_indices], distances[query_indices] = np.take_along_axis(
            candidates, top_k, 1
        ), np.take_along_axis(candidate_distances, top_k, 1)

    query_leaves = np.empty(len(queries), np.int32)
    for leaf, query_indices in find_leaves_within_radius(tree, queries):
        query_leaves[query_indices] = leaf
        search_leaf(leaf, query_indices)
    for leaf, query_indices in find_leaves_within_radius(
        tree, queries, distances[:, -1]
    ):
        search_leaf(leaf, query_indices[query_leaves[query_indices] != leaf])
    return neighbours, distances
