"""Per-document counts of singleton shingles, which occur in no other document.

Each shingle is shuffled as a shard ID and a 32-bit fingerprint. Colliding shingles are treated as
one shared shingle, so counts may be underestimated but are never overestimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from holdfast.llm.kernels.batches import (
    unpack_columns,
    mix64,
    pack_by_shard,
    slice_by_bytes,
)
from holdfast.llm.kernels.sketch import shingle_set


def size_and_digest(text: bytes, width: int) -> tuple[int, bytes | None]:
    shingles = shingle_set(text, width)
    return len(shingles), xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def sightings(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct shingle of a batch slice with one containing node and a singleton flag.

    Map-side deduplication means that a frequent shingle is shuffled only once per slice.
    """
    for docs in (
        docs for batch in batches for docs in slice_by_bytes(batch) if len(docs)
    ):
        shingle_sets = [shingle_set(text, width) for text in docs["text"].to_pylist()]
        shingles = mix64(np.concatenate(shingle_sets).view(np.uint64))
        order = np.argsort(shingles)
        run_starts = np.flatnonzero(
            np.diff(shingles[order], prepend=~shingles[order[:1]])
        )
        doc_freqs = np.zeros(len(shingles), np.int32)
        doc_freqs[order[run_starts]] = np.diff(run_starts, append=len(shingles))
        distinct_idx = np.flatnonzero(doc_freqs)
        nodes = np.repeat(docs["node"].to_numpy(), list(map(len, shingle_sets)))[
            distinct_idx
        ]
        shard_ids = (shingles[distinct_idx] >> 32) * shards >> 32
        yield pack_by_shard(
            shard_ids,
            shingles[distinct_idx].astype(np.int32),
            nodes,
            doc_freqs[distinct_idx] == 1,
        )


def count_singleton_shingles(shard: pa.Table, node_shards: int) -> pa.Table:
    """Count each node's singleton shingles in this shard and hash-partition the counts by node."""
    shingles, nodes, is_local_singleton = unpack_columns(shard)
    order = np.argsort(shingles)
    is_boundary = np.concatenate(
        [[True], shingles[order[1:]] != shingles[order[:-1]], [True]]
    )
    seen_once = order[is_boundary[:-1] & is_boundary[1:]]
    node_ids, counts = np.unique(
        nodes[seen_once[is_local_singleton[seen_once]]], return_counts=True
    )
    shard_ids = mix64(node_ids.view(np.uint64)) % node_shards
    return pa.table(pack_by_shard(shard_ids, node_ids, counts.astype(np.int32)))


def add_subtotals(shard: pa.Table) -> pa.Table:
    subtotals = pa.table(unpack_columns(shard), ["node", "lone"])
    totals = subtotals.group_by("node", use_threads=False).aggregate([("lone", "sum")])
    return totals.rename_columns({"lone_sum": "lone"})
