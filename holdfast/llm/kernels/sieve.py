"""Sharded single-hash Bloom filter for integer keys. Lookups allow false positives but no false negatives."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from holdfast.kernels.workers import freeze_imports, release_memory
from holdfast.llm.kernels.batches import unpack_columns, pack_by_shard

SHARD_BITS = 2**20

# One compressed bitmap per shard, or None if the shard is empty.
CompressedBitmap = Sequence[bytes | None]


def decompress_bitmap(compressed: CompressedBitmap) -> bytes:
    return b"".join(
        zlib.decompress(bits) if bits else bytes(SHARD_BITS // 8) for bits in compressed
    )


def might_contain(bitmap: bytes, keys: np.ndarray) -> np.ndarray:
    positions = _hash_to_bit_positions(keys, 8 * len(bitmap))
    return (
        np.frombuffer(bitmap, np.uint8).take(positions >> 3)
        >> (positions.astype(np.uint8) & 7)
        & 1
        > 0
    )


def marks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Hash the ``key`` column to bit positions, deduplicated per batch and partitioned by bitmap shard."""
    freeze_imports()
    release_memory()
    for batch in batches:
        positions = np.sort(
            _hash_to_bit_positions(batch["key"].to_numpy(), shards * SHARD_BITS).astype(
                np.int32
            )
        )
        yield pack_by_shard(
            *np.divmod(positions[np.diff(positions, prepend=-1) > 0], SHARD_BITS)
        )


def merge_bitmap_shard(
    shard_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(SHARD_BITS, bool)
    for batch in shard_batches:
        bits[unpack_columns(pa.table(batch))[0]] = True
    compressed = zlib.compress(np.packbits(bits, bitorder="little"), 1)
    yield pa.record_batch({"shard": batch["shard"][:1], "bits": [compressed]})


def _hash_to_bit_positions(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Map keys to bit positions with Fibonacci hashing. ``num_bits`` must be a power of two."""
    return (
        keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 65 - num_bits.bit_length()
    ).view(np.int64)
