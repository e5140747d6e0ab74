"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from holdfast.llm.kernels.batches import mix64

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_BIN = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _GOLDEN_GAMMA + hashes[offset : offset + num_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [
            sorted_shingles[:1],
            sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
        ]
    )


def similarity_sketch(shingles: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the minimum hash value in each bin for a non-empty shingle set.

    In round ``r``, every element hashes to a bin and a value between ``r`` and ``r + 1``, so filled
    bins are final and the loop can stop once none is empty. If bin ``b`` is still empty after
    ``num_bins`` rounds, round ``num_bins + b`` assigns every element to it. Two sketches match in a
    bin with probability equal to their Jaccard similarity, and the match count obeys Chernoff bounds.
    """
    elements = shingles.view(np.uint64)
    sketch = np.full(num_bins, _EMPTY_BIN, np.uint64)

    def hash_rounds(rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(elements ^ ((rounds[:, None] + 1) * _GOLDEN_GAMMA))
        return (hashes & 0xFFFFFFFF) * num_bins >> 32, rounds[
            :, None
        ] << _FRACTION_BITS | hashes >> 64 - _FRACTION_BITS

    rounds_per_batch = math.ceil(num_bins * (math.log(num_bins) + 2) / len(elements))
    for start in range(0, num_bins, rounds_per_batch):
        bin_ids, values = hash_rounds(
            np.arange(start, min(start + rounds_per_batch, num_bins), dtype=np.uint64)
        )
        np.minimum.at(sketch, bin_ids.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY_BIN)
    sketch[empty_bins] = hash_rounds(empty_bins.astype(np.uint64) + num_bins)[1].min(
        axis=1
    )
    return sketch


def summarize(
    text: bytes, width: int, bands: int, band_bins: int
) -> tuple[int, bytes | None, np.ndarray | None]:
    """Return a text's distinct shingle count, a digest of its shingle set, and one LSH bucket per band."""
    shingles = shingle_set(text, width)
    if not len(shingles):
        return 0, None, None
    buckets = np.arange(bands, dtype=np.uint64)
    for values in similarity_sketch(shingles, bands * band_bins).reshape(
        band_bins, bands
    ):
        buckets = buckets * _GOLDEN_GAMMA + values
    return len(shingles), xxh3_128_digest(shingles.tobytes()), buckets.view(np.int64)
