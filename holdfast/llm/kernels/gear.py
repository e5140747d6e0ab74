"""Content-defined chunking with normalised chunk sizes (FastCDC; Xia et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from holdfast.llm.kernels.batches import mix64

LENGTH_MASK = 0xFFFF

_HASH_BITS = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + gear[byte]`` at each byte, vectorized by window doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunks(data: bytes, normal_bytes: int) -> Iterator[bytes]:
    """Split ``data`` at low hash values, with a strict threshold below ``normal_bytes`` and a loose one above.

    Every chunk except the last is between ``normal_bytes // 4`` and ``normal_bytes * 4`` bytes long.
    """
    hashes = gear_hashes(data)
    threshold = 2**_HASH_BITS // normal_bytes
    strict = (hashes < threshold // 2).tobytes()
    loose = (hashes < threshold * 2).tobytes()
    min_size = normal_bytes // 4
    max_size = normal_bytes * 4
    start = 0
    while start < len(data):
        normal_end = start + normal_bytes
        max_end = start + max_size
        end = (
            strict.find(1, start + min_size, normal_end) + 1
            or loose.find(1, normal_end, max_end) + 1
            or max_end
        )
        yield data[start:end]
        start = end


def chunk_digests(text: str, normal_bytes: int) -> np.ndarray:
    """Return sorted, distinct chunk digests, with the hash in the high 48 bits and the length in the low 16."""
    data = b" ".join(text.lower().encode().split())
    digests = {
        xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)
        for chunk in chunks(data, normal_bytes)
    }
    return np.sort(np.fromiter(digests, np.uint64, len(digests)).view(np.int64))
