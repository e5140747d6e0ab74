"""Hashed word n-gram features, computed from the word offsets of a ``tokenizers`` pre-tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from holdfast.llm.kernels.batches import get_bytes_and_offsets

# A word is a sequence of any characters except ASCII controls, spaces, punctuation and uppercase letters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The pre-tokenizer uses dozens of bytes of memory per character, so text is processed in blocks of this size.
_BLOCK_CHARACTERS = 2_048
# CRC-32 is vectorized across words for this many bytes. The remainder of a longer word is hashed individually.
_LOCKSTEP_BYTES = 32
_CRC_TABLE = np.array(
    [crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)], np.uint32
)


class WordNgramHasher:
    """Hashes each text's word n-grams (n = 1 to ``max_n``) into ``buckets`` buckets with CRC-32 and counts them."""

    def __init__(self, max_n: int, buckets: int):
        self._longest_run, self._buckets = max_n, buckets
        self._splitter = Split(Regex(WORD_PATTERN), behavior="removed", invert=True)

    def histograms(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, its sorted non-empty ``buckets`` and their n-gram ``counts``."""
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        lowercased = data.tobytes().lower()
        starts, ends = self._word_offsets(lowercased)
        text_indices = text_offsets.searchsorted(starts, "right") - 1

        # Hash incrementally: each n-gram extends the checksum of its (n-1)-gram prefix with a space and the next word.
        keys = []
        checksums = np.zeros(len(starts), np.uint32)
        for shift in range(self._longest_run):
            checksums = _update_crc32(
                checksums,
                np.frombuffer(lowercased, np.uint8),
                starts[shift:],
                ends[shift:],
            )
            is_same_text = text_indices[: len(checksums)] == text_indices[shift:]
            keys.append(
                (text_indices[shift:] * self._buckets + checksums % self._buckets)[
                    is_same_text
                ]
            )
            checksums = ~_crc32_step(~checksums[:-1], ord(" "))
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = unique_keys.searchsorted(
            np.arange(len(texts) + 1) * self._buckets
        ).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (unique_keys % self._buckets, counts)
        ]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [word_counts, *list_arrays], ["n_words", "buckets", "counts"]
        )

    def _word_offsets(self, lowercased: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word, merging words split across block boundaries."""
        text = lowercased.decode()
        offset_chunks = [np.empty(0, np.int64)]
        byte_start = 0
        for char_start in range(0, len(text), _BLOCK_CHARACTERS):
            block = text[char_start : char_start + _BLOCK_CHARACTERS]
            words = PreTokenizedString(block)
            self._splitter.pre_tokenize(words)
            spans = map(
                itemgetter(1),
                words.get_splits(offset_referential="original", offset_type="byte"),
            )
            offset_chunks.append(
                byte_start + np.fromiter(chain.from_iterable(spans), np.int64)
            )
            byte_start += len(block.encode())
        starts, ends = np.concatenate(offset_chunks).reshape(-1, 2).T
        split_indices = np.flatnonzero(ends[:-1] == starts[1:])
        return np.delete(starts, split_indices + 1), np.delete(ends, split_indices)


def bucket_totals(
    histograms: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's histograms into a total ``features`` count per ``bucket``."""
    totals = np.zeros(buckets, np.int64)
    for batch in histograms:
        bucket_ids, counts = (
            batch[name].flatten().to_numpy() for name in ("buckets", "counts")
        )
        totals += np.bincount(bucket_ids, counts, buckets).astype(np.int64)
    yield pa.record_batch({"bucket": np.arange(buckets), "features": totals})


def summed_gains(
    gains: np.ndarray, buckets: pa.ListArray, counts: pa.ListArray
) -> pa.Array:
    """Return the count-weighted sum of bucket gains for each histogram."""
    prefix_sums = np.append(
        0, np.cumsum(gains[buckets.flatten().to_numpy()] * counts.flatten().to_numpy())
    )
    offsets = buckets.offsets.to_numpy()
    return pa.array(np.diff(prefix_sums[offsets - offsets[0]]))


def _update_crc32(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute ``crc32(data[start:end], checksum)``, vectorized across words."""
    lengths = np.minimum(ends - starts, _LOCKSTEP_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    registers = ~checksums[order]
    sorted_starts = starts[order]
    for offset, n_finished in enumerate(np.bincount(lengths).cumsum()):
        registers[n_finished:] = _crc32_step(
            registers[n_finished:], data[offset:].take(sorted_starts[n_finished:])
        )
    updated = np.empty_like(checksums)
    updated[order] = ~registers
    for i in np.flatnonzero(ends - starts > _LOCKSTEP_BYTES):
        updated[i] = crc32(data[starts[i] + _LOCKSTEP_BYTES : ends[i]], int(updated[i]))
    return updated


def _crc32_step(registers: np.ndarray, next_bytes: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ registers >> 8
