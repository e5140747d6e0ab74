"""Kernels for term hashing, corpus-wide BM25 statistics and per-text term weights."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.kernels.workers import freeze_imports, release_memory
from holdfast.llm.kernels.batches import (
    LOW_BYTE_MASKS,
    SMALL_SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    unpack_columns,
    mix64,
    pack_by_shard,
    slice_by_bytes,
)

NUM_TERM_COUNTERS = 2**22
COUNTERS_PER_SHARD = 2**18
TERM_COUNTS_TYPE = "struct<entries: binary, large_counts: binary, words: bigint>"

# Weights are fixed-point integers (thousandths), so scores do not depend on summation order.
WEIGHT_SCALE = 1_000
_WEIGHT_BITS = 20
_TEXT_BITS = 27
_TERM_BITS = 36
# Each stored entry packs a term and its count. Counts too large for the bit field are stored separately.
_COUNT_BITS = 4
_LARGE_COUNT = 2**_COUNT_BITS - 1
_ENTRY_DTYPE = np.dtype([("low", "<u4"), ("high", "u1")])
# Lowercases A to Z and maps non-alphanumeric ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedWords:
    """The hashes of the lowercased words in a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Tokenize the texts and hash each word using only its length and its first and last eight bytes."""
        padded, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" " * 7, b" ")
        )
        data = np.frombuffer(padded.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        starts, ends = (np.flatnonzero(np.diff(data != 0)) + 1).reshape(-1, 2).T
        windows = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=1)
        lengths = ends - starts
        hashes = mix64(windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + windows[ends[long_idx] - 8]
            + lengths[long_idx].view(np.uint64)
        )
        return cls(hashes, np.diff(starts.searchsorted(offsets)))

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, text index and term frequency of each distinct (term, text) pair, in sorted order."""
        terms = (self.hashes >> _TEXT_BITS + 1).view(np.int64)
        text_idx = np.repeat(np.arange(len(self.per_text)), self.per_text)
        pairs, counts = np.unique(terms << _TEXT_BITS | text_idx, return_counts=True)
        return pairs >> _TEXT_BITS, pairs & 2**_TEXT_BITS - 1, counts


@dataclass(frozen=True)
class TermCounts:
    """The distinct terms and term frequencies of a batch of texts, with per-text offsets and word counts."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: HashedWords) -> TermCounts:
        """Count each text's terms, sorted by term in ascending order."""
        text_keys = np.arange(len(words.per_text) + 1) << _TERM_BITS
        pairs = np.repeat(text_keys[:-1], words.per_text) | (
            words.hashes >> 64 - _TERM_BITS
        ).view(np.int64)
        pairs, counts = np.unique(pairs, return_counts=True)
        return cls(
            pairs & 2**_TERM_BITS - 1,
            counts,
            pairs.searchsorted(text_keys),
            words.per_text,
        )

    @classmethod
    def of_column(cls, column: pa.StructArray) -> TermCounts:
        entries, large_counts, word_counts = column.flatten()
        packed, offsets = get_bytes_and_offsets(entries)
        low = packed.view(_ENTRY_DTYPE)["low"]
        high = packed.view(_ENTRY_DTYPE)["high"].copy()
        counts = (high & _LARGE_COUNT).astype(np.int32)
        counts[counts == _LARGE_COUNT] = get_bytes_and_offsets(large_counts)[0].view(
            "<i4"
        )
        terms = (high >> _COUNT_BITS).astype(np.int64) << 32 | low
        return cls(
            terms, counts, offsets // _ENTRY_DTYPE.itemsize, word_counts.to_numpy()
        )

    def column(self) -> pa.StructArray:
        """Serialize to one ``TERM_COUNTS_TYPE`` value per text. Needs no corpus statistics, so one pass suffices."""
        entries = np.empty(len(self.terms), _ENTRY_DTYPE)
        large_idx = np.flatnonzero(self.counts >= _LARGE_COUNT)
        entries["low"] = self.terms
        entries["high"] = self.terms >> 32 << _COUNT_BITS | np.minimum(
            self.counts, _LARGE_COUNT
        )
        packed = to_binary_array(
            entries.view(np.uint8), self.offsets * _ENTRY_DTYPE.itemsize
        )
        large_counts = to_binary_array(
            self.counts[large_idx].astype("<i4"), large_idx.searchsorted(self.offsets)
        )
        return pa.StructArray.from_arrays(
            [packed, large_counts, self.words], ["entries", "large_counts", "words"]
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.words)), np.diff(self.offsets))

    def at(self, indices: np.ndarray, offsets: np.ndarray) -> TermCounts:
        """Select the terms at ``indices``, with ``offsets`` marking where each text starts in the selection."""
        return TermCounts(
            self.terms[indices], self.counts[indices], offsets, self.words
        )


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the term counts of each ``text`` as a ``counted`` column."""
    for texts in (
        chunk
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], SMALL_SLICE_BYTES)
    ):
        yield pa.record_batch(
            {"counted": TermCounts.of(HashedWords.of(texts)).column()}
        )


def unpack_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed postings into their terms and weights."""
    return postings >> _WEIGHT_BITS, (postings & 2**_WEIGHT_BITS - 1).astype(np.int32)


def compute_partial_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's ``counted`` column into counters: document frequencies, then document and word totals."""
    freeze_imports()
    release_memory()
    partial_counts = np.zeros(NUM_TERM_COUNTERS + 2, np.int64)
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_by_bytes(batch["counted"], SMALL_SLICE_BYTES)
    ):
        term_counts = TermCounts.of_column(chunk)
        np.add.at(partial_counts, term_counts.terms & NUM_TERM_COUNTERS - 1, 1)
        partial_counts[NUM_TERM_COUNTERS:] += len(chunk), term_counts.words.sum()
    nonzero_idx = np.flatnonzero(partial_counts)
    shards, counter_idx = np.divmod(nonzero_idx.astype(np.int32), COUNTERS_PER_SHARD)
    yield pack_by_shard(shards, counter_idx, partial_counts[nonzero_idx])


def merge_partial_stats(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counters into one row, with ``totals`` stored as compressed float32 values."""
    totals = np.bincount(*unpack_columns(shard), COUNTERS_PER_SHARD)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "totals": [zlib.compress(totals.astype(np.float32), 1)],
        }
    )


def decompress_totals(totals: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(totals), np.float32)


@dataclass(frozen=True)
class Bm25:
    """BM25 term weighting (Robertson and Zaragoza, 2009), using corpus-wide totals of ``compute_partial_stats``."""

    counters: np.ndarray
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def of(cls, totals: Mapping[int, bytes]) -> Bm25:
        """Build the model from the compressed totals of each non-empty counter shard."""
        counters = np.zeros(
            (NUM_TERM_COUNTERS // COUNTERS_PER_SHARD + 1, COUNTERS_PER_SHARD),
            np.float32,
        )
        for shard, compressed in totals.items():
            counters[shard] = decompress_totals(compressed)
        return cls(counters.ravel())

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's document frequency. Colliding terms are summed, capped at the document count."""
        return np.minimum(
            self.counters.take(terms & NUM_TERM_COUNTERS - 1),
            self.counters[NUM_TERM_COUNTERS],
        )

    def telling_postings(self, words: HashedWords) -> pa.Array:
        """Return each text's terms with a document frequency above one, rarest first, packed with their weights."""
        return self.postings(self.shared(TermCounts.of(words)))

    def shared(self, term_counts: TermCounts) -> TermCounts:
        """Return each text's terms with a document frequency above one, rarest first."""
        doc_freqs = self.holders(term_counts.terms)
        text_idx = term_counts.texts()
        shared_idx = np.flatnonzero(doc_freqs > 1)
        # Positive floats keep their sort order when their bits are reinterpreted as integers.
        rarest_first = stable_sort_by_key(
            text_idx, stable_sort_by_key(doc_freqs.view(np.int32), shared_idx)
        )
        return term_counts.at(
            rarest_first, shared_idx.searchsorted(term_counts.offsets)
        )

    def postings(self, term_counts: TermCounts) -> pa.Array:
        """Return each text's terms, packed with their BM25 weights."""
        weights = self._weights(
            self.holders(term_counts.terms),
            term_counts.counts,
            term_counts.words[term_counts.texts()],
        )
        return to_binary_array(
            term_counts.terms << _WEIGHT_BITS | weights, term_counts.offsets
        )

    def _weights(
        self, doc_freqs: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        num_docs, num_words = self.counters[
            NUM_TERM_COUNTERS : NUM_TERM_COUNTERS + 2
        ].astype(float)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (
            1 - self.b + self.b * doc_lengths * num_docs / max(num_words, 1)
        )
        return np.ceil(
            WEIGHT_SCALE * idf * term_freqs * (self.k1 + 1) / (term_freqs + length_norm)
        ).astype(np.int32)


def stable_sort_by_key(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Stably sort ``indices`` by their 31-bit keys. Sorts packed values, which NumPy does much faster than argsort."""
    return indices[
        np.sort(keys[indices].astype(np.int64) << 32 | np.arange(len(indices)))
        & 2**32 - 1
    ]
