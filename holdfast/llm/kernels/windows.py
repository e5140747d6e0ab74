"""Document tokenization and term extraction for sequence packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from holdfast.kernels.workers import freeze_imports, release_memory
from holdfast.llm.kernels.batches import (
    SMALL_SLICE_BYTES,
    WorkerSingleton,
    to_binary_array,
    concat_ranges,
    slice_by_bytes,
)
from holdfast.llm.kernels.bm25 import TERM_COUNTS_TYPE, Bm25, TermCounts, HashedWords
from holdfast.llm.kernels.retrieval import RAREST_HOLDERS, query_lengths

ID_BYTES = 4
ENCODED_SCHEMA = f"row bigint, doc_id bigint, doc_tokens bigint, whole binary, rest binary, counted {TERM_COUNTS_TYPE}, terms bigint"
PROFILE_SCHEMA = "row bigint, tokens int, postings binary, terms bigint, topic bigint"

# Sentinel that sorts after every term hash.
_NO_TOPIC = 2**43 - 1


def encode_documents(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WorkerSingleton,
    window: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document into full windows (``whole``) and a remainder (``rest``), with term counts (``counted``)."""
    freeze_imports()
    release_memory()
    for docs in (
        batch_slice
        for batch in batches
        for batch_slice in slice_by_bytes(batch, SMALL_SLICE_BYTES)
    ):
        encoded = tokenizer.get().encode(docs["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        num_tokens = np.diff(offsets) + 1
        segments = to_binary_array(
            ids,
            np.append(
                0,
                np.column_stack(
                    [num_tokens - num_tokens % window, num_tokens % window]
                ).cumsum(),
            ),
        )
        term_counts = TermCounts.of(HashedWords.of(docs["text"]))
        columns = {
            "doc_tokens": num_tokens,
            "whole": segments[0::2],
            "rest": segments[1::2],
            "counted": term_counts.column(),
        }
        columns["terms"] = np.diff(term_counts.offsets)
        yield pa.record_batch({"row": docs["row"], "doc_id": docs["doc_id"], **columns})


def profile_documents(
    batches: Iterator[pa.RecordBatch], bm25: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    """Compute each document's rarest-term ``postings``, number of shared ``terms`` and ``topic`` MinHash."""
    for docs in (
        batch_slice
        for batch in batches
        for batch_slice in slice_by_bytes(batch, SMALL_SLICE_BYTES)
    ):
        term_counts = TermCounts.of_column(docs["counted"])
        doc_freqs = bm25.get().holders(term_counts.terms)
        singleton_idx = np.flatnonzero(doc_freqs <= 1)
        num_shared_terms = np.diff(
            term_counts.offsets - singleton_idx.searchsorted(term_counts.offsets)
        )
        columns = {
            "postings": _select_rarest_terms(term_counts, doc_freqs, bm25.get()),
            "terms": num_shared_terms,
            "topic": _compute_topic_hashes(term_counts, singleton_idx),
        }
        yield pa.record_batch({"row": docs["row"], "tokens": docs["tokens"], **columns})


def _select_rarest_terms(
    term_counts: TermCounts, doc_freqs: np.ndarray, bm25: Bm25
) -> pa.Array:
    """Return the postings for each document's rarest shared terms.

    Sorting ``doc_freqs`` alone gives a per-document cutoff, so only a few terms need to be ranked.
    """
    doc_idx = term_counts.texts()
    offsets = term_counts.offsets
    sorted_freqs = (
        np.sort(doc_idx << 32 | doc_freqs.view(np.int32))
        .astype(np.int32)
        .view(np.float32)
    )
    ends = offsets[:-1] + query_lengths(
        sorted_freqs.astype(np.int64), offsets, RAREST_HOLDERS
    )
    rare_idx = np.flatnonzero(
        doc_freqs <= sorted_freqs.take(np.repeat(ends - 1, np.diff(offsets)))
    )
    shared_terms = bm25.shared(term_counts.at(rare_idx, rare_idx.searchsorted(offsets)))
    num_selected = query_lengths(
        bm25.holders(shared_terms.terms).astype(np.int64),
        shared_terms.offsets,
        RAREST_HOLDERS,
    )
    return bm25.postings(
        shared_terms.at(
            concat_ranges(shared_terms.offsets[:-1], num_selected),
            np.append(0, num_selected.cumsum()),
        )
    )


def _compute_topic_hashes(
    term_counts: TermCounts, singleton_idx: np.ndarray
) -> np.ndarray:
    """Return a MinHash of each document's terms, excluding singleton terms.

    Two documents get the same hash with probability equal to the Jaccard similarity of those terms.
    """
    terms = term_counts.terms.copy()
    topics = np.full(len(term_counts.words), _NO_TOPIC)
    terms[singleton_idx], has_terms = _NO_TOPIC, np.diff(term_counts.offsets) > 0
    topics[has_terms] = np.minimum.reduceat(terms, term_counts.offsets[:-1][has_terms])
    return topics
