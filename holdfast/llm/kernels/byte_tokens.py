"""Byte-level tokenization of text batches, encoding each distinct word only once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from holdfast.llm.kernels.batches import LOW_BYTE_MASKS, get_bytes_and_offsets
from holdfast.llm.kernels.vocabulary import parse_ranks

# The published pre-tokenization pattern, which splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _LINE_BREAK = b" \n"
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_REMEMBERED_WORDS = 2**20
_REMEMBERED_IDS = 2**22
# The longest cacheable word plus one padding byte fills two 64-bit integers. That byte never occurs in UTF-8.
_LONGEST_REMEMBERED = 15
_PADDING = 0xFF
# Special token that separates texts encoded in a single call.
_PARTING = "\0"


class BatchTokenizer(ABC):
    def __init__(self, ranks: Mapping[bytes, int]):
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self._cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        ids = self._ids_of(words)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(text_offsets)), ids.values
        )

    @abstractmethod
    def _encode_all(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of the texts as 32-bit integers."""

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _mark_word_starts(data, offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        words = words.dictionary_encode()
        return self._encode_words(words.dictionary).take(words.indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each run of words as one text, then map the ids back to words using token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        run_offsets = [0, *offsets[~_mark_word_starts(data, offsets)[offsets]].tolist()]
        joined = data.tobytes()
        ids = self._encode_all(
            [joined[start:end].decode() for start, end in pairwise(run_offsets)]
        )
        token_offsets = np.zeros(len(data) + 1, np.int32)
        token_offsets[self._lengths[ids].cumsum()] = np.arange(1, len(ids) + 1)
        return pa.ListArray.from_arrays(token_offsets[offsets], ids)


class CachingTokenizer(BatchTokenizer):
    """Caches the token ids of recently seen short words in fixed-size tables.

    The cache is direct-mapped: a word's hash selects a slot, which stores its bytes and the span of its ids.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        self._parting_id = len(self._lengths)
        self._encoding = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_PARTING: self._parting_id},
        )
        self._keys = np.full((_REMEMBERED_WORDS, 16), _PADDING, np.uint8).view("<u8")
        self._spans = np.zeros((_REMEMBERED_WORDS, 2), np.int32)
        self._ids = np.zeros(_REMEMBERED_IDS, np.min_scalar_type(len(self._lengths)))
        self._used = 0

    @classmethod
    def of_file(cls, name: str, content: bytes) -> CachingTokenizer:
        return cls(parse_ranks(name, content))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark word boundaries, splitting off adjacent punctuation and line breaks to improve the cache hit rate."""
        is_boundary = _mark_before_visible_char(data, offsets)
        is_line_break = data == _LINE_BREAK
        is_boundary[:-1] &= is_line_break | (data == _SPACE)
        is_boundary[1:] |= is_boundary[:-1] & is_line_break
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        keys = _keys(words)
        hashes = keys[:, 0] * 0x9E3779B97F4A7C15 + keys[:, 1] * 0xBF58476D1CE4E5B9
        slots = (hashes >> 65 - len(self._keys).bit_length()).view(np.int64)
        cached_keys = self._keys.take(slots, axis=0)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero((cached_keys != keys).view(np.uint16) > 0)
        id_buffer, (starts, lengths) = self._ids, spans.T.astype(np.int64, order="C")
        if len(misses):
            id_buffer, new_spans = self._learn(
                words.take(misses), keys.take(misses, axis=0), slots[misses]
            )
            starts[misses], lengths[misses] = new_spans.T
        offsets = np.append(0, lengths.cumsum())
        # Buffer positions advance by 1, except at each word's first id. Every word has at least one id.
        deltas = np.ones(offsets[-1], np.int64)
        deltas[:1], deltas[offsets[1:-1]] = (
            starts[:1],
            np.diff(starts) - lengths[:-1] + 1,
        )
        ids = id_buffer.take(deltas.cumsum(out=deltas)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _learn(
        self, words: pa.Array, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode cache misses. Return the cached ids followed by the new ids, and each word's start and length in them."""
        distinct_words = words.dictionary_encode()
        encoded = self._encode_words(distinct_words.dictionary)
        new_ids = encoded.values.to_numpy()
        offsets = self._used + encoded.offsets.to_numpy()
        spans = np.column_stack([offsets[:-1], np.diff(offsets)]).take(
            distinct_words.indices.to_numpy(), axis=0
        )
        if offsets[-1] > len(self._ids):
            id_buffer = np.concatenate([self._ids[: self._used], new_ids])
            self._keys.view(np.uint8)[:], self._used = _PADDING, 0
            return id_buffer, spans
        self._ids[offsets[0] : offsets[-1]], self._used = new_ids, int(offsets[-1])
        cacheable_idx = np.flatnonzero(keys[:, 1] >> 56 == _PADDING)
        by_slot = np.sort(slots[cacheable_idx] << 32 | cacheable_idx)
        insert_idx = by_slot[np.diff(by_slot >> 32, prepend=-1) > 0] & 2**32 - 1
        for table, rows, row_dtype in (
            (self._keys, keys, "V16"),
            (self._spans, spans, "V8"),
        ):
            table.view(row_dtype).put(
                slots[insert_idx], rows.view(row_dtype).take(insert_idx)
            )
        return self._ids, spans

    def _encode_all(self, texts: list[str]) -> np.ndarray:
        joined = _PARTING.join(texts)
        if joined.count(_PARTING) < len(texts):
            joined_ids = self._encoding.encode_to_numpy(
                joined, allowed_special={_PARTING}, disallowed_special=()
            )
            return joined_ids[joined_ids != self._parting_id].view(np.int32)
        ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        return np.concatenate(ids).view(np.int32)


def _keys(words: pa.Array) -> np.ndarray:
    """Return each word's cache key: its first 16 bytes, padded if shorter, as two 64-bit integers."""
    (data, offsets), sizes = get_bytes_and_offsets(words), np.arange(
        _LONGEST_REMEMBERED + 2
    )
    padded = np.append(data, np.zeros(16, np.uint8))
    keys = (
        np.ndarray(len(data), "V16", padded, strides=1)[offsets[:-1]]
        .view("<u8")
        .reshape(-1, 2)
    )
    padding_masks = ~LOW_BYTE_MASKS[np.column_stack([sizes, sizes - 8]).clip(0, 8)]
    keys |= padding_masks.take(np.diff(offsets), axis=0, mode="clip")
    return keys


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space followed by a visible character in the same text. No token crosses such a boundary."""
    mask = _mark_before_visible_char(data, offsets)
    mask[:-1] &= data == _SPACE
    return mask


def _mark_before_visible_char(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    mask[:-2] = next_bytes > _SPACE
    for lead_byte in _WIDE_SPACE_LEADS:
        mask[:-2] &= next_bytes != lead_byte
    mask[offsets - 1] = False
    return mask
