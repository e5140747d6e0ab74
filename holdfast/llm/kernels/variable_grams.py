"""Variable-length gram decomposition of words, and per-shard similarity search over their posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.kernels.batches import get_bytes_and_offsets, mix64, concat_ranges

# Sentinel characters that pad the start and end of a word.
START, END = "\x02", "\x03"

_LIST_BITS = 32
_NO_LIST = np.iinfo(np.int64).max
_LETTERS_PER_BATCH = 2**20
_SKETCHED_PLACES, _BITS_PER_PLACE = 16, 4


@dataclass(frozen=True)
class GramDictionary:
    """Pruned trie containing every gram of length ``shortest``. Only ``frequent`` grams have children."""

    shortest: int
    frequent: frozenset[str]

    def decompose(self, word: str) -> tuple[bytes, list[str]]:
        """Return the gram length at each position of the padded word, along with its first and last grams.

        Each position uses the longest match in the trie, or length 0 if an earlier gram covers that
        match. A gram therefore depends only on its own characters and the one preceding them.
        """
        padded, end, last_start = START + word + END, 0, 0
        lengths = bytearray(len(padded))
        for start in range(len(padded) - self.shortest + 1):
            prev_end = end
            end = max(end, start + self.shortest)
            while end < len(padded) and padded[start:end] in self.frequent:
                end += 1
            if end > prev_end:
                lengths[start], last_start = end - start, start
        return bytes(lengths), [padded[: lengths[0]], padded[last_start:]]


@dataclass(frozen=True)
class GramTable:
    """Code points, gram lengths and gram hashes of equal-length words, indexed by word and start position."""

    letters: np.ndarray
    lengths: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> GramTable:
        """Build the table, seeding gram hashes with each word's anchor since anchors are searched separately."""
        padded = START + (END + START).join(rows["word"].to_numpy()) + END
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
            len(rows), -1
        )
        lengths = get_bytes_and_offsets(rows["lengths"].combine_chunks())[0].reshape(
            code_points.shape
        )
        hashes = np.repeat(
            rows["anchor"].to_numpy().view(np.uint64)[:, None],
            code_points.shape[1],
            axis=1,
        )
        for offset in range(lengths.max()):
            hashes = hashes * 0x110001 + np.roll(code_points, -offset, axis=1) * (
                offset < lengths
            )
        return cls(
            code_points, lengths, (mix64(hashes).astype(np.uint32) | 1) * (lengths > 0)
        )

    def by_end(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Reindex ``values`` from each gram's start position to the position of its last character."""
        word_idx, starts = np.nonzero(self.lengths)
        reindexed = np.full(values.shape, fill_value, values.dtype)
        reindexed[word_idx, starts + self.lengths[word_idx, starts] - 1] = values[
            word_idx, starts
        ]
        return reindexed

    def sketches(self) -> list[np.ndarray]:
        """Return each word's prefix and suffix sketches.

        Each position contributes a few hash bits of its gram, or of its character if no gram starts there.
        """
        bits = (
            mix64(np.where(self.lengths, self.grams, self.letters).astype(np.uint64))
            >> 64 - _BITS_PER_PLACE
        )
        affixes = bits[:, :_SKETCHED_PLACES], bits[:, ::-1][:, :_SKETCHED_PLACES]
        return [
            affix @ (1 << _BITS_PER_PLACE * np.arange(affix.shape[1], dtype=np.uint64))
            for affix in affixes
        ]

    def surviving_grams(self) -> np.ndarray:
        """Count the grams guaranteed to be unaffected by substituting or deleting each character of each word."""
        gram_starts = (self.lengths > 0).astype(np.int32)
        return np.add(
            *_accumulate_both_sides(np.add, self.by_end(gram_starts, 0), gram_starts, 0)
        )


class PostingLists:
    """Inverted index from each (position, gram) pair to the words that contain it."""

    def __init__(self, words: GramTable):
        word_idx, positions = np.nonzero(words.lengths)
        keys = positions << _LIST_BITS | words.grams[word_idx, positions]
        order = np.argsort(keys)
        self._holders = word_idx[order]
        self._starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self._keys, self._sizes = keys[order[self._starts]], np.diff(
            self._starts, append=len(keys)
        )

    def shortest_surviving(self, queries: GramTable, shift: int) -> np.ndarray:
        """Return the packed size and ID of the shortest unaffected posting list per query and edit position.

        Grams after the edit occur ``shift`` positions earlier in the indexed words.
        """
        before_edit = self._find(queries, 0)
        after_edit = self._find(queries, shift) if shift else before_edit
        return np.minimum(
            *_accumulate_both_sides(
                np.minimum, queries.by_end(before_edit, _NO_LIST), after_edit, _NO_LIST
            )
        )

    def scan(
        self, packed_lists: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, word) index pairs from each query's posting lists, about ``batch_size`` at a time."""
        packed_lists = np.sort(packed_lists, axis=1)
        query_idx, positions = np.nonzero(
            (np.diff(packed_lists, axis=1, prepend=0) != 0)
            & (packed_lists >> _LIST_BITS > 0)
        )
        list_ids = packed_lists[query_idx, positions] & 2**_LIST_BITS - 1
        sizes = self._sizes[list_ids]
        split_points = sizes.cumsum().searchsorted(
            np.arange(batch_size, sizes.sum(), batch_size)
        )
        for batch in np.split(np.arange(len(sizes)), split_points):
            yield np.repeat(query_idx[batch], sizes[batch]), self._holders[
                concat_ranges(self._starts[list_ids[batch]], sizes[batch])
            ]

    def _find(self, queries: GramTable, shift: int) -> np.ndarray:
        query_idx, positions = np.nonzero(queries.lengths)
        keys = positions - shift << _LIST_BITS | queries.grams[query_idx, positions]
        list_ids = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        packed_lists = np.full(queries.grams.shape, _NO_LIST)
        packed_lists[query_idx, positions] = (
            self._keys[list_ids] == keys
        ) * self._sizes[list_ids] << _LIST_BITS | list_ids
        return packed_lists


def near_words(shard: pa.Table) -> pa.Table:
    """Pair each query ``word`` with every ``other`` word in the shard that is one edit away.

    Only pairs where ``other`` is shorter or sorts later are returned. Candidates come from the
    shortest posting list unaffected by each edit. They are filtered by sketch, then by a lower
    bound on the number of shared grams, and finally verified exactly.
    """
    indexed_rows = shard.filter(pc.is_null(shard["shift"]))
    words, matches = GramTable.of(indexed_rows), []
    index = PostingLists(words)
    sketches = words.sketches()
    is_anchored_at_end = shard["side"][0].as_py() == 1
    for shift in pc.unique(shard["shift"].drop_null()).to_pylist():
        query_rows = shard.filter(pc.equal(shard["shift"], shift))
        queries = GramTable.of(query_rows)
        min_shared_grams, query_sketches = (
            queries.surviving_grams().min(axis=1),
            queries.sketches(),
        )
        max_affected_positions = queries.lengths.max(axis=1).astype(int) + 1
        min_sketch_matches = np.minimum(
            queries.grams.shape[1] - max_affected_positions, _SKETCHED_PLACES
        ).astype(np.int8)
        # Edits within the first gram use the last gram as their anchor; all other edits use the first.
        is_in_first_gram = (
            np.arange(1, queries.grams.shape[1] - 1) < queries.lengths[:, :1]
        )
        packed_lists = index.shortest_surviving(queries, shift) * (
            is_in_first_gram == is_anchored_at_end
        )
        for query_idx, word_idx in index.scan(
            packed_lists, _LETTERS_PER_BATCH // words.grams.shape[1] + 1
        ):
            sketch_matches = sum(
                _count_matching_positions(left[query_idx] ^ right[word_idx])
                for left, right in zip(query_sketches, sketches)
            )
            candidate_idx = np.flatnonzero(
                sketch_matches >= min_sketch_matches[query_idx]
            )
            query_idx, word_idx = query_idx[candidate_idx], word_idx[candidate_idx]
            has_enough_grams = (
                _count_shared_grams(
                    queries.grams.take(query_idx, 0), words.grams.take(word_idx, 0)
                )
                >= min_shared_grams[query_idx]
            )
            query_idx, word_idx = (
                query_idx[has_enough_grams],
                word_idx[has_enough_grams],
            )
            is_match = _is_within_one_edit(
                queries.letters.take(query_idx, 0), words.letters.take(word_idx, 0)
            )
            pair_sides = query_rows.select(["word", "n"]).take(
                query_idx[is_match]
            ), indexed_rows.select(["word", "n"]).take(word_idx[is_match])
            matches.append(
                pa.table(
                    [*pair_sides[0].columns, *pair_sides[1].columns],
                    ["word", "n", "other", "other_n"],
                )
            )
    pairs = pa.concat_tables(matches)
    is_longer = pc.greater(
        pc.utf8_length(pairs["word"]), pc.utf8_length(pairs["other"])
    )
    canonical_pairs = pairs.filter(
        pc.or_(is_longer, pc.less(pairs["word"], pairs["other"]))
    )
    return canonical_pairs.group_by(
        canonical_pairs.column_names, use_threads=False
    ).aggregate([])


def _accumulate_both_sides(
    ufunc: np.ufunc, end_values: np.ndarray, start_values: np.ndarray, identity: int
) -> list[np.ndarray]:
    """For each character, aggregate the grams ending before it and those starting at least two positions after it."""
    suffix_totals = ufunc.accumulate(start_values[:, ::-1], axis=1)[:, ::-1]
    after_edit = np.pad(
        suffix_totals[:, 3:], ((0, 0), (0, 1)), constant_values=identity
    )
    return [ufunc.accumulate(end_values, axis=1)[:, :-2], after_edit]


def _count_matching_positions(sketch_xor: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~sketch_xor & sketch_xor - 1) // _BITS_PER_PLACE


def _count_shared_grams(query_grams: np.ndarray, word_grams: np.ndarray) -> np.ndarray:
    width = word_grams.shape[1]
    return np.count_nonzero(
        (
            (query_grams[:, :width] == word_grams)
            | (query_grams[:, -width:] == word_grams)
        )
        & (word_grams != 0),
        axis=1,
    )


def _is_within_one_edit(queries: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Check whether the common prefix and suffix cover all but one character of each query.

    Queries must be at least as long as the words they are compared with.
    """
    width = words.shape[1]
    mismatches = queries[:, :width] != words
    prefix_length = mismatches.argmax(axis=1)
    suffix_length = (queries[:, -width:] != words)[:, ::-1].argmax(axis=1)
    # The sentinels guarantee a mismatch for unequal words. Equal words get 0 for both lengths and are rejected.
    return prefix_length + suffix_length >= queries.shape[1] - 1
