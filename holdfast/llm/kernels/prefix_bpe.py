"""Byte-pair encoding by dynamic programming over prefixes (Berglund and van der Merwe, 2023).

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. Of all tokens ending at a given byte, exactly one can therefore follow the encoding of the
preceding bytes. A *prefix table* stores that last token for every byte. Backtracking through it
yields the token IDs, and existing entries remain valid when more bytes are appended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from holdfast.llm.kernels.batches import get_bytes_and_offsets
from holdfast.llm.kernels.byte_tokens import SPLIT_PATTERN, BatchTokenizer

_PIECE_PATTERN = regex.compile(SPLIT_PATTERN)
# No piece spans a transition from non-whitespace to whitespace, so pre-tokenization can restart there.
_NEXT_RESTART_PATTERN = regex.compile(r"\S\s")
_LAST_RESTART_PATTERN = regex.compile(r"(?r)\S\s")

_TOKEN_ID_BITS = 21
_NO_TOKEN = 2**_TOKEN_ID_BITS - 1
_SLOT_BITS = 21
_MAX_CACHE_ENTRIES = 1_000_000
# Pieces up to this length are vectorized, one byte position per step. Longer ones are too rare to benefit.
_LOCKSTEP_BYTES = 128


class _PairCache(dict):
    """Bounded memoization cache for a function from two small integers to a small integer."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._slots = np.full(2**_SLOT_BITS, -1)

    def __missing__(self, key: int) -> int:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(*divmod(key, 2**_TOKEN_ID_BITS))
        return value

    def one(self, first: int, second: int) -> int:
        return self[first << _TOKEN_ID_BITS | second]

    def many(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Look up pairs in a direct-mapped cache whose entries pack the key (high bits) and value (low bits)."""
        keys = firsts << _TOKEN_ID_BITS | seconds
        slots = (keys * 0x2545F4914F6CDD1D) >> (64 - _SLOT_BITS)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries >> _TOKEN_ID_BITS != keys)
        values = np.fromiter(
            map(self.__getitem__, keys[misses].tolist()), np.int64, len(misses)
        )
        self._slots[slots[misses]] = entries[misses] = (
            keys[misses] << _TOKEN_ID_BITS | values
        )
        return entries & (2**_TOKEN_ID_BITS - 1)


class PrefixEncoder(BatchTokenizer):
    """BPE tokenizer that uses a prefix automaton to enumerate the tokens ending at each byte, longest first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks, self._spellings = ranks, [
            token_by_rank.get(rank) for rank in range(len(self._lengths))
        ]
        self._decoder = pa.array([*self._spellings, None], pa.binary())
        self._most_bytes = max(map(len, ranks))

        prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._next_state = _PairCache(
            lambda state, byte: _find_longest_suffix_id(
                prefixes[state] + bytes([byte]), states
            )
        )
        self._longest = np.array(
            [_find_longest_suffix_id(prefix, ranks) for prefix in prefixes]
        )
        self._shorter = np.array(
            [
                _find_longest_suffix_id((token or b"")[1:], ranks)
                for token in self._spellings
            ]
        )
        self._is_valid = _PairCache(self._judge_pair)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an out-of-vocabulary ID."""
        clamped_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32), len(self._spellings)
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._decoder.take(clamped_ids)), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def ids_of(self, table: Sequence[int]) -> list[int]:
        return [table[end] for end in self._token_ends(table)][::-1]

    def edit(
        self, text: str, table: np.ndarray, start: int, num_removed: int, inserted: str
    ) -> np.ndarray:
        """Return the prefix table after replacing ``num_removed`` characters at ``start`` with ``inserted``."""
        start, stop = min(start, len(text)), min(start + num_removed, len(text))
        prev_restart = _LAST_RESTART_PATTERN.search(text, 0, start)
        next_restart = _NEXT_RESTART_PATTERN.search(text, stop)
        left = prev_restart.start() + 1 if prev_restart else 0
        right = next_restart.start() + 1 if next_restart else len(text)
        byte_start = len(text[:left].encode())
        byte_end = len(table) - len(text[right:].encode())
        old_pieces = dict(_iter_pieces_with_offsets(text[left:right], byte_start))
        new_entries = []
        for offset, piece in _iter_pieces_with_offsets(
            text[left:start] + inserted + text[stop:right], byte_start
        ):
            # Recompute the last entry of the common prefix, since it may end the old or the new piece.
            num_reused = max(
                0, len(commonprefix([piece, old_pieces.get(offset, b"")])) - 1
            )
            new_entries += self._extend(
                piece, table[offset : offset + num_reused].tolist()
            )
        return np.concatenate(
            [table[:byte_start], np.array(new_entries, np.int32), table[byte_end:]]
        )

    def _extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Complete the partial prefix table of one piece in place and return it."""
        state = 0
        for position in range(max(0, len(table) - self._most_bytes), len(piece)):
            state = self._next_state.one(state, piece[position])
            token = int(self._longest[state])
            while position == len(table):
                length = self._lengths[token]
                if self._is_valid.one(
                    table[-length] if length <= position else _NO_TOKEN, token
                ):
                    table.append(token)
                token = int(self._shorter[token])
        # A piece in the vocabulary encodes to a single token, even if no merge sequence produces it.
        table[-1] = self._ranks.get(piece, table[-1])
        return table

    def _extend_together(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray
    ) -> None:
        """Run a vectorized ``_extend`` over many pieces of ``data``, starting at each piece's first byte."""
        states = np.zeros(len(starts), np.int64)
        position = 0
        while len(starts):
            states = self._next_state.many(states, data[starts + position])
            pending_idx = starts + position
            tokens = self._longest[states]
            is_single_token = (ends == pending_idx + 1) & (
                self._lengths[tokens] > position
            )
            while len(pending_idx):
                lengths = self._lengths[tokens]
                prev_tokens = np.where(
                    lengths <= position, table[pending_idx - lengths], _NO_TOKEN
                )
                table[pending_idx] = tokens
                invalid_idx = np.flatnonzero(
                    self._is_valid.many(prev_tokens, tokens) == 0
                )
                pending_idx = pending_idx[invalid_idx]
                tokens = self._shorter[tokens[invalid_idx]]
            table[ends[is_single_token] - 1] = self._longest[states[is_single_token]]
            position += 1
            active_idx = np.flatnonzero(ends > starts + position)
            starts = starts[active_idx]
            ends = ends[active_idx]
            states = states[active_idx]

    def _encode_all(self, texts: list[str]) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(
            pa.array(
                chain.from_iterable(map(_PIECE_PATTERN.findall, texts)), pa.string()
            )
        )
        table = np.zeros(len(data), np.int64)
        is_token_end = np.zeros(len(data), bool)
        is_long = np.diff(offsets) > _LOCKSTEP_BYTES
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            table[start:end] = self._extend(data[start:end].tobytes(), [])
            is_token_end[start:end][list(self._token_ends(table[start:end]))] = True

        starts = offsets[:-1][~is_long]
        ends = offsets[1:][~is_long]
        self._extend_together(data, starts, ends, table)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[table[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return table[is_token_end].astype(np.int32)

    def _token_ends(self, table: Sequence[int]) -> Iterator[int]:
        """Yield the index of each token's last byte, in reverse order."""
        end = len(table) - 1
        while end >= 0:
            yield end
            end -= self._lengths[table[end]]

    def _judge_pair(self, left: int, right: int) -> bool:
        """Check whether merging the pair's bytes by rank, leftmost first on ties, reproduces the same tokens."""
        tokens = [
            self._spellings[token] for token in (left, right) if token != _NO_TOKEN
        ]
        ranks = self._ranks
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while merges := [
            (ranks[a + b], position)
            for position, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, position = min(merges)
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return parts == tokens


def _find_longest_suffix_id(data: bytes, ids: Mapping[bytes, int]) -> int:
    """Return the ID of the longest suffix of ``data`` found in ``ids``, or ``_NO_TOKEN`` if there is none."""
    return next(
        (ids[data[start:]] for start in range(len(data)) if data[start:] in ids),
        _NO_TOKEN,
    )


def _iter_pieces_with_offsets(text: str, offset: int) -> Iterator[tuple[int, bytes]]:
    for piece in map(str.encode, _PIECE_PATTERN.findall(text)):
        yield offset, piece
        offset += len(piece)
