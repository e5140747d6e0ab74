"""Unigram token counting with a trie that shares the Viterbi forward pass across pre-tokens."""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Mapping
from itertools import batched

import numpy as np

SPACE_MARK = "▁"

_PRE_TOKEN_PATTERN = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}\n]++|{SPACE_MARK}++|\n")
_CODE_POINT_BITS = 21
_MAX_DEPTH = 128
_PRE_TOKEN_BATCH_SIZE = 1_024


class ForwardTrie(dict):
    """Maps each pre-token to its terminal node, inserting it on first lookup.

    Each node stores the score and token count of the best segmentation of its prefix. These do not
    depend on later characters, so a new pre-token only needs its new nodes computed. To bound
    memory, only a sliding window of nodes is retained beyond ``_MAX_DEPTH``, and the trie is reset
    between batches of pre-tokens once it exceeds ``most_nodes``. Neither limit affects results.
    """

    def __init__(
        self, scores: Mapping[str, float], unknown_score: float, most_nodes: int
    ):
        self._unknown_score = unknown_score
        self._most_nodes = most_nodes
        # Index every suffix of every piece so that the backward search can stop at the first miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        } | dict(scores)
        self._longest_piece = max(map(len, scores), default=1)
        self._reset()

    @property
    def nodes(self) -> int:
        return len(self._scores)

    def count(self, text: str) -> tuple[int, int, float]:
        """Return the pre-token count, token count and log probability of ``text``."""
        pre_tokens = (
            _PRE_TOKEN_PATTERN.findall(SPACE_MARK + text.replace(" ", SPACE_MARK))
            if text
            else []
        )
        num_tokens, log_probability = 0, 0.0
        for batch in batched(pre_tokens, _PRE_TOKEN_BATCH_SIZE):
            if self.nodes > self._most_nodes:
                self._reset()
            terminals = np.fromiter(map(self.__getitem__, batch), np.int64, len(batch))
            num_tokens += int(np.frombuffer(self._tokens, np.int64)[terminals].sum())
            log_probability += float(np.frombuffer(self._scores)[terminals].sum())
        return len(pre_tokens), num_tokens, log_probability

    def __missing__(self, pre_token: str) -> int:
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pre_token[:_MAX_DEPTH]):
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return (
            self._roll_on(pre_token, path)
            if len(pre_token) > _MAX_DEPTH
            else self.setdefault(pre_token, node)
        )

    def _roll_on(self, pre_token: str, path: list[int]) -> int:
        """Score the tail of a long pre-token with a sliding window, retaining only its terminal node."""
        base = self.nodes
        for offset in range(_MAX_DEPTH, len(pre_token), _MAX_DEPTH):
            path = self._keep_only(path[-self._longest_piece :], base)
            window = pre_token[offset + 1 - len(path) : offset + _MAX_DEPTH]
            while len(path) <= len(window):
                path.append(self._add_node(window, path))
        return self._keep_only(path[-1:], base)[0]

    def _keep_only(self, nodes: list[int], base: int) -> list[int]:
        """Replace all nodes from index ``base`` onward with copies of ``nodes`` and return their new indices."""
        for values in (self._scores, self._tokens):
            values[base:] = array(values.typecode, [values[node] for node in nodes])
        return list(range(base, self.nodes))

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add a node that extends ``path`` by one character, scored from its ancestors, and return its index."""
        end = len(path)
        scores = self._scores
        suffix_scores = self._endings
        best_score = -math.inf
        predecessor = path[-1]
        added_tokens = 1
        if suffix_scores.get(pre_token[end - 1], best_score) == best_score:
            best_score = scores[predecessor] + self._unknown_score
            added_tokens = len(pre_token[end - 1].encode())
        start = end - 1
        while (
            start >= 0
            and (piece_score := suffix_scores.get(pre_token[start:end])) is not None
        ):
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                predecessor = path[start]
                added_tokens = 1
            start -= 1
        scores.append(best_score)
        self._tokens.append(self._tokens[predecessor] + added_tokens)
        return len(scores) - 1

    def _reset(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])
