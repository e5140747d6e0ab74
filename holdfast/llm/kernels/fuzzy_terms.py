"""Fuzzy matching of lexicon terms in text, with context-weighted abuse scoring."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import regex

# Treat symbols between letters as part of the word, since they are used to obfuscate terms.
_WORD_PATTERN = regex.compile(r"\w++(?:[*@$!#]++\w++)*+")
_QUOTATION_PATTERN = regex.compile(
    r"""
      "[^"\n]*+" | “[^“”\n]*+” | „[^„“\n]*+“ | «[^«»\n]*+»
    | \B['‘][^'‘’\n]*+['’]\B    # Single quotes, but not apostrophes.
    | ^[ \t]*+>.*               # A line quoted in a reply.
    """,
    regex.VERBOSE | regex.MULTILINE,
)
_MAX_STATES = 50_000


def distinct_words(text: str) -> list[str]:
    return list(set(_WORD_PATTERN.findall(text.lower())))


def known_ranks(words: Iterable[str], ranks: Mapping[str, int]) -> list[int]:
    return sorted(ranks[word] for word in words if word in ranks)


@dataclass(eq=False)
class _TrieNode:
    """Lexicon trie node. ``edits`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    edits: int = 0


@dataclass(eq=False)
class _AutomatonState:
    """DFA state holding the trie nodes reachable from the input so far and their edit distances."""

    distances: dict[_TrieNode, int]
    matches: tuple[tuple[str, int], ...]
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class TermAutomaton:
    """Lazily determinized product of a Levenshtein automaton and a trie of terms.

    ``max_edits`` maps each term to its maximum edit distance. Once the states are cached, matching
    costs one lookup per character regardless of lexicon size, and most words are rejected early.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        self._allowed = max_edits
        self._root = _TrieNode(edits=max(max_edits.values(), default=0))
        for term, edits in max_edits.items():
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.edits = max(node.edits, edits)
            node.term = term
        self._reset()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return ``(term, distance)`` for every term within its maximum edit distance of ``word``."""
        if len(self._states) > _MAX_STATES:
            self._reset()
        state, dead_state = self._start, self._dead
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if state is dead_state:
                break
        return state.matches

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        successors = []
        for node, distance in state.distances.items():
            successors.append((node, distance + 1))
            successors += [
                (child, distance + (expected != char))
                for expected, child in node.children.items()
            ]
        state.moves[char] = self._state(successors)
        return state.moves[char]

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the epsilon closure of ``pending``, following deletions from terms."""
        distances: dict[_TrieNode, int] = {}
        while pending:
            node, distance = pending.pop()
            if distance < distances.get(node, node.edits + 1):
                distances[node] = distance
                pending += [(child, distance + 1) for child in node.children.values()]
        key = frozenset(distances.items())
        if key not in self._states:
            matches = [
                (node.term, edits)
                for node, edits in key
                if edits <= self._allowed.get(node.term, -1)
            ]
            self._states[key] = _AutomatonState(distances, tuple(sorted(matches)))
        return self._states[key]

    def _reset(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start, self._dead = self._state([(self._root, 0)]), self._state([])


@dataclass(frozen=True)
class ContextWindow:
    """Adjusts a term's abuse probability using a window of ``words`` words on either side.

    The probability is multiplied by ``quoted`` inside a quotation, and by ``reported`` next to a
    reporting cue. The reporting discount weakens with distance. Outside quotations, a direct-address
    cue that is closer than any reporting cue makes the term count as two independent occurrences.
    """

    reporting_cues: frozenset[str]
    address_cues: frozenset[str]
    words: int = 6
    quoted: float = 0.2
    reported: float = 0.15

    def weigh(
        self, probability: float, words: Sequence[str], position: int, is_quoted: bool
    ) -> float:
        reporting_distance = self._distance(words, position, self.reporting_cues)
        address_distance = self._distance(words, position, self.address_cues)
        if address_distance < reporting_distance and not is_quoted:
            return 1 - (1 - probability) ** 2
        proximity = (self.words + 1 - reporting_distance) / self.words
        return (
            probability * self.reported**proximity * (self.quoted if is_quoted else 1)
        )

    def _distance(
        self, words: Sequence[str], position: int, cues: Collection[str]
    ) -> int:
        window = range(
            max(0, position - self.words), min(len(words), position + self.words + 1)
        )
        return min(
            (abs(i - position) for i in window if i != position and words[i] in cues),
            default=self.words + 1,
        )


class AbuseScorer:
    """Scores texts for abuse. ``term_probs`` maps each term to probabilities indexed by edit distance."""

    def __init__(
        self,
        term_probs: Mapping[str, Sequence[float]],
        innocent: frozenset[str],
        context: ContextWindow,
    ):
        self._chances = term_probs
        self._innocent = innocent
        self._context = context
        self._automaton = TermAutomaton(
            {term: len(probs) - 1 for term, probs in term_probs.items()}
        )

    def score(self, text: str) -> tuple[float, list[tuple]]:
        """Return the abuse probability (noisy-OR of each term's highest-scoring occurrence) and all hits."""
        text = text.lower()
        words = _WORD_PATTERN.findall(text)
        best_matches = self._readings(set(words) - self._innocent)
        if not best_matches:
            return 0.0, []
        quote_bounds = [
            bound
            for quotation in _QUOTATION_PATTERN.finditer(text)
            for bound in quotation.span()
        ]
        word_starts = (
            [word.start() for word in _WORD_PATTERN.finditer(text)]
            if quote_bounds
            else None
        )
        hits, max_prob_by_term = [], {}
        for position, word in enumerate(words):
            if word in best_matches:
                probability, term, edits = best_matches[word]
                is_quoted = (
                    bool(quote_bounds)
                    and bisect_right(quote_bounds, word_starts[position]) % 2 == 1
                )
                probability = self._context.weigh(
                    probability, words, position, is_quoted
                )
                max_prob_by_term[term] = max(
                    max_prob_by_term.get(term, 0.0), probability
                )
                hits.append((position, word, term, edits, is_quoted, probability))
        return (
            1.0
            - math.prod(1 - probability for probability in max_prob_by_term.values()),
            hits,
        )

    def _readings(self, words: Iterable[str]) -> dict[str, tuple[float, str, int]]:
        """Map each matching word to its best ``(probability, term, edits)``. Exact matches take precedence."""
        return {
            word: (
                max(
                    (self._chances[term][edits], term, edits) for term, edits in matches
                )
                if word not in self._chances
                else (self._chances[word][0], word, 0)
            )
            for word in words
            if (matches := self._automaton.matches(word))
        }
