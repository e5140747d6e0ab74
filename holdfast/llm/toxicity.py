"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

Each term has an independent probability of making a text abusive, and a text's score is the
probability that at least one does (noisy-OR). The lexicon can be written by hand or learned from
labelled texts, in any language with word delimiters. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from holdfast.functions.draws import random_bits
from holdfast.llm.expressions import whole_text, with_struct_fields
from holdfast.llm.kernels.batches import WorkerSingleton, per_row
from holdfast.llm.kernels.fuzzy_terms import (
    AbuseScorer,
    ContextWindow,
    TermAutomaton,
    distinct_words,
    known_ranks,
)
from holdfast.operators.skew import lookup_join
from holdfast.session import written_out

TOXICITY_THRESHOLD = 0.3

# English, German, French and Spanish cue words for reported or mentioned speech, and for direct address.
REPORTING_CUES = """
    said says saying wrote writes called calling labelled branded quote quoted quoting cited reported alleged word
    words term terms slur slurs insult insults sagte schrieb nannte genannt zitat wort begriff beleidigung dit écrit
    traité cité mot terme insulte dijo escribió llamó llamado citó palabra término insulto"""
ADDRESS_CUES = (
    "you your yourself youre dich dir dein deine bist tu toi vous tú usted eres"
)
DEFAULT_CONTEXT = ContextWindow(
    frozenset(REPORTING_CUES.split()), frozenset(ADDRESS_CUES.split())
)

# Default multiplier applied to a term's probability per edit; estimates from labelled texts override it.
CONFIDENCE_DECAY_PER_EDIT = 0.7

_HITS_TYPE = "array<struct<place: int, word: string, term: string, edits: int, quoted: boolean, chance: double>>"


def max_edit_distance(term: str) -> int:
    return min(2, len(term) // 4)


@dataclass(frozen=True)
class Lexicon:
    """A toxicity lexicon with fuzzy matching.

    ``chances`` maps each term to its probabilities, indexed by edit distance. ``innocent`` is an
    allowlist of benign words that resemble misspelled terms.
    """

    chances: Mapping[str, tuple[float, ...]]
    innocent: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, terms: Mapping[str, float], innocent: frozenset[str] = frozenset()
    ) -> Lexicon:
        """Build a lexicon from a hand-written mapping of lowercase terms to probabilities."""
        return cls(
            {
                term: _probabilities_by_edit_distance(term, probability, {})
                for term, probability in terms.items()
            },
            innocent,
        )

    def score(
        self, docs: DataFrame, context: ContextWindow = DEFAULT_CONTEXT
    ) -> DataFrame:
        """Add each text's ``score`` from 0 to 1 and its ``hits``, with zero-based word positions.

        Texts without hits, including null and empty ones, score 0. Repeating a term does not raise the score.
        If a word matches several terms with equal probability, the alphabetically last term is reported.
        """
        scorer = WorkerSingleton(
            docs.sparkSession, AbuseScorer, dict(self.chances), self.innocent, context
        )
        return with_struct_fields(
            docs,
            per_row(
                scorer.method("score"), f"score double, hits {_HITS_TYPE}", whole_text()
            ),
        )

    def filter(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        scored_df = self.score(docs.select("text", struct("*").alias("row")))
        return scored_df.filter(col("score") < threshold).select("row.*")


@dataclass(frozen=True)
class LexiconLearner:
    """Learns a lexicon from toxicity labels by fitting a noisy-OR model with expectation-maximisation.

    ``labelled_rows`` is the only limit on the training data: the fit samples that many labels, taking
    those with the lowest pseudo-random values, and uses every word of their texts. ``doubt`` is a
    smoothing pseudocount of clean texts added for every word, which suppresses words that merely
    co-occur with toxic terms.
    """

    labelled_rows: int = 100_000
    doubt: float = 2.0
    least_chance: float = 0.02
    iterations: int = 200

    def fit(self, docs: DataFrame, labels: DataFrame) -> Lexicon:
        """Fit a lexicon using ``labels`` with ``doc_id`` and ``toxic`` columns.

        Labels other than 0 and 1 are ignored, and 1 takes precedence if an id has both. Documents are
        deduplicated by id, keeping the one with the most distinct words. If there are no toxic
        examples, the lexicon is empty and scores every text 0.
        """
        examples_df = self._examples(docs, labels)
        num_texts, num_toxic = examples_df.agg(count("*"), F.sum("toxic")).first()
        if not num_toxic:
            return Lexicon({})
        occurrences_df = examples_df.select("toxic", explode("words").alias("word"))
        vocabulary_df = written_out(
            occurrences_df.groupBy("word").agg(
                count("*").alias("texts"), F.sum("toxic").alias("toxic")
            )
        )
        candidates = self._candidates(vocabulary_df, num_toxic / (num_texts + 1))
        words = candidates["word"].to_pylist()
        probabilities = self._explain(
            self._suspects(examples_df, words),
            candidates["texts"].to_numpy(),
            num_texts,
        )
        terms = {
            word: probability
            for word, probability in zip(words, probabilities.tolist())
            if probability >= self.least_chance
        }
        return self._with_misspellings(terms, vocabulary_df)

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels_df = (
            labels.filter(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sampled_df = valid_labels_df.orderBy(
            random_bits("toxicity", "doc_id"), "doc_id"
        ).limit(self.labelled_rows)
        labelled_df = lookup_join(
            docs.select("doc_id", "text"), sampled_df, ["doc_id"], self.labelled_rows
        )
        words = per_row(
            distinct_words, "array<string>", whole_text(), large_results=True
        )
        examples_df = written_out(
            labelled_df.select("doc_id", "toxic", words.alias("words"))
        )
        if examples_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
            return examples_df
        longest_word_list = F.max(
            struct(size("words"), sort_array("words").alias("words"))
        ).words
        return written_out(
            examples_df.groupBy("doc_id", "toxic").agg(longest_word_list.alias("words"))
        )

    def _candidates(self, vocabulary_df: DataFrame, base_rate: float) -> pa.Table:
        """Return words that occur in at least two toxic texts and whose toxic rate has a Wilson lower bound above ``base_rate``."""
        num_toxic = col("toxic")
        num_texts = col("texts")
        lower_bound = (
            num_toxic
            + 2
            - 2 * sqrt(num_toxic * (num_texts - num_toxic) / num_texts + 1)
        ) / (num_texts + 4)
        candidates_df = vocabulary_df.filter(
            (num_toxic >= 2) & (lower_bound > base_rate)
        )
        return candidates_df.toArrow().sort_by("word")

    def _suspects(
        self, examples_df: DataFrame, candidates: Sequence[str]
    ) -> pa.ListArray:
        """Return the indices of the candidate words that occur in each toxic text."""
        word_to_index = {word: index for index, word in enumerate(candidates)}
        candidate_indices = per_row(
            partial(known_ranks, ranks=word_to_index), "array<int>", col("words")
        ).alias("ranks")
        # Sort to fix the summation order, which keeps the floating-point results deterministic.
        indices_table = (
            examples_df.filter(col("toxic") == 1)
            .select("doc_id", candidate_indices)
            .toArrow()
            .sort_by("doc_id")
        )
        return indices_table["ranks"].combine_chunks()

    def _explain(
        self,
        candidates_per_text: pa.ListArray,
        doc_frequencies: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Estimate each candidate's probability by EM. A background rate accounts for toxic texts that no word explains."""
        text_indices = candidates_per_text.value_parent_indices().to_numpy()
        word_indices = candidates_per_text.values.to_numpy()
        probabilities = (
            np.bincount(word_indices, minlength=len(doc_frequencies))
            / (doc_frequencies + self.doubt)
            / 2
        )
        background_rate = len(candidates_per_text) / num_texts / 2
        for _ in range(self.iterations):
            log_p_clean = np.bincount(
                text_indices,
                np.log1p(-probabilities)[word_indices],
                len(candidates_per_text),
            ) + np.log1p(-background_rate)
            inverse_p_toxic = -1 / np.expm1(log_p_clean)
            probabilities = (
                probabilities
                * np.bincount(
                    word_indices, inverse_p_toxic[text_indices], len(doc_frequencies)
                )
                / (doc_frequencies + self.doubt)
            )
            background_rate *= inverse_p_toxic.sum() / (num_texts + self.doubt)
        return probabilities

    def _with_misspellings(
        self, terms: Mapping[str, float], vocabulary_df: DataFrame
    ) -> Lexicon:
        """Build the lexicon, weighting each term's misspellings by the share of its fuzzy matches seen only in toxic texts."""
        automaton = WorkerSingleton(
            vocabulary_df.sparkSession,
            TermAutomaton,
            {term: max_edit_distance(term) for term in terms},
        )
        matches = per_row(
            automaton.method("matches"),
            "array<struct<term: string, edits: int>>",
            col("word"),
        )
        annotated_df = with_struct_fields(
            vocabulary_df, struct(matches.alias("matches"))
        )
        matched_df = written_out(annotated_df.filter(size("matches") > 0))
        inexact_df = matched_df.filter(array_min("matches.edits") > 0)
        is_benign = col("toxic") < col("texts")

        by_term = inexact_df.select("toxic", "texts", inline("matches")).groupBy(
            "term", "edits"
        )
        toxic_only_rate = (
            count_if(~is_benign) + F.pow(lit(CONFIDENCE_DECAY_PER_EDIT), "edits")
        ) / (count("*") + 1)
        confidence = {
            (term, edits): value
            for term, edits, value in by_term.agg(toxic_only_rate).collect()
        }
        probabilities = {
            term: _probabilities_by_edit_distance(term, probability, confidence)
            for term, probability in terms.items()
        }

        # A match that recurs only in toxic texts is treated as a spelling variant and inherits its term's probability.
        variants_df = matched_df.filter(~is_benign & (col("texts") >= 2))
        for variant in variants_df.collect():
            inherited_probability = (
                max(terms[term] for term, _ in variant.matches)
                * variant.texts
                / (variant.texts + self.doubt)
            )
            exact_probability, *fuzzy_probabilities = probabilities.get(
                variant.word, [0.0]
            )
            probabilities[variant.word] = (
                max(exact_probability, inherited_probability),
                *fuzzy_probabilities,
            )
        allowlist = inexact_df.filter(is_benign).select("word").toArrow()
        return Lexicon(probabilities, frozenset(allowlist["word"].to_pylist()))


def _probabilities_by_edit_distance(
    term: str, probability: float, confidence: Mapping[tuple[str, int], float]
) -> tuple[float, ...]:
    return tuple(
        probability * confidence.get((term, edits), CONFIDENCE_DECAY_PER_EDIT**edits)
        for edits in range(max_edit_distance(term) + 1)
    )
