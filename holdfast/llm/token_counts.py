"""Count tokens under a unigram model (Kudo, 2018) without materializing the token lists."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide
from sentencepiece import SentencePieceProcessor

from holdfast.llm.expressions import whole_text, with_struct_fields
from holdfast.llm.kernels.batches import WorkerSingleton, per_row
from holdfast.llm.kernels.unigram_trie import ForwardTrie

UNKNOWN_PENALTY = 10.0


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log probabilities.

    A BPE model stores ranks instead of probabilities, so its pieces are scored using Zipf's law.
    Token counts then reflect the best unigram segmentation into those pieces, not the BPE merges.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_number = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_number) for rank, piece in enumerate(scores, 1)
    }


def with_token_counts(
    docs: DataFrame, scores: Mapping[str, float], max_trie_nodes: int = 600_000
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each text's best segmentation.

    A pre-token is a word with its leading spaces, or a line feed; each text has an implicit leading
    space. An out-of-vocabulary character falls back to one token per UTF-8 byte. Ties between
    segmentations go to the one with the longest final piece. Null and empty texts get zeros.
    ``max_trie_nodes`` caps each worker's trie regardless of text or word length, and does not affect the result.
    """
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    trie = WorkerSingleton(
        docs.sparkSession, ForwardTrie, dict(scores), unknown_score, max_trie_nodes
    )
    result_schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return with_struct_fields(
        docs, per_row(trie.method("count"), result_schema, whole_text())
    )


def aggregate_token_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the document count, token count and fertility (tokens per pre-token) of each group."""
    return counts_df.groupBy(*by).agg(
        count("*").alias("n_documents"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("n_tokens"),
        try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias("fertility"),
    )
