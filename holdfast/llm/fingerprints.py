"""Shift-resistant text fingerprints based on content-defined chunking.

Chunk boundaries depend only on the bytes just before them, so an insertion, deletion or move
changes only the surrounding chunks and leaves the rest intact.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    size,
    transform,
    try_divide,
)

from holdfast.llm.adjacent import with_next_row
from holdfast.llm.expressions import array_sum, whole_text
from holdfast.llm.kernels.batches import per_row
from holdfast.llm.kernels.gear import LENGTH_MASK, chunk_digests


def fingerprint(text: Column, normal_bytes: int = 64) -> Column:
    """Return the sorted set of a text's chunks, each encoded as one integer packing its digest and length.

    Chunks are about ``normal_bytes`` long. Case and the amount of whitespace are ignored, and
    repeated chunks are deduplicated. Null, empty and blank texts have an empty fingerprint.
    """
    if not 4 <= normal_bytes <= LENGTH_MASK // 4:
        raise ValueError(f"normal_bytes must be from 4 to {LENGTH_MASK // 4}")
    return per_row(
        partial(chunk_digests, normal_bytes=normal_bytes),
        "array<bigint>",
        whole_text(text),
    )


def count_covered_bytes(chunks: Column) -> Column:
    return array_sum(transform(chunks, lambda chunk: chunk.bitwiseAND(LENGTH_MASK)))


def containment(chunks: Column, other_chunks: Column) -> Column:
    """Return the fraction of the bytes in ``chunks`` that belong to chunks also in ``other_chunks``.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    ratio = try_divide(
        count_covered_bytes(array_intersect(chunks, other_chunks)),
        count_covered_bytes(chunks),
    )
    return coalesce(ratio, (size(other_chunks) == 0).cast("double"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``chunks`` for each row and the next, with their containment as ``near_next``.

    In a crawl or an edit history, this measures how much of a document is retained in its successor.
    See ``with_next_row`` for how ties, null ids and the last row are handled.
    """
    fingerprints_df = docs.select(
        "doc_id", whole_text().alias("text"), fingerprint(col("text")).alias("chunks")
    )
    pairs_df = with_next_row(fingerprints_df, "text", "chunks")
    return pairs_df.withColumn(
        "near_next", containment(col("chunks"), col("next_chunks"))
    )


def format_fingerprint(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return array_join(transform(chunks, lambda chunk: F.hex(chunk)), " ")
