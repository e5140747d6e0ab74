"""Byte-level BPE encoding, decoding and exact incremental re-encoding, as column functions.

Null text is treated as empty and has no token ids. Special-token strings are encoded as ordinary text.
Runtime is linear in the text length, even for a single very long word, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, greatest, lit

from holdfast.llm.expressions import whole_text
from holdfast.llm.kernels.batches import WorkerSingleton, per_row, per_slice
from holdfast.llm.kernels.prefix_bpe import PrefixEncoder
from holdfast.llm.tables import read_ranks

_TOKEN_IDS_TYPE = "array<int>"


class BytePairCodec:
    """BPE encoder and decoder for one vocabulary file.

    Store texts that will change together with their ``prefix_table``: ``append`` and ``edit``
    then re-encode only the span between the change and the next whitespace.
    """

    def __init__(self, spark: SparkSession, vocab_path: str | Path):
        self._encoder = WorkerSingleton(spark, PrefixEncoder, read_ranks(vocab_path))

    def encode(self, text: Column) -> Column:
        return self._call(per_slice, "encode", _TOKEN_IDS_TYPE, whole_text(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. Return empty bytes for a null array, and null if any id is null or unknown."""
        return self._call(per_slice, "decode", "binary", _ids_or_empty(token_ids))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode a text in one pass, returning a struct of its ``ids`` and the ``decoded`` bytes."""
        return self._call(
            per_slice,
            "round_trip",
            f"ids {_TOKEN_IDS_TYPE}, decoded binary",
            whole_text(text),
        )

    def prefix_table(self, text: Column) -> Column:
        """Return, for each byte, the last token in the encoding of its pre-tokenized piece up to that byte."""
        return self.append(lit(""), lit(None), text)

    def ids_of(self, prefix_table: Column) -> Column:
        return self._call(
            per_row, "ids_of", _TOKEN_IDS_TYPE, _ids_or_empty(prefix_table)
        )

    def append(self, text: Column, prefix_table: Column, suffix: Column) -> Column:
        """Return the updated prefix table after appending ``suffix`` to ``text``."""
        return self.edit(text, prefix_table, F.length(whole_text(text)), lit(0), suffix)

    def edit(
        self,
        text: Column,
        prefix_table: Column,
        start: Column,
        length: Column,
        replacement: Column,
    ) -> Column:
        """Return the prefix table after replacing ``length`` characters at zero-based ``start`` with ``replacement``.

        A null or negative ``start`` or ``length`` is treated as 0, and the range is clamped to the end of the text.
        """
        span = [greatest(value.cast("bigint"), lit(0)) for value in (start, length)]
        return self._call(
            per_row,
            "edit",
            _TOKEN_IDS_TYPE,
            whole_text(text),
            _ids_or_empty(prefix_table),
            *span,
            whole_text(replacement),
        )

    def _call(
        self,
        apply_udf: Callable[..., Column],
        method_name: str,
        return_type: str,
        *args: Column,
    ) -> Column:
        return apply_udf(
            self._encoder.method(method_name), return_type, *args, large_results=True
        )


def _ids_or_empty(token_ids: Column) -> Column:
    return coalesce(token_ids.cast(_TOKEN_IDS_TYPE), array().cast(_TOKEN_IDS_TYPE))
