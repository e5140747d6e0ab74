"""Schemas and readers for the corpus tables and public vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.kernels.vocabulary import parse_ranks
from holdfast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR``. Only the driver reads the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping of a byte-level BPE from a ``.tiktoken`` or ``tokenizers`` JSON file."""
    return parse_ranks(str(path), Path(path).read_bytes())
