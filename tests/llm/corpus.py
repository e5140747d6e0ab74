"""Small test corpora for the text operators. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.sources.tables import table_path
from tests.support import get_data_dir, create_df, get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "one two",
    "one two",
    "  Leading, trailing and   inner   spaces  ",
    "It's what they'd've said: I'M 42nd, we'll see.\r\n\r\n  Next\x0bline\x0c\x1c\x85end ",
    "naïve café ÉCOLE İstanbul K ß 漢字かな 🙂👩‍👩‍👧     x　 y  ",
    "nul\x00byte <|endoftext|> $1 \\ <b> a|b",
    "a" * 5_000,
    " " * 300 + "x",
    "ab " * 2_000,
]


def random_words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(num_words: int, seed: int = 0) -> str:
    return " ".join(random_words(num_words, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def load_sample_texts() -> list[str]:
    return pq.read_table(table_path(get_data_dir("sf0.001"), "documents"))[
        "text"
    ].to_pylist()


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, plus one whose name requires quoting."""
    return df.select("*", *[lit("decoy").alias(name) for name in (*names, "odd.name")])


def write_documents(docs: DataFrame, data_dir: Path) -> str:
    docs.write.parquet(table_path(str(data_dir), "documents"))
    return str(data_dir)


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node_name in get_query_plan(df)
        for node_name in ("EvalPython", "InArrow", "InPandas")
    )
