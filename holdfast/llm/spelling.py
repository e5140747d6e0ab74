"""Group rare spellings in a corpus under frequent words at edit distance 1."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from holdfast.llm.expressions import whole_text
from holdfast.llm.gram_index import GramIndex
from holdfast.operators.skew import salted_join
from holdfast.session import written_out

# ASCII letters and the upper half of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, and duplicate input rows are not deduplicated.
    """
    pattern = lit(f"{LETTER_PATTERN}{{{min_length},}}+")
    words_df = docs.select(
        "doc_id", explode(regexp_extract_all(whole_text(), pattern, 0)).alias("word")
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return words_df.withColumn("word", lowercased)


@dataclass(frozen=True)
class SpellingVariants:
    """Maps a word to its most frequent neighbour, if that neighbour is at least ``dominance`` times as frequent.

    Only words with at least ``least_length`` letters and ``least_count`` occurrences are considered.
    Two words are neighbours if they differ by one insertion, deletion or substitution.
    """

    least_length: int = 7
    least_count: int = 2
    dominance: int = 10
    index: GramIndex = GramIndex()

    def __post_init__(self) -> None:
        if self.dominance < 2 or self.least_length < self.index.least_length:
            raise ValueError(
                f"dominance must be 2 or more, and least_length {self.index.least_length} or more"
            )

    def group(self, occurrences_df: DataFrame) -> DataFrame:
        """Return each word's ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, given one row per ``word`` occurrence.

        ``form`` is the word it is a variant of, or null. Frequency ties are broken by code point order.
        ``root`` is the end of the chain of forms, or the word itself if it has no form. Null words are
        ignored, long words are compared without truncation, and empty input produces empty output.
        """
        counts_df = (
            occurrences_df.filter(length("word") >= self.least_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        words_df = written_out(counts_df.filter(col("n") >= self.least_count))

        symmetric_pairs = [
            struct(
                col(word_col).alias("word"),
                struct(
                    (-col(count_col)).alias("rank"), col(neighbour_col).alias("form")
                ),
            )
            for word_col, neighbour_col, count_col in (
                ("word", "other", "other_n"),
                ("other", "word", "n"),
            )
        ]
        neighbours_df = self.index.near_pairs(words_df).select(
            inline(array(*symmetric_pairs)).alias("word", "near")
        )
        word_stats = words_df.unionByName(
            neighbours_df, allowMissingColumns=True
        ).groupBy("word")
        word_stats = word_stats.agg(
            F.max("n").alias("n"),
            count("near").alias("n_near"),
            F.min("near").alias("near"),
        )
        form = when(-col("near.rank") >= self.dominance * col("n"), col("near"))
        forms_df = word_stats.select(
            "word",
            form["form"].alias("form"),
            "n",
            "n_near",
            (-form["rank"]).alias("form_n"),
        )
        return _with_canonical_form(written_out(forms_df)).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )


def _with_canonical_form(words_df: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    pointers_df = words_df.dropna(subset="form").select(
        "word", col("form").alias("root")
    )
    while True:
        joined_df = written_out(
            salted_join(
                pointers_df, pointers_df.toDF("root", "further"), ["root"], "left"
            )
        )
        if joined_df.dropna(subset="further").isEmpty():
            return words_df.join(pointers_df, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
        pointers_df = joined_df.select(
            "word", coalesce("further", "root").alias("root")
        )
