"""Find all word pairs at edit distance one using a variable-length gram index (Li, Wang and Yang, 2007).

Only frequent grams are extended, which keeps the posting lists short and few. A single edit cannot
affect both the first and the last gram of a word, so matching words share one of the two, called
the anchor. The index is sharded by word length and anchor, and the words of a hot anchor are
salted across several shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    left,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.expressions import with_struct_fields
from holdfast.llm.kernels.batches import WorkerSingleton, per_row
from holdfast.llm.kernels.variable_grams import END, START, GramDictionary, near_words
from holdfast.operators.skew import lookup_join
from holdfast.session import written_out

_ANCHOR_COLUMNS = ["length", "side", "anchor"]


@dataclass(frozen=True)
class GramIndex:
    """An index of grams from ``shortest`` to ``longest`` characters long, including word boundary markers.

    A gram is frequent if it accounts for more than ``1 / rarity`` of the grams of its length, so the
    dictionary holds fewer than ``rarity`` grams per length. ``shard_words`` bounds the size of a task.
    None of these settings affects the result.
    """

    shortest: int = 2
    longest: int = 4
    rarity: int = 4_096
    shard_words: int = 30_000

    @property
    def least_length(self) -> int:
        """The minimum word length at which a single edit cannot affect both the first and the last gram."""
        return 2 * self.longest - 1

    def dictionary(self, words: DataFrame) -> GramDictionary:
        """Build a trie of the grams of all words, pruned by frequency."""
        letters_df = words.select(
            split(concat(lit(START), "word", lit(END)), "").alias("letters")
        )
        positions = sequence(lit(1), F.size("letters"))
        paths = transform(
            positions,
            lambda pos: array_join(F.slice("letters", pos, self.longest - 1), ""),
        )
        path_counts_df = (
            letters_df.select(explode(paths).alias("path")).groupBy("path").count()
        )
        gram_sizes = lit(list(range(self.shortest, self.longest))).cast("array<int>")
        nodes_df = path_counts_df.withColumn("size", explode(gram_sizes)).filter(
            length("path") >= col("size")
        )
        grams_df = written_out(
            nodes_df.groupBy(left("path", "size").alias("gram")).agg(
                F.sum("count").alias("count")
            )
        )
        totals_by_length = dict(grams_df.groupBy(length("gram")).sum("count").collect())
        total = lit([totals_by_length.get(size, 0) for size in range(self.longest)])[
            length("gram")
        ]
        frequent_grams = (
            grams_df.filter(col("count") * self.rarity > total).select("gram").collect()
        )
        return GramDictionary(
            self.shortest, frozenset(gram for (gram,) in frequent_grams)
        )

    def near_pairs(self, words: DataFrame) -> DataFrame:
        """Return each pair of words at edit distance one once, as ``word``, ``n``, ``other`` and ``other_n``.

        The input must hold distinct ``word`` and ``n`` rows, with words of at least ``least_length`` characters.
        """
        trie = self.dictionary(words)
        decompose = WorkerSingleton(
            words.sparkSession, GramDictionary, trie.shortest, trie.frequent
        ).method("decompose")
        grams_df = with_struct_fields(
            words,
            per_row(decompose, "lengths binary, anchors array<string>", col("word")),
        )
        anchor_hashes = transform("anchors", lambda gram: xxhash64(gram))
        anchors_df = written_out(grams_df).select(
            "word", "n", "lengths", posexplode(anchor_hashes).alias("side", "anchor")
        )
        # A null shift marks an index entry. Shifts 0 and 1 query words of the same length and one character shorter.
        entries_df = anchors_df.withColumn(
            "shift", explode(array(lit(None), lit(0), lit(1)))
        )
        entries_df = entries_df.withColumn(
            "length", length("word") - coalesce("shift", lit(0))
        )

        layout_df = written_out(self._layout(entries_df))
        is_indexed = col("shift").isNull()
        sharded_df = (
            lookup_join(entries_df, layout_df, _ANCHOR_COLUMNS, layout_df.count())
            .withColumn("index_piece", explode(_pieces(is_indexed, "index_pieces")))
            .withColumn("query_piece", explode(_pieces(~is_indexed, "query_pieces")))
            .select(
                *entries_df.columns,
                (col("first_shard") + col("index_piece")).alias("shard"),
                "query_piece",
            )
        )
        shards = sharded_df.groupBy("length", "side", "shard", "query_piece")
        return shards.applyInArrow(
            near_words, "word string, n bigint, other string, other_n bigint"
        ).distinct()

    def _layout(self, entries_df: DataFrame) -> DataFrame:
        """Assign anchors to shards by cumulative size, so small anchors share a shard and hot ones span several."""
        num_indexed = col("indexed")
        num_queries = col("queries")
        sizes_df = entries_df.groupBy(*_ANCHOR_COLUMNS).agg(
            count_if(col("shift").isNull()).alias("indexed"),
            count("shift").alias("queries"),
        )
        offset = (
            F.sum(num_queries).over(
                Window.partitionBy("length", "side").orderBy("anchor")
            )
            - num_queries
        )
        return sizes_df.filter((num_indexed > 0) & (num_queries > 1)).select(
            *_ANCHOR_COLUMNS,
            floor(offset / self.shard_words).alias("first_shard"),
            ceil(num_indexed / self.shard_words).alias("index_pieces"),
            ceil(num_queries / self.shard_words).alias("query_pieces"),
        )


def _pieces(is_salted: Column, count_col: str) -> Column:
    """Return one hash-based salt for a word on the salted side, or all salts for a word on the replicated side."""
    own_salt = array(pmod(xxhash64("word"), count_col))
    all_salts = sequence(lit(0), col(count_col) - 1)
    return when(is_salted, own_salt).otherwise(all_salts)
