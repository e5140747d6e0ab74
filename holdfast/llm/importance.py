"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Each text is tokenized once and stored as a histogram of hashed word n-grams. Summing the histograms
of a corpus gives its n-gram model. A document's weight is the mean log ratio of the two models over
its features. Adding Gumbel noise and taking the top scores samples without replacement.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from holdfast.llm.expressions import whole_text
from holdfast.llm.kernels.batches import WorkerSingleton, per_slice
from holdfast.llm.kernels.word_windows import (
    WordNgramHasher,
    bucket_totals,
    summed_gains,
)
from holdfast.operators.ordering import with_global_row_number
from holdfast.session import written_out

# Log ratios, weights and noise are fixed-point integers (thousandths), so sums are order-independent.
_SCALE = 1_000
_HISTOGRAM_SCHEMA = "n_words bigint, buckets array<int>, counts array<int>"


@dataclass(frozen=True)
class ImportanceSampler:
    """Samples ``percent`` of the documents with at least ``least_words`` words, favouring those like the target.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Features are all n-grams of up to ``longest_run`` words, hashed into ``buckets``.
    """

    percent: int = 25
    least_words: int = 20
    longest_run: int = 2
    buckets: int = 10_000
    seed: int = 7

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the output of ``weigh`` with a noisy ``score`` and, for sampled rows, a 1-based ``rank``.

        Ties are broken by ascending ``doc_id``, nulls first. A null id gets the same noise as an empty
        one. Duplicate rows are ranked separately, so the cutoff may fall between them.
        """
        scored_df = written_out(
            self.weigh(docs, target).withColumn("score", col("weight") + self._noise())
        )
        is_eligible = col("n_words") >= self.least_words
        eligible_df = scored_df.filter(is_eligible).withColumn(
            "copy", monotonically_increasing_id()
        )
        ranked_df = with_global_row_number(
            eligible_df, [desc("score"), "doc_id", "n_features", "copy"], "rank"
        ).drop("copy")
        rank = when(
            col("rank") <= eligible_df.count() * self.percent // 100, col("rank")
        )
        return ranked_df.withColumn("rank", rank).unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        )

    def select(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows whose id was sampled, with all their columns. Rows with a null id are never selected."""
        sampled_ids_df = self.draw(docs, target).dropna(subset="rank").select("doc_id")
        return docs.join(
            sampled_ids_df, docs["doc_id"] == sampled_ids_df["doc_id"], "semi"
        )

    def weigh(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (its floored mean log ratio).

        A null or wordless text has no features and a weight of 0. Long texts are tokenized in blocks.
        An empty target is treated as the uniform distribution. Empty input gives empty output.
        """
        hasher = WorkerSingleton(
            docs.sparkSession, WordNgramHasher, self.longest_run, self.buckets
        )
        histogram = per_slice(
            hasher.method("histograms"), _HISTOGRAM_SCHEMA, whole_text()
        ).alias("histogram")
        histograms_df = written_out(
            docs.select(col("doc_id").cast("bigint"), histogram).select(
                "doc_id", "histogram.*"
            )
        )
        log_ratios = self._gains(
            self._totals(histograms_df),
            self._totals(target.select(histogram).select("histogram.*")),
        )

        ngram_counts = [
            greatest(col("n_words") - offset, lit(0))
            for offset in range(self.longest_run)
        ]
        log_ratio_sum = per_slice(
            partial(summed_gains, log_ratios), "bigint", col("buckets"), col("counts")
        )
        sums_df = histograms_df.select(
            "doc_id",
            "n_words",
            sum(ngram_counts).alias("n_features"),
            log_ratio_sum.alias("gain"),
        )
        floored_mean = expr("(gain - pmod(gain, n_features)) div n_features")
        return sums_df.withColumn(
            "weight", when(col("n_features") > 0, floored_mean).otherwise(0)
        ).drop("gain")

    def _totals(self, histograms_df: DataFrame) -> list[int]:
        """Count a corpus's features per bucket. Collects one row per bucket to the driver."""
        sum_by_bucket = partial(bucket_totals, buckets=self.buckets)
        subtotals_df = histograms_df.select("buckets", "counts").mapInArrow(
            sum_by_bucket, "bucket bigint, features bigint"
        )
        totals = dict(subtotals_df.groupBy("bucket").sum("features").collect())
        return [totals.get(bucket, 0) for bucket in range(self.buckets)]

    def _gains(self, source_counts: list[int], target_counts: list[int]) -> np.ndarray:
        """Compute the log ratio of the target model to the source model per bucket, with add-one smoothing."""
        source_size = float(sum(source_counts) + self.buckets)
        target_size = float(sum(target_counts) + self.buckets)
        ratios = (
            (tgt + 1) * source_size / ((src + 1) * target_size)
            for src, tgt in zip(source_counts, target_counts)
        )
        return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])

    def _noise(self) -> Column:
        """Return standard Gumbel noise determined only by the seed and ``doc_id``."""
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return floor(-_SCALE * log(-log(uniform)))
