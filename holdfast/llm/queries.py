"""Predefined corpus jobs. Each takes a Spark session and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_set,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from holdfast.llm import quality_rules as rules
from holdfast.llm.byte_pairs import BytePairCodec
from holdfast.llm.expressions import with_struct_fields
from holdfast.llm.fingerprints import format_fingerprint, compare_with_next
from holdfast.llm.importance import ImportanceSampler
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.license_signatures import SIGNATURES, Signature
from holdfast.llm.licenses import find_licenses, summarize_licenses
from holdfast.llm.near_duplicates import NearDuplicateDetector
from holdfast.llm.packing import pack_by_retrieval
from holdfast.llm.quality import RuleCascade
from holdfast.llm.quotations import format_chats
from holdfast.llm.sharding import assign_kd_shards
from holdfast.llm.spelling import SpellingVariants, extract_words
from holdfast.llm.tables import read_table, resolve_vocabulary_path
from holdfast.llm.token_counts import read_piece_scores, with_token_counts
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, LexiconLearner

# The license report counts every occurrence of these phrases, even when another match overrides it.
BASE_PHRASES = (
    Signature("mit", "license", "under the mit license"),
    Signature("apache-2", "apache", "apache license version 2"),
    Signature("cc-by-nc", "cc", "cc by nc"),
)


def chats_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each conversation's messages by reply, strip quoted text, and format them as training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of its base phrase matches."""
    matches = find_licenses(
        read_table(spark, data_dir, "documents"), [*BASE_PHRASES, *SIGNATURES]
    )
    is_base = col("rule") < len(BASE_PHRASES)
    base_start = when(is_base, col("first_word")).cast("bigint")
    summary = summarize_licenses(
        matches,
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        sort_array(collect_set(when(is_base, col("label")))).alias("base_labels"),
    )
    return summary.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        array_join("base_labels", ",").alias("base_labels"),
        array_join(sort_array(array_union("base_labels", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def metadata_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, partitioned by language, source and length."""
    sharded = assign_kd_shards(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        shards=shards,
    )
    # Byte-balanced sharding cannot predict a document's shard after a shard is added, so grown_shard is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded bytes."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return with_struct_fields(
        read_table(spark, data_dir, "documents"), codec.round_trip(col("text"))
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out for lexicon evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def learned_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    return LexiconLearner().fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = learned_lexicon(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token counts and log probability under a unigram model over a public vocabulary."""
    scores = read_piece_scores(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    token_counts = with_token_counts(read_table(spark, data_dir, "documents"), scores)
    return token_counts.select(
        "doc_id", "lang", "source", "n_pre_tokens", "n_tokens", "log_probability"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_by_retrieval(
        docs, resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece after packing related documents together."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    report_measures = [
        rules.N_WORDS,
        rules.WORD_CHARS,
        rules.N_SYMBOLS,
        rules.N_DUP_LINES,
        rules.N_REPEAT_WORDS,
    ]
    n_words = col(rules.N_WORDS.name)
    n_repeat_words = col(rules.N_REPEAT_WORDS.name)
    base_failed = rules.TOO_SHORT.formula(n_words) | rules.REPETITIVE.formula(
        n_repeat_words, n_words
    )
    evaluated = RuleCascade.fit(docs).judge(docs, report_measures)
    return evaluated.select(
        "doc_id",
        *[measure.name for measure in report_measures],
        base_failed.alias("base_failed"),
        "kept",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its containment in the next document."""
    compared = compare_with_next(read_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id", format_fingerprint(col("chunks")).alias("fingerprint"), "near_next"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the one to keep in each group."""
    return NearDuplicateDetector(shingle_words=4).groups(
        read_table(spark, data_dir, "documents")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts, and rank the 25% sampled by that weight."""
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return (
        ImportanceSampler()
        .draw(docs, target)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 85% on four-word shingles."""
    return JaccardJoin(shingle_words=4, percent=85).components(
        read_table(spark, data_dir, "documents")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word to a much more frequent spelling at edit distance 1, if one exists."""
    variants = SpellingVariants()
    return variants.group(
        extract_words(read_table(spark, data_dir, "documents"), variants.least_length)
    )
