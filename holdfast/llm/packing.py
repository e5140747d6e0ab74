"""Retrieval-based packing of documents into training sequences, grouping those with shared vocabulary.

Each text is tokenised once. A long document fills whole windows on its own, so only its remainder needs
packing. Each round samples unused documents as seeds, which retrieve unused neighbours from the inverted
index and claim the best matches until their windows are full. When seeds compete for a document, the
fullest window has priority. A seed with capacity left searches again with more query terms.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, closing
from functools import partial, reduce
from itertools import count
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from holdfast.functions.draws import random_fraction
from holdfast.functions.numbers import sum_if
from holdfast.llm.expressions import let, whole_text
from holdfast.llm.kernels.batches import WorkerSingleton
from holdfast.llm.kernels.byte_tokens import CachingTokenizer
from holdfast.llm.kernels.windows import (
    ENCODED_SCHEMA,
    ID_BYTES,
    PROFILE_SCHEMA,
    encode_documents,
    profile_documents,
)
from holdfast.llm.retrieval import ShrinkingPostings, TermIndex, for_scanning
from holdfast.llm.row_numbers import with_row_number
from holdfast.operators.ordering import OrderedRows, Span, total
from holdfast.session import session_setting, written_out

# Sample enough seeds for their free capacity to cover this fraction of the unused tokens.
_TARGET_DEMAND_RATIO = 0.4
# Stop after the first round that places at most this fraction of the remainder tokens.
_MIN_PROGRESS = 0.01
# Pool rows hold only a few numbers, so a task needs this many to amortise its startup cost.
_POOL_ROWS_PER_TASK = 50_000
# Pool postings per shuffle partition. Only the posting lists that are actually read get shuffled.
_POSTINGS_PER_PARTITION = 5_000_000
# Keep Arrow batches small: several off-heap copies of each are held during transfer to Python.
_BATCH_BYTES = 2**21
# Spark's default read batch has thousands of rows, which for whole documents far exceeds the CPU caches.
_ROWS_PER_READ = 256
# Larger Parquet pages are allocated in dedicated heap regions, which the JVM is slow to garbage collect.
_PAGE_BYTES = 2**18
# A document's token ids are stored as one binary value, which Spark limits to 2 GiB.
_MAX_TOKENS = 2**31 // ID_BYTES


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: str | Path,
    window: int = 1024,
    end_id: int = 0,
    **index_sizes: int,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly one piece.
    A piece has a ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its ``sequence_id`` and ``offset``
    in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers. Leftover documents and partial
    windows are concatenated after the search, so all but one sequence are full. Sequence ids are not contiguous.

    A null or empty text encodes to just ``end_id``, and a long text spans several sequences. Every row is
    packed, even if its id is null or duplicated. Score ties are broken by a hash of the two documents,
    so the result is independent of input order and partitioning. Empty input yields no pieces.
    """
    is_small_id = col("doc_id").between(0, 2**62 // _MAX_TOKENS * window)
    texts = with_row_number(
        docs.select(col("doc_id").cast("bigint"), whole_text().alias("text")),
        is_small_id,
    )
    spark = docs.sparkSession
    tokenizer = WorkerSingleton(
        spark, CachingTokenizer.of_file, str(vocabulary), Path(vocabulary).read_bytes()
    )
    with (
        session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
        ),
        session_setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", str(_ROWS_PER_READ)
        ),
        session_setting(spark, "parquet.compression.codec.zstd.level", "1"),
        session_setting(spark, "parquet.page.size", str(_PAGE_BYTES)),
    ):
        encode = partial(
            encode_documents, tokenizer=tokenizer, window=window, end_id=end_id
        )
        encoded = written_out(
            texts.mapInArrow(encode, ENCODED_SCHEMA), compression="zstd"
        )
        corpus_stats = encoded.agg(
            F.sum(col("doc_tokens") % window), F.max("doc_tokens"), F.sum("terms")
        )
        remainder_tokens, max_doc_tokens, total_terms = corpus_stats.fillna(0).first()
        index = TermIndex.of_counted(for_scanning(encoded, total_terms), **index_sizes)
        remainders = encoded.withColumn(
            "tokens", (col("doc_tokens") % window).cast("int")
        ).filter(col("tokens") > 0)
        term_counts = for_scanning(
            remainders.select("row", "tokens", "counted"), total_terms
        )
        profiles = written_out(
            term_counts.mapInArrow(
                partial(profile_documents, bm25=index.bm25), PROFILE_SCHEMA
            )
        )
        claims = _run_packing_rounds(
            profiles, term_counts, remainder_tokens, index, window
        )
    shared_pieces = _build_shared_window_pieces(
        _lay_out_remainders(profiles, claims, window), remainders, window
    )
    return shared_pieces.unionByName(
        _build_full_window_pieces(
            encoded, window, remainder_tokens // window + 1, max_doc_tokens // window
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with the ``doc_ids`` and ``offsets`` needed for attention masks."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _run_packing_rounds(
    profiles: DataFrame,
    term_counts: DataFrame,
    remainder_tokens: int,
    index: TermIndex,
    window: int,
) -> DataFrame:
    """Run retrieval and allocation rounds until progress stalls, and return all claims.

    In the pool, ``tokens`` counts an unused document's unplaced tokens, or the tokens in an open seed's window.
    """
    pool = profiles.select("row", "tokens", lit(False).alias("is_open"), "terms")
    claims = []
    pool_sizes = _compute_pool_sizes(pool, window)
    with closing(
        ShrinkingPostings(index, term_counts, pool_sizes.postings)
    ) as postings:
        for round_num in count():
            with _scoped_shuffle_partitions(pool.sparkSession, pool_sizes):
                pool = pool.coalesce(pool_sizes.documents // _POOL_ROWS_PER_TASK + 1)
                neighbours = _retrieve_seed_neighbours(
                    pool, pool_sizes, postings, profiles, index, window, round_num
                )
                claims.append(
                    written_out(_allocate_tokens(neighbours)).withColumn(
                        "turn", lit(round_num)
                    )
                )
                if (
                    claims[-1].agg(F.sum("length")).fillna(0).first()[0]
                    <= _MIN_PROGRESS * remainder_tokens
                ):
                    return reduce(DataFrame.union, claims)
                pool = written_out(
                    _apply_claims(claims[-1], pool, window), compression="zstd"
                )
            pool_sizes = _compute_pool_sizes(pool, window)


def _scoped_shuffle_partitions(
    spark: SparkSession, pool_sizes: Row
) -> AbstractContextManager[None]:
    """Temporarily reduce shuffle partitions for a small pool, since every task writes one file per partition."""
    conf_key = "spark.sql.shuffle.partitions"
    needed_partitions = (
        pool_sizes.documents // _POOL_ROWS_PER_TASK
        + pool_sizes.postings // _POSTINGS_PER_PARTITION
    )
    num_partitions = min(
        max(needed_partitions, spark.sparkContext.defaultParallelism),
        int(spark.conf.get(conf_key)),
    )
    return session_setting(spark, conf_key, str(num_partitions))


def _retrieve_seed_neighbours(
    pool: DataFrame,
    pool_sizes: Row,
    postings: ShrinkingPostings,
    profiles: DataFrame,
    index: TermIndex,
    window: int,
    round_num: int,
) -> DataFrame:
    """Sample this round's seeds and search the index for their neighbours."""
    seed_fraction = _compute_seed_fraction(pool_sizes)
    is_seed = col("is_open") | (
        random_fraction("seed", "row", seed=round_num) < seed_fraction
    )
    size = when(is_seed, window - col("tokens")).otherwise(col("tokens"))
    roles = pool.select("row", is_seed.alias("is_seed"), size.alias("size"))
    num_unused = round(pool_sizes.unused * (1 - seed_fraction))
    pool_postings = postings.covering(pool, pool_sizes.documents, pool_sizes.postings)
    role_postings = index.with_postings(
        roles, pool_postings, pool_sizes.documents, num_unused, round_num, profiles
    )
    return index.search(role_postings, pool_sizes.postings, num_unused, round_num)


def _compute_pool_sizes(pool: DataFrame, window: int) -> Row:
    is_open = col("is_open")
    tokens = col("tokens")
    pool_sizes = pool.agg(
        count_if(~is_open).alias("unused"),
        sum_if(is_open, window - tokens).alias("open_room"),
        sum_if(~is_open, window - tokens).alias("unused_room"),
        sum_if(~is_open, tokens).alias("unused_tokens"),
        F.sum("terms").alias("postings"),
        F.count("*").alias("documents"),
    )
    return pool_sizes.fillna(0).first()


def _compute_seed_fraction(pool_sizes: Row) -> float:
    """Return the fraction of unused documents that must become seeds to reach the target free capacity."""
    target_capacity = _TARGET_DEMAND_RATIO * pool_sizes.unused_tokens
    return max(target_capacity - pool_sizes.open_room, 0) / max(
        target_capacity + pool_sizes.unused_room, 1
    )


def _allocate_tokens(neighbours: DataFrame) -> DataFrame:
    """Allocate ``length`` tokens of a document to each seed, starting ``left`` tokens before the document's end."""
    requested = least("tokens", "room")
    fullest_first = Window.partitionBy("row").orderBy("room", desc("score"), "seed")
    prior_requested = (
        F.sum(requested).over(
            fullest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - requested
    )
    allocations = neighbours.withColumn("left", col("tokens") - prior_requested).filter(
        col("left") > 0
    )
    return allocations.select(
        "seed", "row", "score", "left", least(requested, "left").alias("length")
    )


def _apply_claims(claims: DataFrame, pool: DataFrame, window: int) -> DataFrame:
    """Transfer claimed tokens to their seeds, then drop full windows and exhausted documents from the pool."""
    transfers = claims.select("row", (-col("length")).alias("gain")).union(
        claims.select("seed", "length")
    )
    # Use a shuffle hash join: the deltas grow with the corpus, ruling out a broadcast, and it avoids sorting the pool.
    deltas = transfers.groupBy("row").agg(F.sum("gain").alias("gain"))
    delta = coalesce("gain", lit(0))
    updated_pool = pool.join(deltas.hint("shuffle_hash"), "row", "left").withColumns(
        {
            "tokens": (col("tokens") + delta).cast("int"),
            "is_open": col("is_open") | (delta > 0),
        }
    )
    return updated_pool.filter(col("tokens").between(1, window - 1)).drop("gain")


def _lay_out_remainders(
    remainders: DataFrame, claims: DataFrame, window: int
) -> DataFrame:
    """Assign each remainder segment a ``position`` in one global token stream.

    Full windows come first. Partial windows follow, ordered by a MinHash of all their terms,
    so that those which end up in the same sequence are still likely to be related.
    """
    by_row = Window.partitionBy("row")
    by_seed = Window.partitionBy("seed")
    # A document's unclaimed tokens start a window with that document as the seed.
    seed_segments = remainders.select(
        "row", "tokens", "topic", col("row").alias("seed"), lit(-1).alias("turn")
    )
    unclaimed = col("tokens") - coalesce(F.sum("length").over(by_row), lit(0))
    segments = claims.unionByName(seed_segments, allowMissingColumns=True).withColumns(
        {"topic": F.max("topic").over(by_row)}
        | {name: coalesce(name, unclaimed) for name in ("left", "length")}
    )
    per_seed_cols = {
        "has_room": F.sum("length").over(by_seed) < window,
        "topic": F.min("topic").over(by_seed),
    }
    ranked = segments.filter(col("length") > 0).withColumns(
        per_seed_cols | {"rank": -col("score")}
    )
    ordered = OrderedRows.of(
        ranked, ["has_room", "topic", "seed", "turn", "rank", "row"]
    )
    return ordered.scan(position=total(col("length"), Span.BEFORE)).rows.select(
        "row", "left", "length", "position"
    )


def _build_shared_window_pieces(
    segments: DataFrame, remainders: DataFrame, window: int
) -> DataFrame:
    """Split the token stream at window boundaries and join in each piece's token ids."""
    position = col("position")
    end = col("position") + col("length")
    sequence_id = col("sequence_id")
    spanned_sequences = expr(
        f"sequence(position div {window}, (position + length - 1) div {window})"
    )
    piece_position = greatest(position, sequence_id * window)
    pieces = segments.withColumn("sequence_id", explode(spanned_sequences)).select(
        "row",
        (col("left") - (piece_position - position)).alias("left"),
        (least(end, (sequence_id + 1) * window) - piece_position).alias("length"),
        sequence_id,
        (piece_position % window).alias("offset"),
    )
    start = (col("doc_tokens") - col("left")).alias("start")
    ids = _ids("rest", col("tokens") - col("left"), col("length"))
    # Use the pieces as the build side of a hash join, so the token ids are streamed without sorting.
    with_ids = pieces.hint("shuffle_hash").join(remainders, "row")
    return with_ids.select(
        "doc_id", start, "length", "doc_tokens", sequence_id, "offset", ids
    )


def _build_full_window_pieces(
    encoded: DataFrame, window: int, first_sequence_id: int, max_windows: int
) -> DataFrame:
    """Build the windows filled by one document. Numbering them by its row avoids shuffling their token ids."""
    window_index = col("number")
    length = lit(window).cast("bigint")
    window_indices = expr(f"sequence(0, doc_tokens div {window} - 1)")
    # Each read of a binary column copies it, so read a long document's ids once for all its windows.
    windows = let(
        col("whole"),
        lambda token_ids: transform(
            window_indices, lambda i: _ids(token_ids, i * window, length)
        ),
    )
    exploded = encoded.filter(col("doc_tokens") >= window).select(
        "*", posexplode(windows).alias("number", "ids")
    )
    return exploded.select(
        "doc_id",
        (window_index * length).alias("start"),
        length.alias("length"),
        "doc_tokens",
        (first_sequence_id + col("row") * max_windows + window_index).alias(
            "sequence_id"
        ),
        lit(0).cast("bigint").alias("offset"),
        "ids",
    )


def _ids(source: str | Column, start: Column, length: Column) -> Column:
    return substring(
        source, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    ).alias("ids")
