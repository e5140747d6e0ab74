"""Version history of posted drift baselines, and as-of joins from requests to their effective baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, inline, size, struct, transform

from holdfast.functions.json_values import get_record_number
from holdfast.operators.distributions import ks_per_sample
from holdfast.operators.ordering import OrderedRows, Span, highest, lowest
from holdfast.operators.quantiles import compute_value_counts
from holdfast.session import checkpointed


def build_baseline_history(posts: DataFrame) -> DataFrame:
    """Return one row per valid post and feature, effective until the next valid post replaces all features."""
    valid_posts = _filter_valid_posts(posts).select("payload_id", "ts", "samples")
    versions = OrderedRows.of(valid_posts, ["ts", "payload_id"]).scan(
        valid_to=lowest(col("ts"), Span.AFTER)
    )
    return versions.rows.select(
        "*", explode("samples").alias("feature", "sorted_values")
    ).select(
        "payload_id",
        "feature",
        col("ts").alias("valid_from"),
        "valid_to",
        size("sorted_values").cast("bigint").alias("value_count"),
        "sorted_values",
    )


def with_effective_baseline(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the ``baseline_id`` of the last valid post before each row's ``ts`` and ``payload_id``, if any.

    This as-of join unions posts and rows into one timeline and forward-fills the post with a
    running maximum. That avoids a range join, and there is no skew when one post matches most rows.
    """
    post_events = _filter_valid_posts(posts).select(
        "ts", "payload_id", struct("ts", "payload_id").alias("post")
    )
    timeline = OrderedRows.of(
        df.unionByName(post_events, allowMissingColumns=True), ["ts", "payload_id"]
    )
    matched = timeline.scan(in_force=highest(col("post"), Span.BEFORE)).rows.filter(
        col("post").isNull()
    )
    return matched.select(*df.columns, col("in_force.payload_id").alias("baseline_id"))


def compute_baseline_value_counts(posts: DataFrame) -> DataFrame:
    """Return each post's value counts in the ``compute_value_counts`` format, keyed by ``baseline_id``."""
    return (
        posts.select(
            col("payload_id").alias("baseline_id"),
            explode("samples").alias("feature", "values"),
        )
        .select("baseline_id", "feature", explode("values").alias("value"))
        .groupBy("baseline_id", "feature", "value")
        .agg(count("*").alias("n"))
    )


def compute_drift_as_of(
    posts: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the KS distance between each batch request and its effective baseline, for features with numbers in both."""

    def parse_features(record: Column) -> Column:
        return struct(
            *[get_record_number(record, name).alias(name) for name in features]
        )

    parsed = checkpointed(
        requests.select(
            "ts", "payload_id", transform("instances", parse_features).alias("records")
        )
    )
    matched = with_effective_baseline(parsed, posts).filter(
        col("baseline_id").isNotNull()
    )
    records = matched.select("payload_id", "baseline_id", inline("records"))
    sample_counts = checkpointed(
        compute_value_counts(records, features, by=["payload_id", "baseline_id"])
    )
    baseline_counts = compute_baseline_value_counts(posts).filter(
        col("feature").isin(*features)
    )
    distances = ks_per_sample(
        baseline_counts, sample_counts, "payload_id", ["feature", "baseline_id"]
    )
    return distances.filter(col("ks").isNotNull())


def _filter_valid_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(col("samples").isNotNull())
