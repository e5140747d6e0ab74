"""Parse samples from archived metric scrapes, whose lines have the format ``SERIES VALUE``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    max_by,
    posexplode,
    split,
    struct,
    substring_index,
)

from holdfast.functions.numbers import DECIMAL_PATTERN, finite_or_null

DRIFT_METRIC = "feature_drift_statistic"
ACCURACY_METRIC = "model_accuracy"

# Patterns for the series that the service exposes.
REQUEST_COUNTER_PATTERN = (
    r'http_requests_total\{handler="[^"]+",method="[^"]+",status="[^"]+"\}'
)
RESIDENT_MEMORY_METRIC = "process_resident_memory_bytes"
_FEATURE_LABEL_PATTERN = r'\{feature="[^"]+"\}'
MODEL_GAUGE_PATTERN = (
    rf'(?:{DRIFT_METRIC}|feature_mean)\{{feature=".*"\}}|{ACCURACY_METRIC}'
)

SERIES_KEY = ("instance_name", "series")
COUNTER_LABELS = ("handler", "method", "status")


def build_series_pattern(metrics: Iterable[str]) -> str:
    """Build a regex matching the series of the given gauges. ``feature_*`` gauges have one series per feature."""
    return "|".join(
        re.escape(name)
        + (_FEATURE_LABEL_PATTERN if name.startswith("feature_") else "")
        for name in metrics
    )


def page_lines(body: Column) -> Column:
    return split(body, "\n")


def parse_series(line: Column) -> Column:
    return left(line, length(line) - length(substring_index(line, " ", -1)) - 1)


def parse_sample_value(line: Column) -> Column:
    return substring_index(line, " ", -1).try_cast("double")


def is_valid_sample(line: Column, series_pattern: str) -> Column:
    """Check that the entire line is a series matching ``series_pattern`` followed by a finite decimal value."""
    return (
        line.rlike(rf"(?s)\A(?:{series_pattern}) {DECIMAL_PATTERN}\z")
        & finite_or_null(parse_sample_value(line)).isNotNull()
    )


def parse_counter_labels(series: Column) -> dict[str, Column]:
    """Extract a request counter's labels. Label values never contain quotes, so splitting on quotes is safe."""
    parts = split(series, '"')
    return {
        label: get(parts, 2 * index + 1) for index, label in enumerate(COUNTER_LABELS)
    }


def read_samples(scrapes_df: DataFrame, series_pattern: str) -> DataFrame:
    """Return one row per valid sample: ``line_no``, ``series``, ``value`` and all scrape columns except ``body``."""
    scrape_cols = [name for name in scrapes_df.columns if name != "body"]
    line = col("line")
    return (
        scrapes_df.select(
            *scrape_cols,
            posexplode(page_lines(col("body"))).alias("line_index", "line"),
        )
        .filter(is_valid_sample(line, series_pattern))
        .select(
            *scrape_cols,
            (col("line_index") + 1).alias("line_no"),
            parse_series(line).alias("series"),
            parse_sample_value(line).alias("value"),
        )
    )


def deduplicate_samples(samples_df: DataFrame) -> DataFrame:
    """Keep one sample per series and timestamp, taking the last line of the highest ``scrape_id``."""
    return samples_df.groupBy(*SERIES_KEY, "ts").agg(
        max_by("value", struct("scrape_id", "line_no")).alias("value")
    )
