"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from holdfast.functions.columns import melt, named
from holdfast.functions.numbers import finite_or_null
from holdfast.sources import files

_PRECISION_BITS = 40
# Values whose squares would overflow are multiplied by this factor before their moments are computed.
_DOWNSCALE_FACTOR = 2.0**-600


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's mean and standard deviation, in feature order.

    The mean is None for a feature with no values. A zero or undefined standard deviation is stored as 1.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit on each feature's finite values, treating booleans as 0 and 1."""
        stats_df = (
            melt(df, {name: finite_or_null(named(name)) for name in features})
            .groupBy("feature")
            .agg(
                avg("value").alias("mean"),
                stddev_pop("value").alias("deviation"),
                avg(col("value") * _DOWNSCALE_FACTOR).alias("shrunk_mean"),
                stddev_pop(col("value") * _DOWNSCALE_FACTOR).alias("shrunk_deviation"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        moments = dict.fromkeys(features, (None, 1.0)) | {
            row.feature: _round_moments(row) for row in stats_df.collect()
        }
        return cls(
            {name: m[0] for name, m in moments.items()},
            {name: m[1] for name, m in moments.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        return cls(**files.read_json(spark, f"{folder}/scaler.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/scaler.json", asdict(self))

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def scaled(self, feature: str, value: Column | None = None) -> Column:
        """Standardise the feature's column, or ``value`` if given. Non-finite inputs become null."""
        finite_value = finite_or_null(named(feature) if value is None else value)
        return (finite_value - lit(self.means[feature])) / self.deviations[feature]

    def point(self, values: Sequence[Column] | None = None) -> Column:
        """Return all standardised features as one array column."""
        return array(
            *map(self.scaled, self.features, values or map(named, self.features))
        )


def _round_moments(stats: Row) -> tuple[float | None, float]:
    """Round off the low-order bits, which depend on summation order, so that refits give identical results."""
    if stats.low == stats.high:
        return stats.low, 1.0
    if not math.isfinite(stats.mean + stats.deviation):
        return (
            stats.shrunk_mean / _DOWNSCALE_FACTOR,
            stats.shrunk_deviation / _DOWNSCALE_FACTOR,
        )
    if stats.deviation == 0:
        return stats.mean, 1.0
    resolution = math.ldexp(1.0, math.frexp(stats.deviation)[1] - _PRECISION_BITS)
    return (
        round(stats.mean / resolution) * resolution,
        round(stats.deviation / resolution) * resolution,
    )
