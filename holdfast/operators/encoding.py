"""Build model features from a raw table: cleaning, encoding, indicator merging and feature selection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, size
from pyspark.sql.types import DoubleType, FloatType, StringType

from holdfast import telecom
from holdfast.functions.columns import (
    alias_columns,
    any_of,
    get_columns_by_type,
    named,
    require_columns,
    normalize_column_names,
    translate,
)
from holdfast.functions.numbers import nan_to_null, parse_decimal
from holdfast.operators.correlation import (
    compute_correlations,
    compute_level_correlations,
)
from holdfast.operators.levels import (
    MAX_INLINE_LEVELS,
    NULL_LEVEL,
    OrdinalEncoder,
    collect_first_levels,
)
from holdfast.operators.one_hot import (
    Level,
    OneHotEncoding,
    indicator_name,
    build_sparse_vector,
)
from holdfast.session import run_concurrently
from holdfast.sources import files

# Numeric encoding of the string values in binary columns.
FLAG_VALUES = {"No": 0, "Yes": 1, "Female": 0, "Male": 1}


@dataclass(frozen=True)
class Recipe:
    """Per-column encoding settings for a raw table. The defaults match the telecom subscriber table.

    ``repairs`` maps a numeric column stored as a string to the fallback column used when parsing fails.
    ``merges`` maps a new flag to substrings that match the names of the redundant indicators it replaces.
    String columns that are not listed anywhere are ordinal-encoded by their sorted levels.
    """

    key: str = telecom.KEY
    label: str = telecom.LABEL
    ignored: Sequence[str] = ("customer_id",)
    flags: Sequence[str] = telecom.FLAG_COLUMNS
    one_hot: Sequence[str] = telecom.ONE_HOT_COLUMNS
    repairs: Mapping[str, str] = field(
        default_factory=lambda: {"total_charges": "monthly_charges"}
    )
    merges: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "no_internet_service": ("No internet service", "internet_service_No")
        }
    )
    renames: Mapping[str, str] = field(
        default_factory=lambda: {"multiple_lines_No phone service": "no_phone_service"}
    )
    min_correlation: float = 0.18


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder that converts every column to a numeric or boolean type.

    High-cardinality columns are supported, since large dictionaries stay in DataFrames. Only ``transform``
    collects the one-hot dictionary to the driver, because it needs the levels as column names.
    """

    recipe: Recipe
    scalars: list[str]
    coded: list[str]
    one_hot: OneHotEncoding
    codes: OrdinalEncoder

    @classmethod
    def fit(cls, raw_df: DataFrame, recipe: Recipe) -> Encoder:
        """Fit the category levels, in a single scan unless a column exceeds ``MAX_INLINE_LEVELS``.

        A flag column with any value outside ``FLAG_VALUES`` is ordinal-encoded instead.
        """
        one_hot_cols = {
            name: named(name).cast("string")
            for name in recipe.one_hot
            if name in raw_df.columns
        }
        excluded_cols = {recipe.key, *recipe.ignored, *one_hot_cols}
        string_cols = get_columns_by_type(
            raw_df, StringType, exclude={*excluded_cols, recipe.label, *recipe.repairs}
        )
        level_exprs = {
            f"plain:{name}": named(name).cast("string")
            for name in (*one_hot_cols, *string_cols)
        }
        level_exprs |= {
            f"coded:{name}": _code_sort_key(name, recipe) for name in string_cols
        }
        first_levels = (
            collect_first_levels(raw_df, level_exprs, MAX_INLINE_LEVELS + 1)
            if level_exprs
            else {}
        )

        one_hot = OneHotEncoding.completing(
            {name: first_levels[f"plain:{name}"] for name in one_hot_cols}, raw_df
        )
        ordinal_cols = [
            n
            for n in string_cols
            if n not in recipe.flags
            or not set(first_levels[f"plain:{n}"]) <= set(FLAG_VALUES)
        ]
        ordinal_levels = {
            _temp_code_column_name(index): first_levels[f"coded:{name}"]
            for index, name in enumerate(ordinal_cols)
        }
        repaired_cols = [
            name
            for name, fallback in recipe.repairs.items()
            if fallback in raw_df.columns
        ]
        scalar_cols = [
            name
            for name in dict.fromkeys([*raw_df.columns, *repaired_cols])
            if name not in excluded_cols
        ]
        return cls(
            recipe,
            scalar_cols,
            ordinal_cols,
            one_hot,
            OrdinalEncoder.completing(
                ordinal_levels, _with_code_sort_keys(raw_df, ordinal_cols, recipe)
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.codes.save(spark, folder)
        self.one_hot.save(spark, f"{folder}/one_hot")
        state = {
            "recipe": asdict(self.recipe),
            "scalars": self.scalars,
            "coded": self.coded,
        }
        files.write_json(spark, f"{folder}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoder:
        state = files.read_json(spark, f"{folder}/encoder.json")
        encoders = {
            "one_hot": OneHotEncoding.load(spark, f"{folder}/one_hot"),
            "codes": OrdinalEncoder.load(spark, folder),
        }
        return cls(**state | encoders | {"recipe": Recipe(**state["recipe"])})

    def with_codes(self, raw_df: DataFrame) -> DataFrame:
        """Add the temporary ordinal code columns that the ``scalar_columns`` expressions reference."""
        return self.codes.encode(_with_code_sort_keys(raw_df, self.coded, self.recipe))

    def scalar_columns(self, raw_df: DataFrame) -> dict[str, Column]:
        """Return expressions for the columns that keep their name. The label may be absent, e.g. when scoring."""
        output_cols = [
            name
            for name in self.scalars
            if name != self.recipe.label or name in raw_df.columns
        ]
        return {name: self._scalar(raw_df, name) for name in output_cols}

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Encode rows with one boolean column per indicator. Suitable for up to a few thousand indicators."""
        indicators = {
            name: _matches_any_level([level])
            for name, level in self.one_hot.indicators(raw_df.sparkSession).items()
        }
        return self.with_codes(raw_df).select(
            self.recipe.key, *alias_columns(self.scalar_columns(raw_df) | indicators)
        )

    def transform_to_lists(self, raw_df: DataFrame) -> DataFrame:
        """Encode the rows used for fitting, with ``indicators`` as a sorted array of active indicator names."""
        indicators = self.one_hot.names().alias("indicators")
        return self.with_codes(raw_df).select(
            self.recipe.key, *alias_columns(self.scalar_columns(raw_df)), indicators
        )

    def transform_to_vectors(self, raw_df: DataFrame) -> DataFrame:
        """Encode any rows, with ``indicators`` as a sparse MLlib vector indexed as in ``one_hot.dictionary``."""
        indices = col("_indices")
        vector = build_sparse_vector(
            self.one_hot.size, indices, array_repeat(lit(1.0), size(indices))
        )
        indicators = vector.alias(
            "indicators", metadata={"ml_attr": {"num_attrs": self.one_hot.size}}
        )
        indexed_df = self.one_hot.with_indices(self.with_codes(raw_df), "_indices")
        return indexed_df.select(
            self.recipe.key, *alias_columns(self.scalar_columns(raw_df)), indicators
        )

    def _scalar(self, raw_df: DataFrame, name: str) -> Column:
        if name in self.recipe.repairs:
            primary, fallback = (
                named(n) if n in raw_df.columns else lit(None)
                for n in (name, self.recipe.repairs[name])
            )
            return coalesce(
                parse_decimal(primary.cast("string")),
                nan_to_null(fallback.try_cast("double")),
            )
        if name in self.coded:
            return col(_temp_code_column_name(self.coded.index(name)))
        data_type = raw_df.schema[name].dataType
        if isinstance(data_type, StringType):
            return translate(named(name), FLAG_VALUES)
        return (
            nan_to_null(named(name))
            if isinstance(data_type, (DoubleType, FloatType))
            else named(name)
        )


def _temp_code_column_name(index: int) -> str:
    return f"_coded_{index}"


def _code_sort_key(name: str, recipe: Recipe) -> Column:
    """Return the string sort key of an ordinal column. Flag values sort by their numeric encoding."""
    flag_codes = (
        [translate(named(name), FLAG_VALUES).cast("string")]
        if name in recipe.flags
        else []
    )
    return coalesce(*flag_codes, named(name), lit(NULL_LEVEL))


def _with_code_sort_keys(
    raw_df: DataFrame, ordinal_cols: Sequence[str], recipe: Recipe
) -> DataFrame:
    return raw_df.withColumns(
        {
            _temp_code_column_name(index): _code_sort_key(name, recipe)
            for index, name in enumerate(ordinal_cols)
        }
    )


def _matches_any_level(levels: Sequence[Level]) -> Column:
    levels_by_column = defaultdict(list)
    for name, level in levels:
        levels_by_column[name].append(level)
    return any_of(
        named(name).cast("string").isin(values)
        for name, values in levels_by_column.items()
    ).eqNullSafe(True)


@dataclass(frozen=True)
class FeatureBuilder:
    """An encoder and the selected features, ordered by descending absolute correlation if ``is_ranked``.

    ``indicators`` maps each selected indicator to its level, and ``flags`` maps each selected flag
    to the levels it replaces.
    """

    encoder: Encoder
    kept: list[str]
    is_ranked: bool
    indicators: dict[str, Level]
    flags: dict[str, list[Level]]

    def __post_init__(self) -> None:
        normalize_column_names(
            [self.encoder.recipe.key, *self.kept, self.encoder.recipe.label]
        )

    @classmethod
    def fit(cls, raw_df: DataFrame, recipe: Recipe) -> FeatureBuilder:
        """Select the features that correlate with the label, or all features if none exceeds the threshold.

        Indicators are scored from grouped counts, so only the selected ones are collected to the driver.
        """
        require_columns(raw_df, recipe.key, recipe.label)
        encoder = Encoder.fit(raw_df, recipe)
        spark = raw_df.sparkSession
        scalar_cols = encoder.scalar_columns(raw_df)
        flags = _group_levels_by_flag(
            encoder.one_hot.indicators(spark, _is_replaced_by_flag(recipe)), recipe
        )
        encoded_df = encoder.with_codes(raw_df).withColumn(
            "_target", scalar_cols.pop(recipe.label)
        )
        numeric_cols = scalar_cols | {
            name: _matches_any_level(levels) for name, levels in flags.items()
        }
        selection_jobs = [
            partial(
                _select_correlated_numeric_columns, encoded_df, numeric_cols, recipe
            ),
            partial(_select_correlated_levels, encoded_df, encoder),
        ]
        numeric_scores, level_rows = run_concurrently(spark, selection_jobs)
        scores = numeric_scores | {row.indicator: row.strength for row in level_rows}
        if not scores:
            indicators = encoder.one_hot.indicators(
                spark, ~_is_replaced_by_flag(recipe)
            )
            return cls(
                encoder,
                list(scalar_cols | indicators | flags),
                False,
                indicators,
                flags,
            )
        ranked_features = sorted(
            scores, key=lambda name: (-round(scores[name], 12), name)
        )
        indicators = {row.indicator: (row.column_name, row.level) for row in level_rows}
        return cls(
            encoder,
            ranked_features,
            True,
            indicators,
            {name: flags[name] for name in ranked_features if name in flags},
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoder.save(spark, folder)
        state = {name: value for name, value in vars(self).items() if name != "encoder"}
        files.write_json(spark, f"{folder}/features.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureBuilder:
        return cls(
            Encoder.load(spark, folder),
            **files.read_json(spark, f"{folder}/features.json"),
        )

    @property
    def feature_names(self) -> list[str]:
        return normalize_column_names(self.kept)

    def without(self, features: Sequence[str]) -> FeatureBuilder:
        return replace(
            self,
            kept=[
                name
                for normalized, name in zip(self.feature_names, self.kept)
                if normalized not in features
            ],
        )

    def feature_columns(self, raw_df: DataFrame) -> dict[str, Column]:
        """Return the feature expressions by normalized name, to select from ``encoder.with_codes(raw_df)``."""
        scalar_cols = self.encoder.scalar_columns(raw_df)

        def build_feature_column(name: str) -> Column:
            if name in self.flags:
                return _matches_any_level(self.flags[name]).cast("int")
            return (
                _matches_any_level([self.indicators[name]])
                if name in self.indicators
                else scalar_cols[name]
            )

        return dict(zip(self.feature_names, map(build_feature_column, self.kept)))

    def label_column(self, raw_df: DataFrame) -> dict[str, Column]:
        """Return the encoded label keyed by its name, or an empty dict if the input has no label column."""
        return {
            n: column
            for n, column in self.encoder.scalar_columns(raw_df).items()
            if n == self.encoder.recipe.label
        }

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Build the feature table: the key, the features in rank order, then the label."""
        columns = self.feature_columns(raw_df) | self.label_column(raw_df)
        return self.encoder.with_codes(raw_df).select(
            self.encoder.recipe.key, *alias_columns(columns)
        )


def _is_replaced_by_flag(recipe: Recipe) -> Column:
    """Return a condition that is true if the row's ``indicator`` is merged into or renamed to a flag."""
    indicator = col("indicator")
    substrings = [part for parts in recipe.merges.values() for part in parts]
    return indicator.isin(list(recipe.renames)) | any_of(
        map(indicator.contains, substrings)
    )


def _group_levels_by_flag(
    replaced_indicators: dict[str, Level], recipe: Recipe
) -> dict[str, list[Level]]:
    """Map each flag to the levels it replaces. Each indicator is assigned to the first matching flag."""
    flags = {
        flag_name: [
            replaced_indicators.pop(name)
            for name in list(replaced_indicators)
            if any(part in name for part in substrings)
        ]
        for flag_name, substrings in recipe.merges.items()
    }
    flags |= {
        new: [replaced_indicators[old]]
        for old, new in recipe.renames.items()
        if old in replaced_indicators
    }
    return {name: levels for name, levels in flags.items() if levels}


def _select_correlated_numeric_columns(
    rows: DataFrame, numbers: Mapping[str, Column], recipe: Recipe
) -> dict[str, float]:
    if not numbers:
        return {}
    aliases = {name: f"candidate_{index}" for index, name in enumerate(numbers)}
    encoded_df = rows.select(
        "_target", *[numbers[name].alias(alias) for name, alias in aliases.items()]
    )
    correlations_df = compute_correlations(
        encoded_df, {name: (alias, "_target") for name, alias in aliases.items()}
    )
    abs_correlation = F.abs("correlation")
    return dict(
        correlations_df.filter(abs_correlation > recipe.min_correlation)
        .select("pair", abs_correlation)
        .collect()
    )


def _select_correlated_levels(rows: DataFrame, encoder: Encoder) -> list[Row]:
    reference_levels = encoder.one_hot.first
    column_name = col("column_name")
    if not reference_levels:
        return []
    correlations_df = compute_level_correlations(
        rows, "_target", {name: named(name).cast("string") for name in reference_levels}
    )
    is_selected = (col("strength") > encoder.recipe.min_correlation) & (
        col("level") != translate(column_name, reference_levels)
    )
    indicators_df = correlations_df.withColumn("indicator", indicator_name(column_name))
    return indicators_df.filter(
        is_selected & ~_is_replaced_by_flag(encoder.recipe)
    ).collect()
