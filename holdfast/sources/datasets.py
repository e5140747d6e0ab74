"""Read and write CSV and Parquet datasets at arbitrary paths, optionally reporting read errors instead of raising."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    from_csv,
    inline,
    lit,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StructType

from holdfast.functions.columns import named
from holdfast.functions.numbers import DECIMAL_PATTERN, finite_or_null
from holdfast.sources import files
from holdfast.sources.csv_records import ends_inside_quotes, whole_records

logger = logging.getLogger(__name__)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Candidate types for schema inference, in order of preference, with the regex that their values must match.
_NUMERIC_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": DECIMAL_PATTERN,
}
_EXTRA_TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ].+",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DatasetIssue(Enum):
    """Reasons a dataset is unusable. The values are the messages shown in reports."""

    ABSENT = "data file missing"
    NO_BYTES = "data file is empty"
    NO_COLUMNS = "data file has no columns or is malformed"
    NO_ROWS = "dataframe is empty"
    UNREADABLE = "failed to read file"

    @property
    def status(self) -> str:
        return "error" if self is DatasetIssue.UNREADABLE else "skipped"


@dataclass(frozen=True)
class ReadResult:
    """The outcome of a read: the DataFrame and row count, if available, and any issue found."""

    rows: DataFrame | None = None
    num_rows: int | None = None
    problem: DatasetIssue | None = None

    @property
    def status(self) -> str:
        return self.problem.status if self.problem else "completed"

    @property
    def reason(self) -> str | None:
        return self.problem.value if self.problem else None


def write_dataset(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back to avoid recomputing ``df``."""
    is_csv = file_format == "csv"
    df.write.save(
        path, file_format, mode="overwrite", **(_CSV_OPTIONS if is_csv else {})
    )
    options = {**_CSV_OPTIONS, "multiLine": True} if is_csv else {}
    return df.sparkSession.read.load(path, file_format, df.schema, **options)


def read_dataset(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read a file or directory of Parquet or CSV with headers. Types are inferred if no schema is given."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no dataset at {path}")
    if _is_parquet_dataset(spark, path):
        return spark.read.option("ignoreCorruptFiles", False).load(
            path, "parquet", schema
        )
    df = _read_csv(spark, path, schema)
    return (
        df
        if schema
        else with_inferred_types(df, _NUMERIC_TYPE_PATTERNS | _EXTRA_TYPE_PATTERNS)
    )


def read_simple_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with headers, inferring only numeric types. All other columns remain strings."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no dataset at {path}")
    return with_inferred_types(_read_csv(spark, path), _NUMERIC_TYPE_PATTERNS)


def with_inferred_types(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Replace ``NULL_TOKENS`` with null, then cast each column to the first type matching all its non-null values."""
    columns = {
        name: when(~named(name).isin(*NULL_TOKENS), named(name)) for name in df.columns
    }

    def infer_type(col: Column) -> Column:
        def count_invalid(dtype: str) -> Column:
            value = (
                finite_or_null(col.try_cast(dtype))
                if dtype == "double"
                else col.try_cast(dtype)
            )
            return count_if(
                col.isNotNull()
                & ~(col.rlike(rf"\A *(?:{patterns[dtype]}) *\z") & value.isNotNull())
            )

        return coalesce(
            *[when(count_invalid(dtype) == 0, dtype) for dtype in patterns],
            lit("string"),
        )

    dtypes = df.agg(*map(infer_type, columns.values())).first() if columns else ()
    return df.select(
        *[
            col.try_cast(dtype).alias(name)
            for (name, col), dtype in zip(columns.items(), dtypes)
        ]
    )


def try_read_dataset(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> ReadResult:
    """Read like ``read_dataset``, but report unusable input as a ``DatasetIssue`` instead of raising."""
    try:
        if not files.exists(spark, path):
            return ReadResult(problem=DatasetIssue.ABSENT)
        if files.find_first_data_file(spark, path) is None:
            return ReadResult(problem=DatasetIssue.NO_BYTES)
        if (
            not _is_parquet_dataset(spark, path)
            and not spark.read.option("ignoreCorruptFiles", False).csv(path).columns
        ):
            return ReadResult(problem=DatasetIssue.NO_COLUMNS)
        df = read_dataset(spark, path, schema)
        num_rows = df.count()
    except SPARK_EXCEPTIONS as exc:
        logger.warning("cannot read %s: %s", path, exc)
        return ReadResult(problem=DatasetIssue.UNREADABLE)
    return ReadResult(df, num_rows, None if num_rows else DatasetIssue.NO_ROWS)


def read_dataset_if_exists(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame | None:
    """Read a dataset, or return None if it is missing or empty. An unreadable dataset raises ``OSError``."""
    result = try_read_dataset(spark, path, schema)
    if result.problem is DatasetIssue.UNREADABLE:
        raise OSError(f"the dataset at {path} cannot be read")
    return None if result.problem else result.rows


def _read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV, reassembling multiline records here because Spark's ``multiLine`` mode reads each file in one task."""

    def new_reader() -> DataFrameReader:
        return spark.read.option("ignoreCorruptFiles", False)

    lines_df = new_reader().text(path)
    line = F.col("value")
    if lines_df.filter(ends_inside_quotes(line)).isEmpty():
        return new_reader().csv(path, schema, **_CSV_OPTIONS)

    header, is_multiline_header = (
        lines_df.filter(trim(line) != "").select(line, ends_inside_quotes(line)).first()
    )
    full_schema = (
        new_reader()
        .csv(path, schema, multiLine=is_multiline_header, **_CSV_OPTIONS)
        .schema
    )
    # Split on a single line separator (CR or LF) so that the other one is preserved inside fields.
    (after_header,) = (
        new_reader()
        .text(path, lineSep="\n")
        .select(substring(line, len(header) + 1, 2))
        .first()
    )
    separator = "\r" if len(after_header) == 2 and not is_multiline_header else "\n"
    records_df = whole_records(
        new_reader().text(path, lineSep=separator), separator
    ).filter(F.col("number") > 0)
    partition_cols = lines_df.columns[1:]
    data_schema = StructType(
        [field for field in full_schema if field.name not in partition_cols]
    )
    fields = from_csv("record", data_schema.toDDL(), _CSV_OPTIONS | {"header": False})
    return records_df.select(
        inline(array(fields)),
        *[F.col("source")[name].alias(name) for name in partition_cols],
    )


def _is_parquet_dataset(spark: SparkSession, path: str) -> bool:
    return (files.find_first_data_file(spark, path) or "").endswith(".parquet")
