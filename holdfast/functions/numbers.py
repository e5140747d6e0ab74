"""Strict number parsing and arithmetic that never raises under ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, regexp_extract, try_divide, when

from holdfast.functions.text import WHITE_SPACE

# A plain cast also accepts "1d", "0x1p3" and "Infinity", so text is matched against this first.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast a number or boolean to double, replacing NaN and infinities with null."""
    return when(is_finite(value), value.cast("double"))


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse the whole string as a finite decimal number, ignoring surrounding spaces. Return null if invalid."""
    return when(
        text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column) -> Column:
    """Parse the whole string as a 32-bit integer, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def parse_leading_decimal(text: Column) -> Column:
    """Parse the longest decimal prefix, like JavaScript's ``parseFloat``. Return null if missing or not finite."""
    return finite_or_null(
        regexp_extract(text, rf"\A[{WHITE_SPACE}]*({DECIMAL_PATTERN})", 1).try_cast(
            "double"
        )
    )


def to_exact_int(value: Column) -> Column:
    """Cast a double to a 32-bit integer, or null if the cast would be lossy."""
    int_value = value.try_cast("int")
    return when(int_value == value, int_value)


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(default))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if a group has no matches."""
    return F.sum(when(condition, value).otherwise(0))
