"""String validation and display formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    day,
    element_at,
    floor,
    format_string,
    length,
    lit,
    lower,
    pmod,
    struct,
    substring,
    to_json,
    unix_seconds,
    when,
    year,
)

from holdfast.functions.columns import named
from holdfast.functions.times import utc_date

# Body of a regex character class that matches all Unicode whitespace, including line breaks.
WHITE_SPACE = r"\p{IsWhite_Space}\x{FEFF}"

# French month abbreviations, January first.
FRENCH_MONTHS = [
    "janv.",
    "févr.",
    "mars",
    "avr.",
    "mai",
    "juin",
    "juil.",
    "août",
    "sept.",
    "oct.",
    "nov.",
    "déc.",
]


def is_null_or_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def is_email(text: Column) -> Column:
    """Check for no whitespace, exactly one @, a non-empty local part and a domain with an interior dot."""
    allowed_char = f"[^@{WHITE_SPACE}]"
    return text.rlike(
        rf"\A{allowed_char}++@(?={allowed_char}++\z){allowed_char}+\.{allowed_char}"
    )


def is_phone(text: Column) -> Column:
    """Check for an international phone number: an optional plus and 8 to 15 digits with no leading zero."""
    return text.rlike(r"\A\+?[1-9][0-9]{7,14}\z")


def build_search_text(columns: Sequence[str]) -> Column:
    """Serialize the columns as compact lowercase JSON, so that searches can also match keys and nulls."""
    return lower(to_json(struct(*map(named, columns)), {"ignoreNullFields": "false"}))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Round a number half up and format it with exactly ``decimals`` decimal places."""
    return when(
        value.isNotNull(), format_string(f"%.{decimals}f", F.round(value, decimals))
    )


def format_percentage(fraction: Column, decimals: int = 2) -> Column:
    """Format a fraction like ``78.40%``. Round before scaling, since floating-point error could move it off a tie."""
    return concat(
        format_fixed_point(F.round(fraction, decimals + 2) * 100, decimals), lit("%")
    )


def format_french_datetime(timestamp: Column) -> Column:
    """Format a timestamp in UTC like ``5 févr. 2024, 09:05``, regardless of the session time zone."""
    date = utc_date(timestamp)
    month = element_at(lit(FRENCH_MONTHS), F.month(date))
    epoch_hours, epoch_minutes = (
        floor(unix_seconds(timestamp) / unit_seconds) for unit_seconds in (3_600, 60)
    )
    time_of_day = pmod(epoch_hours, lit(24)), pmod(epoch_minutes, lit(60))
    return format_string(
        "%d %s %d, %02d:%02d", day(date), month, year(date), *time_of_day
    )


def format_yes_no(condition: Column) -> Column:
    return when(condition, "Yes").otherwise("No")


def truncate_text(text: Column, max_length: int = 50) -> Column:
    """Truncate text longer than ``max_length`` and append an ellipsis, for display in a table cell."""
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length), lit("..."))
    ).otherwise(text)
