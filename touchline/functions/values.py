"""Strict parsers for page text. Malformed input yields null instead of raising an error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType

from touchline import schemas

INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"
ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Strings that source tables use for missing values.
NULL_PLACEHOLDERS = ("", "N/A")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def null_if_placeholder(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*NULL_PLACEHOLDERS), text)


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer. Values such as ``7.0`` and ``1,024`` yield null."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part. Values such as ``1e3`` and ``NaN`` yield null."""
    return when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def to_number(text: Column, data_type: DataType) -> Column:
    """Parse text as a decimal or an integer, depending on ``data_type``."""
    return to_decimal(text) if data_type == schemas.DECIMAL else to_integer(text)


def blank_as_zero(text: Column, data_type: DataType) -> Column:
    """Parse a number that pages leave blank when it is zero."""
    return when(text == "", lit(0).cast(data_type)).otherwise(
        to_number(text, data_type)
    )


def to_gameweek(text: Column) -> Column:
    """Parse a gameweek number, truncating any fractional part so that ``7.0`` is week 7."""
    return when(
        matches(text, DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def to_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a valid calendar date using a Spark datetime pattern, such as dd/MM/yyyy."""
    if date_format == ISO_DATE_FORMAT:
        return when(matches(text, ISO_DATE_PATTERN), text.try_cast("date"))
    return try_to_date(text, date_format)


def percent_to_fraction(text: Column) -> Column:
    """Parse a percentage as a fraction, e.g. ``55%`` as 0.55."""
    return to_decimal(btrim(text, lit("%"))) / 100


def parse_score(score: Column) -> tuple[Column, Column]:
    """Parse a score such as ``2–1`` into home and away goals, ignoring shoot-out goals in parentheses."""
    cleaned_score = regexp_replace(score, r"\([0-9]+\)| ", "")
    pattern = r"\A([0-9]{1,3})[–-]([0-9]{1,3})\z"
    home, away = (
        regexp_extract(cleaned_score, pattern, group).try_cast("bigint")
        for group in (1, 2)
    )
    return home, away


def finite_or_null(column: str) -> Column:
    """Cast the named column to double, replacing NaN and infinite values with null."""
    return expr(f"IF(abs(double({column})) < double('inf'), double({column}), NULL)")


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns, used to distinguish rows with the same key."""
    # Spark's hash skips nulls, so hash each column's null indicator as well.
    return expr(f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})")
