"""Strict parsing of report text. Malformed values become null and are never repaired."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxonloom.vocabulary import UNKNOWN

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 24 * 60 * 60


def as_column(col: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def to_sql_literals(*texts: str) -> str:
    """Format strings as comma-separated, escaped SQL literals."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def whole_number(text: Column | str, max_digits: int = 18) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as an int, or a bigint if ``max_digits`` exceeds 9."""
    return full_match_or_null(text, f"[0-9]{{1,{max_digits}}}").cast(
        "int" if max_digits <= 9 else "bigint"
    )


def iso_date(text: Column | str) -> Column:
    """Parse a date formatted exactly like 2024-07-01, returning null if invalid."""
    return full_match_or_null(text, _DATE_PATTERN).try_cast("date")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a UTC time formatted exactly like 2024-07-01T09:30:00Z, returning null if invalid."""
    return full_match_or_null(
        text, _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
    ).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``parse_iso_timestamp`` expects, regardless of session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def fill_empty(text: Column | str, placeholder: str = UNKNOWN) -> Column:
    """Replace null or empty strings with ``placeholder``."""
    return F.coalesce(null_if_empty(text), F.lit(placeholder))


def ascii_lower(text: Column | str) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
