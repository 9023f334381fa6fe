"""Parse manually entered dates. Every parser returns null for invalid dates and unsupported formats."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace, when

from gageledger.functions.text import ColumnOrName, trim_whitespace

# Accepted formats: YYYY-M-D, M/D/YYYY or M-D-YYYY, and the date prefix of a datetime cell.
_YEAR_FIRST = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_MONTH_FIRST = r"\A(\d\d?)([/-])(\d\d?)\2((?!0000)\d{4})\z"
_DATETIME_CELL = r"\A(?!0000)\d{4}-\d\d-\d\d"
# M/D/YY: years 69 to 99 map to the 1900s, all others to the 2000s.
_SHORT_YEAR = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"
_SHORT_YEAR_1900S = r"\A(\d\d?)/(\d\d?)/(69|[7-9]\d)\z"


def _replace_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def parse_sheet_date(text: ColumnOrName, kind: Column) -> Column:
    """Parse the date from a datetime cell, or from any other cell in M/D/YYYY, YYYY-M-D or M-D-YYYY format."""
    text = trim_whitespace(text)
    year_first = (
        when(kind == "datetime", regexp_extract(text, _DATETIME_CELL, 0))
        .when(text.rlike(_YEAR_FIRST), text)
        .otherwise(_replace_if_matches(text, _MONTH_FIRST, "$4-$1-$3"))
    )
    return year_first.try_cast("date")


def parse_short_year_date(text: ColumnOrName) -> Column:
    """Parse a date in M/D/YY format, which only the snapshot table accepts."""
    text = trim_whitespace(text)
    return coalesce(
        _replace_if_matches(text, _SHORT_YEAR_1900S, "19$3-$1-$2"),
        _replace_if_matches(text, _SHORT_YEAR, "20$3-$1-$2"),
    ).try_cast("date")


def parse_payload_date(text: ColumnOrName) -> Column:
    """Parse an M/D/YYYY date, the only format allowed in payloads."""
    text = trim_whitespace(text)
    return when(
        text.contains("/"), _replace_if_matches(text, _MONTH_FIRST, "$4-$1-$3")
    ).try_cast("date")


def format_payload_date(date_col: Column) -> Column:
    """Format a date as MM/DD/YYYY, independent of the session time zone."""
    return regexp_replace(date_col.cast("string"), r"(\d+)-(\d+)-(\d+)", "$2/$3/$1")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would use the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
