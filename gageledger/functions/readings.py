"""Parse and aggregate readings: deviations from a nominal size, stored with five decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, try_divide, when

from gageledger.functions.text import ColumnOrName, is_ascii, trim_whitespace
from gageledger.schemas import READING

PLAIN_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_UNITS_PER_ONE = 10**READING.scale


def reading(text: Column) -> Column:
    """Parse an ASCII decimal, rounding half away from zero. Returns null for other text or magnitudes >= 100000.

    The regexes reject input that Spark's casts would accept, such as `1d` or `0x1p3`. Values are
    cast directly to decimal, which is exact. Only exponents of magnitude ten or more are cast via
    double, because rescaling `1e-999999999` exactly would stall the task.
    """
    trimmed = trim_whitespace(text)
    validated = when(
        trimmed.rlike(rf"\A{PLAIN_DECIMAL}(?:[eE][+-]?0*\d)?\z"),
        trimmed.try_cast(READING),
    ).when(
        trimmed.rlike(rf"\A{PLAIN_DECIMAL}[eE][+-]?\d+\z"),
        trimmed.try_cast("double").try_cast(READING),
    )
    # Fast path: most readings are plain decimals and need no regex, since appending `e0` makes other input fail to cast.
    use_fast_path = text.between("+", ":") & ~text.contains("e") & is_ascii(text)
    return coalesce(
        when(use_fast_path, concat(text, lit("e0")).try_cast(READING)), validated
    )


def reading_or_zero(text: Column) -> Column:
    """Parse a payload reading, treating a blank string as zero deviation."""
    return coalesce(
        reading(text), when(trim_whitespace(text) == "", lit(0).cast(READING))
    )


def parse_graduation(text: Column) -> Column:
    """Parse a gage's graduation (smallest increment). Returns null unless it is a positive reading."""
    graduation = reading(text)
    return when(graduation > 0, graduation)


def exact_mean(total: Column, count: Column) -> Column:
    """Compute the mean of readings as a double from their exact sum. Returns null if `count` is zero.

    `avg` on these decimals is limited to nine places. Dividing the sum as a scaled integer also
    ensures that equal means yield identical doubles, regardless of row count or order.
    """
    return try_divide((total * _UNITS_PER_ONE).cast("double"), count) / _UNITS_PER_ONE


def mean_reading(column: ColumnOrName) -> Column:
    """Aggregate readings to their `exact_mean`."""
    return exact_mean(F.sum(column), F.count(column))
