"""Parse trial column names of the form `<nominal>_<trial>`, such as `0_25_1`, `0.075_2` or `low_3`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    concat,
    left,
    lit,
    regexp_extract,
    replace,
    struct,
    translate,
    when,
)

from gageledger.functions.readings import PLAIN_DECIMAL

TRIALS = (1, 2, 3)


def trial_number(column_name: Column) -> Column:
    """Extract the trial number from a column name's suffix. Returns null for non-trial columns."""
    return coalesce(
        *(when(column_name.endswith(f"_{trial}"), trial) for trial in TRIALS)
    )


def trial_nominal(column_name: Column) -> Column:
    """Extract the nominal by removing the two-character trial suffix and replacing underscores with dots."""
    return replace(left(column_name, char_length(column_name) - 2), lit("_"), lit("."))


def nominal_sort_key(nominal: Column) -> Column:
    """Build a sort key that orders plain decimals numerically, followed by other labels by code point.

    Numbers are compared by the length of their integer part and then digit by digit, so ordering is
    exact at any precision. Both comparisons are reversed for negative numbers.
    """
    is_number = nominal.rlike(rf"\A{PLAIN_DECIMAL}\z")
    is_negative = nominal.rlike(r"\A-.*[1-9]")
    integer_part = regexp_extract(nominal, r"\A[+-]?0*(\d*)", 1)
    digits = concat(integer_part, regexp_extract(nominal, r"\.(\d*[1-9])", 1))
    complemented_digits = concat(
        translate(digits, "0123456789", "9876543210"), lit("~")
    )

    def build_key(group: int, size: Column, text: Column) -> Column:
        return struct(lit(group).alias("group"), size.alias("size"), text.alias("text"))

    return (
        when(~is_number, build_key(2, lit(0), nominal))
        .when(
            is_negative, build_key(0, -char_length(integer_part), complemented_digits)
        )
        .otherwise(build_key(1, char_length(integer_part), digits))
    )
