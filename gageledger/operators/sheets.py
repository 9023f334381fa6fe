"""Clean and validate entry sheet rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from gageledger.functions.cells import has_key_value, numeric_text
from gageledger.functions.dates import parse_sheet_date, parse_short_year_date
from gageledger.functions.readings import reading
from gageledger.functions.text import exceeds_length, trim_or_default, trim_whitespace
from gageledger.operators.checks import (
    all_violations,
    any_of,
    first_violation,
    filter_without_pushdown,
)
from gageledger.operators.ordered import last_per_key, number_lines
from gageledger.operators.skew import in_even_shares
from gageledger.schemas import (
    INPUT_ORDER,
    READINGS,
    SHEET_LAYOUT,
    SHEET_STATUS,
    SNAPSHOT_COLUMNS,
    TEXT_LIMITS,
)

LIMITED_COLUMNS = tuple(name for name in SHEET_LAYOUT if name in TEXT_LIMITS)
TEXT_COLUMNS = (*LIMITED_COLUMNS, "notes")


def cells_to_columns(rows: DataFrame) -> DataFrame:
    """Convert rows of positional `cells` into raw sheet rows. Cells beyond the layout are ignored."""
    return rows.select(*INPUT_ORDER, *_named_cells())


@cache
def _named_cells() -> list[Column]:
    cells = {name: get("cells", index) for index, name in enumerate(SHEET_LAYOUT)}
    return [
        *(
            (numeric_text(cell) if name in READINGS else cell["text"]).alias(name)
            for name, cell in cells.items()
        ),
        cells["serial_number"]["kind"].alias("serial_kind"),
        cells["date_calibrated"]["kind"].alias("date_kind"),
    ]


@cache
def is_found() -> Column:
    """Return a predicate for raw rows that have a serial number. Rows without one are unused sheet lines."""
    return has_key_value(col("serial_number"), col("serial_kind"))


def validate_rows(rows: DataFrame) -> DataFrame:
    """Trim and parse the layout columns of raw sheet rows, and add validation results.

    Adds `found`; `raw_date`; `snapshot_date`, which allows two-digit years; the flags `too_long`,
    `bad_date` and `bad_reading`; `reason`, the first flag that is set; `errors`, the names of
    all invalid columns; and `long_columns`, the names of those that are too long. Columns the
    caller does not select are pruned and never computed.
    """
    parsed = _parsed_columns()
    validations = _validation_columns()
    temp_columns = [name for name in parsed if name.startswith("_")]
    return (
        rows.withColumns(parsed)
        .withColumns(validations)
        .drop(*temp_columns, "serial_kind", "date_kind")
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    # Parse all nine readings in one `transform`. Nine inlined parsers would make the generated
    # method too large for the JVM to compile.
    return {
        **{name: trim_whitespace(name) for name in TEXT_COLUMNS},
        **{
            f"_long_{name}": exceeds_length(name, TEXT_LIMITS[name])
            for name in LIMITED_COLUMNS
        },
        "found": is_found(),
        "status": trim_or_default("status", SHEET_STATUS),
        "raw_date": trim_whitespace("date_calibrated"),
        "date_calibrated": parse_sheet_date("date_calibrated", col("date_kind")),
        "_values": transform(array(*READINGS), reading),
    }


@cache
def _validation_columns() -> dict[str, Column]:
    values = {name: get("_values", index) for index, name in enumerate(READINGS)}
    length_errors = {name: col(f"_long_{name}") for name in LIMITED_COLUMNS}
    reading_errors = {
        name: isnotnull(name) & isnull(value) for name, value in values.items()
    }
    column_errors = {
        **length_errors,
        **reading_errors,
        "date_calibrated": isnull("date_calibrated"),
    }
    row_errors = {
        "too_long": any_of(length_errors.values()),
        "bad_date": column_errors["date_calibrated"],
        "bad_reading": any_of(reading_errors.values()),
    }
    return {
        **values,
        **row_errors,
        "reason": first_violation(row_errors),
        "errors": all_violations(
            {
                name: column_errors[name]
                for name in SHEET_LAYOUT
                if name in column_errors
            }
        ),
        "long_columns": all_violations(length_errors),
        "snapshot_date": coalesce("date_calibrated", parse_short_year_date("raw_date")),
    }


def filter_valid_for_store(rows: DataFrame) -> DataFrame:
    """Clean raw sheet rows and keep those that are valid for the normalized load."""
    return filter_without_pushdown(
        validate_rows(rows.filter(is_found())), isnull("reason")
    )


def validate_and_number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the keyed rows, validated and given a `position` in input order, and an upper bound on that position."""
    numbered, position_bound = number_lines(rows.filter(is_found()), *INPUT_ORDER)
    columns = ("position", *INPUT_ORDER, *SHEET_LAYOUT, "raw_date", "reason", "errors")
    return validate_rows(numbered).select(*columns), position_bound


def _to_flat_schema(validated: DataFrame) -> DataFrame:
    renames = {"procedure": "procedure_name", "snapshot_date": "date_calibrated"}
    return validated.drop("date_calibrated").withColumnsRenamed(renames)


def filter_valid_for_snapshot(rows: DataFrame) -> DataFrame:
    """Return the input position and snapshot columns of the raw sheet rows that are valid for the snapshot table."""
    return _to_flat_schema(validate_rows(rows).filter("found AND NOT too_long")).select(
        *INPUT_ORDER, *SNAPSHOT_COLUMNS
    )


def snapshot_outcomes(rows: DataFrame) -> DataFrame:
    """Compute `winning_rows` and `get_snapshot_rejects` in one scan, with each result's input row count in `found`."""
    is_rejected = col("too_long")
    validated = _to_flat_schema(validate_rows(rows.filter(is_found()))).select(
        *INPUT_ORDER,
        *SNAPSHOT_COLUMNS,
        when(is_rejected, struct(*INPUT_ORDER, "raw_date", "long_columns")).alias(
            "refusal"
        ),
    )
    rebalanced = in_even_shares(validated, "serial_number")
    outcomes = last_per_key(
        rebalanced, ["serial_number", "refusal"], INPUT_ORDER, found=count("*")
    )
    return outcomes.withColumns(
        {
            "raw_date": col("refusal.raw_date"),
            "reason": when(isnotnull("refusal"), "too_long"),
            "errors": col("refusal.long_columns"),
        }
    ).drop("refusal")


def get_snapshot_rejects(rows: DataFrame) -> DataFrame:
    """Return the raw sheet rows rejected from the snapshot table. Dates and readings never cause a rejection."""
    may_be_too_long = expr(
        " OR ".join(
            f"octet_length({name}) > {TEXT_LIMITS[name]}" for name in LIMITED_COLUMNS
        )
    )
    rejected = filter_without_pushdown(
        validate_rows(rows.filter(may_be_too_long & is_found())), col("too_long")
    )
    return rejected.selectExpr(
        *INPUT_ORDER,
        "serial_number",
        "raw_date",
        "'too_long' AS reason",
        "long_columns AS errors",
    )


def winning_rows(
    rows: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS[1:], **totals: Column
) -> DataFrame:
    """Return the input position and `columns` of each serial number's last row that is valid for the snapshot table."""
    accepted = filter_valid_for_snapshot(rows).select(
        "serial_number", *INPUT_ORDER, *columns
    )
    return last_per_key(
        in_even_shares(accepted, "serial_number"),
        ["serial_number"],
        INPUT_ORDER,
        **totals,
    )
