"""Data quality reports on the raw input: which records the loads would accept, and why the rest are rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from gageledger.functions.dates import parse_sheet_date
from gageledger.functions.readings import reading
from gageledger.functions.text import trim_whitespace
from gageledger.operators.headers import extract_file_headers, non_blank_cells
from gageledger.operators.ordered import Timeline
from gageledger.operators.payloads import judge_payloads
from gageledger.operators.sheets import (
    LIMITED_COLUMNS,
    is_found,
    validate_rows,
    filter_valid_for_store,
)
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize
from gageledger.schemas import (
    ATTRIBUTES,
    INPUT_ORDER,
    READINGS,
    SHEET_LAYOUT,
    SNAPSHOT_COLUMNS,
    TEXT_LIMITS,
)


def load_outcomes(sheet_rows: DataFrame) -> DataFrame:
    """Report whether the normalized load accepts each sheet data row, and list its invalid columns."""
    return validate_rows(sheet_rows.filter(is_found())).selectExpr(
        *INPUT_ORDER, "serial_number", "raw_date", "errors = '' AS accepted", "errors"
    )


def load_counts(sheet_rows: DataFrame) -> DataFrame:
    """Count each file's data rows, rows per error type, and rows accepted by the normalized load and snapshot sync."""
    conditions = {
        "found": "true",
        "too_long": "too_long",
        "bad_date": "bad_date",
        "bad_reading": "bad_reading",
        "imported": "reason IS NULL",
        "synced": "NOT too_long",
        "synced_without_date": "NOT too_long AND snapshot_date IS NULL",
    }
    counts = (
        expr(f"count_if(found AND {condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        validate_rows(sheet_rows)
        .groupBy("src_file")
        .agg(count("*").alias("total_rows"), *counts)
    )


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return each payload's outcome: accepted, or its first rejection reason."""
    return judge_payloads(payloads).selectExpr(
        "seq",
        "coalesce(reason, 'accepted') AS outcome",
        "serial_number",
        "kept_events",
        "dropped_events",
    )


def unresolved_rejections(sheet_rows: DataFrame) -> DataFrame:
    """Return the rejected sheet rows that have no later valid row with the same serial number and date.

    Rows without a valid date are matched on serial number alone.
    """
    columns = (*INPUT_ORDER, "serial_number", "date_calibrated", "reason")
    validated = materialize(
        validate_rows(sheet_rows.filter(is_found())).select(*columns)
    )
    # The subtotal row for a serial number has a null date, so it matches rejected rows that have no date.
    event_key = struct("serial_number", "date_calibrated").alias("event")
    last_valid = (
        validated.filter("reason IS NULL")
        .groupingSets(
            [["serial_number", "date_calibrated"], ["serial_number"]],
            "serial_number",
            "date_calibrated",
        )
        .agg(F.max(struct(*INPUT_ORDER)).alias("last_valid"))
        .select(event_key, "last_valid")
    )
    rejected = validated.filter("reason IS NOT NULL").select("*", event_key)
    return (
        skew_join(rejected, last_valid, ["event"], "left", spread_by=INPUT_ORDER)
        .filter(isnull("last_valid") | (col("last_valid") < struct(*INPUT_ORDER)))
        .select(*columns)
    )


def gage_attribute_history(sheet_rows: DataFrame) -> DataFrame:
    """Rebuild each gage's attribute history (SCD Type 2) from the valid sheet rows, as upserts do not retain it."""
    valid_rows = materialize(
        filter_valid_for_store(sheet_rows).select(
            "serial_number", *INPUT_ORDER, *ATTRIBUTES
        )
    )
    attributes = struct(*ATTRIBUTES)
    position = struct(*INPUT_ORDER)
    versioned_rows = (
        Timeline.of(valid_rows, ["serial_number"], INPUT_ORDER)
        .look_back(
            1,
            lambda window: {
                "starts": (~attributes.eqNullSafe(lag(attributes).over(window))).cast(
                    "int"
                )
            },
        )
        .sum_before("earlier_starts", col("starts"))
        .rows()
    )
    versions = versioned_rows.groupBy(
        "serial_number", expr("earlier_starts + starts AS version"), *ATTRIBUTES
    ).agg(
        F.min(position).alias("first_row"),
        F.max(position).alias("last_row"),
        count("*").alias("row_count"),
    )
    last_rows = valid_rows.groupBy("serial_number").agg(
        F.max(position).alias("last_row"), lit(True).alias("is_end")
    )
    return versions.join(last_rows, ["serial_number", "last_row"], "left").selectExpr(
        "serial_number",
        "version",
        *ATTRIBUTES,
        "first_row.*",
        "row_count",
        "is_end IS NOT NULL AS is_current",
    )


def sheet_column_profile(sheet_rows: DataFrame) -> DataFrame:
    """Profile the 24 raw sheet columns: null, blank, padded, distinct and invalid counts, and maximum length.

    Cells are counted by value first, so each distinct value is trimmed and validated once.
    """
    cells = sheet_rows.unpivot("date_kind", list(SHEET_LAYOUT), "column_name", "raw")
    date_kind = expr("IF(column_name = 'date_calibrated', date_kind, NULL) AS kind")
    # Zero-count placeholder rows keep every column in the profile even when the input is empty.
    placeholders = sheet_rows.sparkSession.range(1).select(
        explode(lit(list(SHEET_LAYOUT))).alias("column_name"), lit(0).alias("count")
    )
    value_counts = (
        cells.groupBy("column_name", "raw", date_kind)
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )

    column_name = col("column_name")
    text = col("text")
    length_limit = coalesce(
        *(
            when(column_name == column, TEXT_LIMITS[column])
            for column in LIMITED_COLUMNS
        )
    )
    is_invalid = (
        when(
            column_name == "date_calibrated",
            parse_sheet_date(text, col("kind")).isNull(),
        )
        .when(column_name.isin(*READINGS), reading(text).isNull())
        .otherwise(char_length(text) > length_limit)
    )

    def count_cells(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.withColumn("text", trim_whitespace("raw"))
        .groupBy("column_name")
        .agg(
            count_cells(text.isNull()).alias("null_count"),
            count_cells(text == "").alias("blank_count"),
            count_cells((text != "") & (text != col("raw"))).alias("padded_count"),
            count_distinct(when(text != "", text)).alias("distinct_values"),
            F.max(char_length(text)).alias("max_length"),
            count_cells(text.isNotNull() & is_invalid).alias("invalid_count"),
        )
    )


def header_drift(sheet_rows: DataFrame) -> DataFrame:
    """Report how often each sheet header is used and whether it is in the snapshot schema."""
    headers = extract_file_headers(sheet_rows).select("src_file", inline("header"))
    non_blank_counts = non_blank_cells(sheet_rows).groupBy("src_file", "place").count()
    usage = (
        headers.join(non_blank_counts, ["src_file", "place"], "left")
        .groupBy(col("name").alias("header"))
        .agg(
            count("*").alias("files"),
            count_if(col("uses") > 1).alias("files_repeating"),
            F.min("src_file").alias("first_file"),
            F.max("src_file").alias("last_file"),
            zeroifnull(F.sum("count")).alias("filled_cells"),
        )
    )
    return usage.select(
        "header",
        col("header").isin(*SNAPSHOT_COLUMNS).alias("known"),
        *usage.columns[1:],
    )
