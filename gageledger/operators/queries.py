"""Standalone queries that run individual load steps against a dataset.

None of them writes to a store, so they are a good starting point for debugging unexpected load results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    inline_outer,
    isnull,
    struct,
)

from gageledger.functions.cells import cell_value
from gageledger.functions.dates import parse_payload_date, timestamp_literal
from gageledger.functions.readings import reading, reading_or_zero
from gageledger.functions.trials import trial_nominal, trial_number
from gageledger.operators import (
    checks,
    headers,
    merge,
    ordered,
    reshape,
    sheets,
    trials,
)
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, small_shares, repartition_small_input
from gageledger.schemas import (
    ATTRIBUTES,
    CALIBRATIONS,
    CHECKPOINTS,
    GAGES,
    HEADED_ROWS,
    INPUT_ORDER,
    MEASUREMENT_EDITS,
    MEASUREMENTS,
    PAYLOADS,
    READINGS,
    SHEET_ROWS,
    SHEET_STATUS,
    SNAPSHOT,
    TRIAL_RECORDS,
)
from gageledger.sources.dataset import (
    LOAD_TIME,
    read_sheet_rows,
    read_table,
    read_tables,
    read_trial_records,
)


def _read_keyed_rows(spark: SparkSession, dataset: str) -> DataFrame:
    return sheets.validate_rows(
        read_sheet_rows(spark, dataset).filter(sheets.is_found())
    )


def project_headers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each record's cells by trimmed header name, keeping the rightmost of any duplicate headers."""
    records = headers.record_fields(read_table(spark, dataset, HEADED_ROWS))
    return records.select(*INPUT_ORDER, inline("fields")).select(
        *INPUT_ORDER, "name", "cell.*"
    )


def normalize_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Normalize values as the header import does: trim text, convert blanks to null and format datetimes as ISO."""
    value = cell_value(struct("kind", "text")).alias("value")
    return project_headers(spark, dataset).select(*INPUT_ORDER, "name", value)


def filter_blank_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the input positions of the non-blank rows in sheets with headers."""
    return headers.non_blank_rows(read_table(spark, dataset, HEADED_ROWS)).select(
        *INPUT_ORDER
    )


def apply_defaults(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each record's status and timestamp, using defaults only where its sheet omits the column."""
    rows = read_table(spark, dataset, HEADED_ROWS)
    records = headers.select_by_header(
        rows, ("serial_number", "status"), {"status": SHEET_STATUS}
    )
    return checks.with_defaults(
        records.drop("kinds"), {"updated_at": timestamp_literal(LOAD_TIME)}
    )


def check_unique(spark: SparkSession, dataset: str) -> DataFrame:
    """Return records whose serial number is duplicated in their batch or already exists in the snapshot table."""
    rows, snapshot = read_tables(spark, dataset, HEADED_ROWS, SNAPSHOT)
    records = materialize(
        headers.select_by_header(rows, ("serial_number",), {}).drop("kinds")
    )
    duplicate_keys = checks.find_duplicate_keys(records, ["src_file", "serial_number"])
    flagged = checks.flag_existing_keys(
        records, snapshot, ["serial_number"], "in_table", spread_by=INPUT_ORDER
    )
    flagged = checks.flag_matching_keys(
        flagged, duplicate_keys, "in_batch", spread_by=INPUT_ORDER
    )
    return flagged.filter("in_batch OR in_table").select(
        *INPUT_ORDER, "serial_number", "in_batch", "in_table"
    )


def filter_missing_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Return sheet rows that have a serial number, leaving it untrimmed."""
    keyed_rows = read_table(spark, dataset, SHEET_ROWS).filter(sheets.is_found())
    return keyed_rows.select(*INPUT_ORDER, "serial_number", "serial_kind")


def clean_text(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the text columns of the keyed sheet rows, cleaned for storage."""
    return _read_keyed_rows(spark, dataset).select(*INPUT_ORDER, *sheets.TEXT_COLUMNS)


def parse_dates_lenient(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each keyed row's raw date and the dates parsed by the normalized load and the snapshot sync."""
    return _read_keyed_rows(spark, dataset).select(
        *INPUT_ORDER, "raw_date", "date_calibrated", "snapshot_date"
    )


def cast_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each distinct string in the reading columns with its count and parsed value (null if invalid)."""
    cells = (
        read_table(spark, dataset, SHEET_ROWS)
        .select(explode(array(*READINGS)).alias("text"))
        .dropna()
    )
    return (
        cells.groupBy("text")
        .agg(count("*").alias("cells"))
        .withColumn("value", reading(col("text")))
    )


def check_required(spark: SparkSession, dataset: str) -> DataFrame:
    """Return keyed sheet rows whose required calibration date is missing or invalid."""
    undated = checks.filter_without_pushdown(
        _read_keyed_rows(spark, dataset), col("bad_date")
    )
    return undated.select(*INPUT_ORDER, "serial_number", "raw_date")


def check_lengths(spark: SparkSession, dataset: str) -> DataFrame:
    """Return keyed sheet rows that exceed a length limit, with the names of the offending columns."""
    rejected = sheets.get_snapshot_rejects(read_table(spark, dataset, SHEET_ROWS))
    return rejected.select(*INPUT_ORDER, "serial_number", "errors")


def split_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag each keyed sheet row as accepted or rejected as a whole, with the first rejection reason."""
    return _read_keyed_rows(spark, dataset).selectExpr(
        *INPUT_ORDER, "reason IS NULL AS accepted", "reason"
    )


def unpivot_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Unpivot the valid sheet rows into one measurement per non-null reading."""
    return reshape.unpivot_readings(
        sheets.filter_valid_for_store(read_sheet_rows(spark, dataset)), INPUT_ORDER
    ).drop("slot")


def filter_null_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the non-null measurements, and the zeros among them, per file and reading column."""
    return (
        unpivot_readings(spark, dataset)
        .groupBy("src_file", "checkpoint", "reading_number")
        .agg(
            count("*").alias("measurements"), count_if(col("value") == 0).alias("zeros")
        )
    )


def _max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def assign_ids(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign candidate calibration ids to the keyed sheet rows in input order, above the highest existing id."""
    rows, calibrations = read_tables(spark, dataset, SHEET_ROWS, CALIBRATIONS)
    numbered, _ = sheets.validate_and_number_rows(rows)
    return numbered.select(
        *INPUT_ORDER, (col("position") + _max_id(calibrations)).alias("id")
    )


def _events_and_gages(spark: SparkSession, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid sheet rows and their upserted gages."""
    rows, existing = read_tables(spark, dataset, SHEET_ROWS, GAGES)
    valid = checks.filter_without_pushdown(
        sheets.validate_and_number_rows(rows)[0], isnull("reason")
    )
    events = materialize(
        valid.select("position", *INPUT_ORDER, "serial_number", *ATTRIBUTES)
    )
    incoming = merge.incoming_gages(
        events, (), _max_id(existing), timestamp_literal(LOAD_TIME)
    )
    return events, materialize(merge.upserted_serials(existing, incoming))


def upsert_gages(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the gages table after upserting the valid sheet rows. New gages get an id and the load time."""
    _, gages = _events_and_gages(spark, dataset)
    return merge.apply_changes(read_table(spark, dataset, GAGES), gages)


def upsert_snapshot(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the snapshot after upserting the sheet rows. New rows get an id; all upserted rows get the load time."""
    existing = read_table(spark, dataset, SNAPSHOT)
    with small_shares(spark):
        outcomes, _ = ordered.number_rows(
            sheets.snapshot_outcomes(read_sheet_rows(spark, dataset))
        )
    incoming = merge.incoming_flat_rows(
        outcomes, _max_id(existing), timestamp_literal(LOAD_TIME)
    )
    return merge.apply_changes(
        existing, merge.upserted_serials(existing, incoming.drop(*INPUT_ORDER))
    )


def resolve_parent_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Resolve each valid sheet row's `gage_id` foreign key to an existing or new gage."""
    return merge.with_gage_ids(*_events_and_gages(spark, dataset)).select(
        *INPUT_ORDER, "serial_number", "gage_id"
    )


def parse_trial_names(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each distinct trial column name in the test records with its count, nominal and trial number."""
    names = read_table(spark, dataset, TRIAL_RECORDS).select(
        explode("trial_fields.name").alias("name")
    )
    name = col("name")
    name_counts = names.groupBy("name").agg(count("*").alias("fields"))
    return name_counts.withColumns(
        {"nominal": trial_nominal(name), "trial": trial_number(name)}
    ).dropna(subset="trial")


def unpivot_trials(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per test record, nominal and trial, keeping the last of any duplicate fields."""
    exploded = trials.extract_trials(read_trial_records(spark, dataset)).select(
        "record_id", inline_outer("trials")
    )
    return exploded.dropna(subset="trial").drop("place")


def align_trials(spark: SparkSession, dataset: str) -> DataFrame:
    """Align trials 2 and 3 with the nominals of trial 1 in each test record."""
    return trials.trial_lines(read_trial_records(spark, dataset))


def sort_nominals(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each nominal's sort position within its test record: numbers by value, then labels."""
    return trials.trial_matrix(read_trial_records(spark, dataset)).select(
        "record_id", "nominal", "position"
    )


def check_references(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the measurement edits that reference a nonexistent calibration."""
    edits, calibrations = read_tables(spark, dataset, MEASUREMENT_EDITS, CALIBRATIONS)
    children = edits.select("edit_id", "calibration_id").dropna().distinct()
    parents = calibrations.selectExpr("id AS calibration_id")
    return skew_join(
        children, parents, ["calibration_id"], "left_anti", spread_by=["edit_id"]
    ).select(*children.columns)


def pivot_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Pivot the stored measurements into one row of nine readings per calibration id."""
    return reshape.pivot_readings(read_table(spark, dataset, MEASUREMENTS))
