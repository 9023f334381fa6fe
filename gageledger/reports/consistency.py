"""Integrity checks and reconciliation of the stored tables against each other and against incoming rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from gageledger.functions.text import is_filled
from gageledger.operators.checks import all_violations
from gageledger.operators.sheets import winning_rows
from gageledger.reports.history import latest_calibrations
from gageledger.runtime import materialize, small_shares
from gageledger.schemas import (
    CHECKPOINTS,
    EVENT_FIELDS,
    INPUT_ORDER,
    MEASUREMENT_KEY,
    READING_NUMBERS,
    READINGS,
    SNAPSHOT_COLUMNS,
)

_VALUE_COLUMNS = tuple(name for name in SNAPSHOT_COLUMNS if name != "serial_number")


def store_integrity_audit(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Run ten integrity checks and return the `row_count` and `first_id` of the rows that fail each one.

    Measurements are pre-aggregated by key and then by calibration before any join.
    """
    in_summary = col("checkpoint").isin(*CHECKPOINTS) & col("reading_number").isin(
        *READING_NUMBERS
    )
    stats_by_key = (
        _with_row_stats(measurements)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            _merge_row_stats().alias("rows"),
            _merge_row_stats(isnull("value")).alias("nulls"),
        )
    )
    stats_by_calibration = materialize(
        stats_by_key.groupBy("calibration_id").agg(
            _merge_row_stats().alias("rows"),
            _merge_row_stats(
                isnotnull("calibration_id") & (col("rows.row_count") > 1)
            ).alias("repeated_key"),
            _merge_row_stats(~in_summary).alias("outside_summary"),
            _merge_row_stats(of="nulls").alias("null_value"),
            count_if(in_summary & expr("nulls.row_count < rows.row_count")).alias(
                "cells"
            ),
        )
    )
    stats_by_gage = (
        _with_row_stats(calibrations)
        .groupBy("gage_id")
        .agg(_merge_row_stats().alias("rows"))
    )

    def run_checks(df: DataFrame, **checks: Column) -> DataFrame:
        totals = df.agg(*(stats.alias(name) for name, stats in checks.items()))
        return totals.unpivot([], list(checks), "check_name", "found").select(
            "check_name", "found.*"
        )

    def flag_matches(
        left: DataFrame, left_key: str, right: DataFrame, right_key: str
    ) -> DataFrame:
        return left.join(
            right.selectExpr(f"{right_key} AS {left_key}", "true AS linked"),
            left_key,
            "left",
        )

    is_unmatched = isnull("linked")
    complete = stats_by_calibration.filter(col("cells") == len(READINGS))
    check_results = (
        run_checks(
            flag_matches(_with_row_stats(gages), "id", stats_by_gage, "gage_id"),
            blank_serial=_merge_row_stats(~is_filled("serial_number")),
            never_calibrated=_merge_row_stats(is_unmatched),
        ),
        run_checks(
            flag_matches(stats_by_gage, "gage_id", gages, "id"),
            null_gage=_merge_row_stats(isnull("gage_id")),
            unknown_gage=_merge_row_stats(isnotnull("gage_id") & is_unmatched),
        ),
        run_checks(
            flag_matches(
                _with_row_stats(calibrations), "id", complete, "calibration_id"
            ),
            incomplete=_merge_row_stats(is_unmatched),
        ),
        run_checks(
            flag_matches(stats_by_calibration, "calibration_id", calibrations, "id"),
            null_calibration=_merge_row_stats(isnull("calibration_id")),
            unknown_calibration=_merge_row_stats(
                isnotnull("calibration_id") & is_unmatched
            ),
            **{
                name: _merge_row_stats(of=name)
                for name in ("repeated_key", "outside_summary", "null_value")
            },
        ),
    )
    return reduce(DataFrame.unionByName, check_results)


def _with_row_stats(df: DataFrame) -> DataFrame:
    """Add a `rows` struct with each row's initial stats: a count of 1 and its own id."""
    return df.withColumn("rows", expr("struct(1L AS row_count, id AS first_id)"))


def _merge_row_stats(condition: Column | None = None, of: str = "rows") -> Column:
    """Aggregate the (row_count, first_id) structs in column `of` over the rows that meet the condition."""
    stats = col(of) if condition is None else when(condition, col(of))
    return struct(
        zeroifnull(F.sum(stats["row_count"])).alias("row_count"),
        F.min(stats["first_id"]).alias("first_id"),
    )


def reconcile_snapshot(
    snapshot: DataFrame, gages: DataFrame, calibrations: DataFrame
) -> DataFrame:
    """Return the serial numbers for which the snapshot differs from the gage and its latest calibration."""
    latest = latest_calibrations(
        calibrations, *(name for name in EVENT_FIELDS if name != "date_calibrated")
    )
    store_state = gages.withColumnsRenamed(
        {"id": "gage_id", "procedure": "procedure_name"}
    ).join(latest, "gage_id", "left")
    joined = snapshot.select(
        "serial_number", struct(*_VALUE_COLUMNS).alias("flat")
    ).join(
        store_state.select("serial_number", struct(*_VALUE_COLUMNS).alias("store")),
        "serial_number",
        "full",
    )
    finding = "CASE WHEN store IS NULL THEN 'only_snapshot' WHEN flat IS NULL THEN 'only_store' ELSE 'differs' END"
    mismatches = all_violations(
        {
            name: expr(f"flat.{name} IS DISTINCT FROM store.{name}")
            for name in _VALUE_COLUMNS
        }
    )
    return joined.filter("flat IS DISTINCT FROM store").select(
        "serial_number",
        expr(finding).alias("finding"),
        when(isnotnull("flat") & isnotnull("store"), mismatches).alias(
            "differing_columns"
        ),
        col("flat.date_calibrated").alias("snapshot_date"),
        col("store.date_calibrated").alias("store_date"),
    )


def preview_snapshot_changes(sheet_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Dry-run the snapshot sync and return every stored value that it would overwrite or set to null."""
    stored = snapshot.select("serial_number", struct(*_VALUE_COLUMNS).alias("old"))
    stack_args = ", ".join(
        f"'{name}', STRING(old.{name}), STRING({name})" for name in _VALUE_COLUMNS
    )
    with small_shares(sheet_rows.sparkSession):
        latest_rows = materialize(winning_rows(sheet_rows))
    return (
        latest_rows.join(stored, "serial_number")
        .selectExpr(
            "serial_number",
            f"stack({len(_VALUE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
            *INPUT_ORDER,
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def stale_overwrites(sheet_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find serial numbers the snapshot sync would leave with a stale or null date, as it keeps the last input row."""
    with small_shares(sheet_rows.sparkSession):
        latest_rows = materialize(
            winning_rows(
                sheet_rows,
                ["date_calibrated"],
                newest_incoming=F.max("date_calibrated"),
            )
        )
    return (
        latest_rows.join(
            snapshot.selectExpr("serial_number", "date_calibrated AS stored_date"),
            "serial_number",
            "left",
        )
        .selectExpr(
            "serial_number",
            *INPUT_ORDER,
            "date_calibrated AS winning_date",
            "greatest(newest_incoming, stored_date) AS newest_date",
        )
        .filter("winning_date IS DISTINCT FROM newest_date")
        .withColumn("days_lost", datediff("newest_date", "winning_date"))
    )
