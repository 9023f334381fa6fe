"""Queries that replay a dataset's input through each stream and return the final state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gageledger.plans.edits import get_latest_accepted_edits
from gageledger.reports.history import gage_totals, history_totals
from gageledger.schemas import (
    ATTRIBUTES,
    CALIBRATIONS,
    DAILY_COUNTS,
    EDIT_LOG,
    FILE_LOG,
    GAGES,
    INPUT_ORDER,
    MASTER_ALERTS,
    MEASUREMENT_EDITS,
    MEASUREMENT_KEY,
    MEASUREMENTS,
    NORMALIZED_TABLES,
    OPEN_FAILURES,
    PAYLOAD_LOG,
    PAYLOADS,
    REJECTED_ROWS,
    SHEET_ROWS,
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
    WORKBOOKS,
    Table,
)
from gageledger.sources.dataset import read_table, create_working_store
from gageledger.store import Version
from gageledger.streaming import loads, monitors
from gageledger.streaming.replay import replay_rows, replay_workbooks


def _replay(
    spark: SparkSession,
    dataset: str,
    start_stream: Callable,
    feed: Table,
    *stored: Table,
) -> tuple[Version, Version]:
    """Replay all of `feed` through a stream and return the working store's versions before and after."""
    store = create_working_store(spark, dataset, *stored)
    before = store.current()
    replay_rows(store, read_table(spark, dataset, feed), start_stream)
    return before, store.current()


def stream_import_workbooks(spark: SparkSession, dataset: str) -> DataFrame:
    """Import template workbooks as they arrive and return each file's state and import totals."""
    store = create_working_store(spark, dataset, *NORMALIZED_TABLES)
    before = store.current()
    replay_workbooks(store, read_table(spark, dataset, WORKBOOKS))
    after = store.current()
    added = history_totals(
        after.added_since(before, CALIBRATIONS),
        after.added_since(before, MEASUREMENTS),
        "src_file",
    )
    rejected_counts = (
        after.read(REJECTED_ROWS).groupBy("src_file").agg(count("*").alias("rejected"))
    )
    return (
        after.read(FILE_LOG)
        .join(added, "src_file", "left")
        .join(rejected_counts, "src_file", "left")
        .fillna(0, ["calibrations", "measurements", "rejected"])
        .selectExpr(
            "src_file",
            "state",
            "calibrations + rejected AS found",
            "calibrations AS imported",
            "measurements",
            "value_sum",
        )
    )


def stream_import_sheet_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Import sheet rows as they arrive and return each upserted gage with its totals."""
    before, after = _replay(
        spark, dataset, loads.stream_sheet_rows, SHEET_ROWS, *NORMALIZED_TABLES
    )
    upserted_gages = after.read(GAGES, lineage=True).filter("src_file IS NOT NULL")
    return gage_totals(
        upserted_gages, after.read(CALIBRATIONS), after.read(MEASUREMENTS)
    ).selectExpr(
        "serial_number",
        *ATTRIBUTES,
        f"id > {before.files(GAGES).last_id} AS is_new",
        "calibrations",
        "measurements",
        "last_date",
    )


def stream_sync_snapshot(spark: SparkSession, dataset: str) -> DataFrame:
    """Sync the snapshot table as sheet rows arrive and return it with each row's source position."""
    _, after = _replay(spark, dataset, loads.stream_snapshot, SHEET_ROWS, SNAPSHOT)
    return after.read(SNAPSHOT, lineage=True).select(*SNAPSHOT_COLUMNS, *INPUT_ORDER)


def stream_import_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Import payloads as they arrive and return each upserted gage with totals for the added rows."""
    before, after = _replay(
        spark, dataset, loads.stream_payloads, PAYLOADS, *NORMALIZED_TABLES
    )
    accepted_counts = (
        after.read(PAYLOAD_LOG)
        .filter("reason IS NULL")
        .groupBy("serial_number")
        .count()
    )
    upserted_gages = after.read(GAGES, lineage=True).join(
        accepted_counts, "serial_number"
    )
    added = (after.added_since(before, table) for table in (CALIBRATIONS, MEASUREMENTS))
    return gage_totals(upserted_gages, *added).selectExpr(
        "serial_number",
        "seq AS last_seq",
        *ATTRIBUTES,
        "count AS payloads",
        "calibrations AS calibrations_added",
        "measurements AS measurements_added",
        "value_sum",
    )


def stream_measurement_edits(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply measurement edits as they arrive and return the latest accepted edits with their stored values."""
    _, after = _replay(
        spark,
        dataset,
        loads.stream_edits,
        MEASUREMENT_EDITS,
        CALIBRATIONS,
        MEASUREMENTS,
    )
    stored = (
        after.read(MEASUREMENTS, lineage=True)
        .filter("edit_id IS NOT NULL")
        .select("edit_id", "value")
        .distinct()
    )
    latest_edits = get_latest_accepted_edits(after.read(EDIT_LOG)).drop("value")
    return latest_edits.join(stored, "edit_id").select(
        "edit_id", *MEASUREMENT_KEY, "value", "edits"
    )


def stream_load_monitor(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all sheet rows and return the daily counts of received, skipped, accepted and rejected rows."""
    _, after = _replay(spark, dataset, monitors.monitor_daily_counts, SHEET_ROWS)
    return after.read(DAILY_COUNTS)


def stream_open_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all sheet rows and return the gages that failed and have not passed since."""
    _, after = _replay(spark, dataset, monitors.monitor_open_failures, SHEET_ROWS)
    return after.read(OPEN_FAILURES)


def stream_master_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all sheet rows and return the alerts for rows whose master gage was not in calibration."""
    _, after = _replay(
        spark, dataset, monitors.monitor_masters, SHEET_ROWS, GAGES, CALIBRATIONS
    )
    return after.read(MASTER_ALERTS)
