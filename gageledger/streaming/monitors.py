"""Streaming monitors for the sheet rows that arrive in a folder. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from gageledger.functions.text import is_failed
from gageledger.operators.sheets import validate_rows, filter_valid_for_store
from gageledger.operators.skew import skew_join
from gageledger.reports.traceability import master_fault, with_master_check
from gageledger.runtime import materialize
from gageledger.schemas import (
    CALIBRATIONS,
    DAILY_COUNTS,
    GAGES,
    INPUT_ORDER,
    MASTER,
    MASTER_ALERTS,
    OPEN_FAILURES,
    OPEN_RUNS,
    SHEET_ROWS,
)
from gageledger.store import Load, Store
from gageledger.streaming.runner import start, read_table_stream


def monitor_daily_counts(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of received, skipped, accepted and rejected rows per arrival date.

    The state is only one row per day, so no watermark is needed.
    """
    by_day = validate_rows(read_table_stream(store.spark, folder, SHEET_ROWS)).groupBy(
        expr("DATE(received_at) AS received_day")
    )
    counts = by_day.agg(
        count("*").alias("total_rows"),
        expr("count_if(NOT found) AS skipped"),
        expr("count_if(found AND reason IS NULL) AS accepted"),
    ).selectExpr("*", "total_rows - skipped - accepted AS rejected")
    metrics = counts.withColumn(
        "reject_rate", expr("try_divide(rejected, accepted + rejected)")
    )
    return start(
        store,
        DAILY_COUNTS.name,
        _write_daily_counts,
        metrics,
        every=every,
        output_mode="complete",
        repeatable=True,
    )


def _write_daily_counts(load: Load, counts: DataFrame) -> None:
    load.replace(DAILY_COUNTS, counts)


def monitor_open_failures(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of gages that failed and have not passed a calibration since."""
    rows = read_table_stream(store.spark, folder, SHEET_ROWS)
    return start(store, OPEN_FAILURES.name, _update_open_failures, rows, every=every)


def _update_open_failures(load: Load, rows: DataFrame) -> None:
    """Retain each gage's latest pass and subsequent failures, the only state that a late row can affect.

    State is stored as table rows rather than a per-key list because a run of failures is unbounded.
    Both tables are partitioned by serial number, and only partitions affected by the batch are rewritten.
    """
    new_rows = materialize(
        filter_valid_for_store(rows)
        .withColumn("failed", is_failed("status"))
        .select(*OPEN_RUNS.columns)
    )
    folders = load.folders_around(OPEN_RUNS, new_rows)
    combined = load.read(OPEN_RUNS, folders=folders).unionByName(new_rows)

    sort_key = struct("date_calibrated", *INPUT_ORDER)
    last_passes = (
        combined.filter("NOT failed")
        .groupBy("serial_number")
        .agg(F.max(sort_key).alias("last_pass"))
    )
    with_last_pass = skew_join(
        combined, last_passes, ["serial_number"], "left", spread_by=INPUT_ORDER
    )
    since_last_pass = with_last_pass.filter(
        isnull("last_pass") | (sort_key >= col("last_pass"))
    ).drop("last_pass")
    open_runs = load.replace(OPEN_RUNS, since_last_pass, folders)
    failures = (
        open_runs.filter("failed")
        .groupBy("serial_number")
        .agg(
            count("*").alias("failures"),
            F.min("date_calibrated").alias("failed_since"),
            F.max("date_calibrated").alias("last_failed"),
        )
    )
    load.replace(OPEN_FAILURES, failures, load.folders_around(OPEN_FAILURES, new_rows))


def monitor_masters(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each valid row whose master gage has no valid calibration in the store."""
    rows = read_table_stream(store.spark, folder, SHEET_ROWS)
    return start(store, MASTER_ALERTS.name, _append_master_alerts, rows, every=every)


def _append_master_alerts(load: Load, rows: DataFrame) -> None:
    usages = materialize(
        filter_valid_for_store(rows).select(
            *INPUT_ORDER, "serial_number", "date_calibrated", MASTER
        )
    )
    # Filter to the masters referenced in this batch so that only their history is shuffled.
    serials = usages.selectExpr(f"{MASTER} AS serial_number").distinct()
    masters = materialize(
        load.read(GAGES)
        .select("id", "serial_number")
        .join(serials, "serial_number", "left_semi")
    )
    master_ids = masters.selectExpr("id AS gage_id")
    history = skew_join(
        load.read(CALIBRATIONS), master_ids, ["gage_id"], "left_semi", spread_by=["id"]
    )
    alerts = with_master_check(
        usages, masters, history, spread_by=INPUT_ORDER
    ).withColumns(
        {
            "master_serial": col(MASTER),
            "master_date": col("check.date_calibrated"),
            "alert": master_fault(),
        }
    )
    load.append(MASTER_ALERTS, alerts.filter("alert IS NOT NULL"))
