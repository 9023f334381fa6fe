"""Streaming loads built on the batch jobs, which already prevent late rows from overwriting newer ones.

Each function starts a query that processes the available data and stops, or keeps running when
given a trigger interval such as `every="1 minute"`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gageledger.plans.edits import upsert_measurements
from gageledger.plans.intake import take_in_files
from gageledger.plans.normalized import import_payloads, import_sheet_rows
from gageledger.plans.snapshot import sync_snapshot
from gageledger.plans.upserts import filter_unlogged_rows
from gageledger.runtime import materialize
from gageledger.schemas import FILE_LOG, MEASUREMENT_EDITS, PAYLOADS, SHEET_ROWS
from gageledger.sources.landing import Landing, name_of, materialize_file_listing
from gageledger.sources.workbooks import TEMPLATE_FILENAME, extract_layout_rows
from gageledger.store import Counts, Load, Store
from gageledger.streaming.runner import start, read_table_stream


def stream_sheet_rows(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream sheet rows from a folder into the normalized tables."""
    return start(
        store,
        "sheet_rows",
        import_sheet_rows,
        read_table_stream(store.spark, folder, SHEET_ROWS),
        every=every,
    )


def stream_snapshot(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sync the snapshot table with the sheet rows that arrive in a folder."""
    return start(
        store,
        "snapshot",
        sync_snapshot,
        read_table_stream(store.spark, folder, SHEET_ROWS),
        every=every,
    )


def stream_payloads(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Import the payloads that arrive in a folder, deduplicating redeliveries by `seq`."""
    return start(
        store,
        "payloads",
        import_payloads,
        read_table_stream(store.spark, folder, PAYLOADS),
        every=every,
    )


def stream_edits(store: Store, folder: str, every: str | None = None) -> StreamingQuery:
    """Apply the measurement edits that arrive in a folder."""
    return start(
        store,
        "edits",
        upsert_measurements,
        read_table_stream(store.spark, folder, MEASUREMENT_EDITS),
        every=every,
    )


def stream_workbooks(
    store: Store, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Import each template workbook moved into a landing area exactly once.

    Spark's file source would skip some files that the batch import loads and track all the others
    on the driver, so the stream acts only as a timer. On each trigger the executors list the landing
    area once, and the store's file log determines which files are new.
    """
    rate_stream = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        store,
        "landing",
        _import_new_workbooks,
        rate_stream,
        landing,
        every=every,
        repeatable=True,
    )


def _import_new_workbooks(load: Load, tick: DataFrame, landing: Landing) -> Counts:
    templates = materialize(
        landing.files().filter(
            (name_of("src_file") == TEMPLATE_FILENAME) | col("forbidden")
        )
    )
    new_files, read_cost = materialize_file_listing(
        filter_unlogged_rows(load, templates, FILE_LOG, "src_file")
    )
    if not read_cost:
        return {}
    parts, counts = take_in_files(load, landing.read(new_files, read_cost))
    return counts | import_sheet_rows(load, extract_layout_rows(parts))
