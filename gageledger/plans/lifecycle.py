"""Create, reset and rebuild a store."""

from pyspark.sql import DataFrame

from gageledger.plans.normalized import import_payloads, import_sheet_rows
from gageledger.plans.summary import write_summary
from gageledger.reports.summary import calibration_summary, create_summary_view
from gageledger.schemas import (
    NORMALIZED_TABLES,
    NORMALIZED_LOGS,
    STORED_TABLES,
    SUMMARY,
    Table,
)
from gageledger.store import Counts, Load, Store


def create_tables(load: Load, *tables: Table) -> None:
    """Drop the tables, child tables first, and recreate them empty. Their id sequences restart at 1."""
    for table in reversed(tables):
        load.drop(table)
    for table in tables:
        load.replace(table, load.read(table))


def register_summary_view(store: Store) -> None:
    """Point the session's view `calibration_summary` at the store's current version."""
    create_summary_view(
        calibration_summary(*map(store.current().read, NORMALIZED_TABLES))
    )


def reset_store(store: Store) -> None:
    """Recreate the four tables and the summary view, all empty, whether or not they exist.

    The logs are also dropped, since they refer to rows that no longer exist.
    """

    def reset(load: Load) -> None:
        create_tables(load, *STORED_TABLES)
        load.tables = {table.name: load.files(table) for table in STORED_TABLES}
        load.loads.clear()

    store.spark.catalog.dropTempView(SUMMARY.name)
    store.run(reset)
    register_summary_view(store)


def rebuild_store(load: Load, rows: DataFrame, payloads: DataFrame) -> Counts:
    """Rebuild the normalized tables from scratch: import all sheet rows, then all payloads, then write the summary.

    Readers see the old tables until the new ones are complete. The old tables' logs are dropped
    with them. The file log is kept so that a stream does not reprocess its workbooks.
    """
    create_tables(load, *NORMALIZED_TABLES)
    for log in NORMALIZED_LOGS:
        load.drop(log)
    counts_by_source = {
        "rows": import_sheet_rows(load, rows),
        "payloads": import_payloads(load, payloads),
    }
    write_summary(load)
    return {
        f"{source}_{name}": count
        for source, counts in counts_by_source.items()
        for name, count in counts.items()
    }
