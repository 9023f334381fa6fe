"""Queries that run a job on a working store created from a dataset and return the job's output."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from gageledger.plans import (
    edits,
    export,
    lifecycle,
    maintenance,
    summary,
)
from gageledger.reports.history import gage_totals
from gageledger.reports.summary import summarize
from gageledger.runtime import materialize, new_work_folder
from gageledger.schemas import (
    APPLIED_EDITS,
    ATTRIBUTES,
    BATCH_LOG,
    CALIBRATIONS,
    DELETE_REQUESTS,
    DELETED_ROWS,
    GAGES,
    HEADED_ROWS,
    INPUT_ORDER,
    MEASUREMENT_EDITS,
    MEASUREMENTS,
    MERGED_GAGES,
    NORMALIZED_TABLES,
    PAYLOADS,
    PUBLISHED_TABLES,
    REMOVED_COPIES,
    SHEET_ROWS,
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
    STORED_TABLES,
    SUMMARY,
    SUMMARY_CHANGES,
    SUMMARY_COLUMNS,
    Table,
)
from gageledger.sinks.database import (
    Database,
    database_or_stand_in,
    summary_view_statement,
)
from gageledger.sinks.json_lines import read_record_fields
from gageledger.sources.dataset import (
    LOAD_TIME,
    read_table,
    read_tables,
    restore_landing,
    restore_payload_files,
    create_working_store,
)
from gageledger.store import Load, Store, TableFiles, Version

log = logging.getLogger(__name__)


def _run_job(store: Store, job: Callable, *inputs) -> tuple[Version, Version]:
    """Run a job and return the store versions before and after it."""
    before = store.current()
    store.run(job, *inputs, load_time=LOAD_TIME)
    return before, store.current()


def _summarize_added_rows(
    before: Version, after: Version, **aggregations: Column
) -> DataFrame:
    added = (after.added_since(before, table) for table in (CALIBRATIONS, MEASUREMENTS))
    return summarize(after.read(GAGES), *added, **aggregations)


def upsert_measurements(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the reading edits into the measurements; return the applied edits with the old values."""
    store = create_working_store(spark, dataset, CALIBRATIONS, MEASUREMENTS)
    _, after = _run_job(
        store, edits.upsert_measurements, read_table(spark, dataset, MEASUREMENT_EDITS)
    )
    return after.read(APPLIED_EDITS)


def check_measurement_inserts(spark: SparkSession, dataset: str) -> DataFrame:
    """List the constraints that each reading edit would violate as a plain insert."""
    return edits.check_inserts(
        *read_tables(spark, dataset, MEASUREMENT_EDITS, CALIBRATIONS, MEASUREMENTS)
    )


def cascade_delete(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply the delete requests; return the log of deleted rows."""
    store = create_working_store(spark, dataset, *NORMALIZED_TABLES)
    _, after = _run_job(
        store, maintenance.cascade_delete, read_table(spark, dataset, DELETE_REQUESTS)
    )
    return after.read(DELETED_ROWS)


def remove_doubled_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate calibrations; return each removed duplicate with the id of the retained calibration."""
    _, after = _run_job(
        create_working_store(spark, dataset, CALIBRATIONS, MEASUREMENTS),
        maintenance.remove_doubled_history,
    )
    return after.read(REMOVED_COPIES)


def merge_serial_variants(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge gages with variants of the same serial number; return each removed gage with its surviving record."""
    _, after = _run_job(
        create_working_store(spark, dataset, GAGES, CALIBRATIONS),
        maintenance.merge_serial_variants,
    )
    return after.read(MERGED_GAGES)


def migrate_snapshot_to_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Migrate new snapshot records to the normalized tables; report what was added per serial number."""
    before, after = _run_job(
        create_working_store(spark, dataset, GAGES, CALIBRATIONS, SNAPSHOT),
        maintenance.migrate_snapshot,
    )
    history = (
        after.read(CALIBRATIONS)
        .groupBy("gage_id")
        .agg(
            count("*").alias("calibrations"),
            F.max("date_calibrated").alias("last_date"),
            F.max("id").alias("last_id"),
        )
    )
    gages = after.read(GAGES).join(after.read(SNAPSHOT), "serial_number", "left_semi")
    return gages.join(history, gages["id"] == history["gage_id"], "left").selectExpr(
        "serial_number",
        f"id > {before.files(GAGES).last_id} AS gage_added",
        f"coalesce(last_id > {before.files(CALIBRATIONS).last_id}, false) AS calibration_added",
        "coalesce(calibrations, 0) AS calibrations",
        "last_date",
    )


def refresh_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the summary, refresh it with the edits and deletions, and return the changed rows."""
    store = create_working_store(spark, dataset, *NORMALIZED_TABLES)
    store.run(summary.write_summary)
    _, after = _run_job(
        store,
        summary.refresh_summary,
        *read_tables(spark, dataset, MEASUREMENT_EDITS, DELETE_REQUESTS),
    )
    return after.read(SUMMARY_CHANGES)


def export_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the store as JSON Lines that the payload import can read; return the documents."""
    return export.export_payloads(
        *read_tables(spark, dataset, *NORMALIZED_TABLES),
        new_work_folder(spark, "export"),
    )


def reset_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Reset a persisted copy of the stored tables and their view; return the row counts before and after."""

    def copy_tables(load: Load) -> None:
        for table in STORED_TABLES:
            load.replace(table, read_table(spark, dataset, table))

    def get_relation_sizes(count_column: str) -> DataFrame:
        version = store.current()
        relations = {table.name: version.read(table) for table in STORED_TABLES}
        relations[SUMMARY.name] = spark.table(SUMMARY.name)
        counts = (
            df.selectExpr(
                f"'{name}' AS relation",
                f"count(*) AS {count_column}",
                f"{len(df.columns)} AS column_count",
            )
            for name, df in relations.items()
        )
        return reduce(DataFrame.unionByName, counts)

    store = create_working_store(spark, dataset)
    store.run(copy_tables)
    lifecycle.register_summary_view(store)
    before = get_relation_sizes("rows_before").drop("column_count")
    lifecycle.reset_store(store)
    return before.join(get_relation_sizes("rows_after"), "relation")


def rebuild_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Build a store from the sheet rows and payloads alone; return each gage with its totals."""
    sources = read_tables(spark, dataset, SHEET_ROWS, PAYLOADS)
    _, after = _run_job(
        create_working_store(spark, dataset), lifecycle.rebuild_store, *sources
    )
    source_counts = {
        "sheet_calibrations": count("src_file"),
        "payload_calibrations": count("seq"),
    }
    totals = gage_totals(
        *(after.read(table, lineage=True) for table in NORMALIZED_TABLES),
        **source_counts,
    )
    return totals.select(
        "serial_number", *ATTRIBUTES, *source_counts, "measurements", "last_date"
    )


def _union_normalized_tables(
    version: Version, **table_metrics: Callable[[Table], int]
) -> DataFrame:
    """Union the three normalized tables, adding the table name and any table-level metrics to each row."""
    labeled_tables = (
        version.read(table).withColumns(
            {"table_name": lit(table.name)}
            | {
                name: lit(metric(table)).cast("long")
                for name, metric in table_metrics.items()
            }
        )
        for table in NORMALIZED_TABLES
    )
    columns = (
        *GAGES.data_columns,
        *CALIBRATIONS.data_columns,
        "created_at",
        *MEASUREMENTS.data_columns,
        *table_metrics,
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_tables
    ).select("table_name", "id", *columns)


def compact_store(spark: SparkSession, dataset: str, loads: int = 10) -> DataFrame:
    """Write the normalized tables in many loads and compact them; return all rows with before and after file counts."""

    def append_bucket(load: Load, bucket: int) -> None:
        for table, df in tables.items():
            load.append(table, df.filter(pmod(F.hash("id"), lit(loads)) == bucket))

    def clear(load: Load) -> None:
        load.tables = {
            name: TableFiles(last_id=files.last_id)
            for name, files in load.tables.items()
        }

    def make_file_counter(version: Version) -> Callable[[Table], int]:
        return lambda table: len(version.read(table).inputFiles())

    tables = dict(
        zip(NORMALIZED_TABLES, read_tables(spark, dataset, *NORMALIZED_TABLES))
    )
    store = create_working_store(spark, dataset, *NORMALIZED_TABLES)
    store.run(clear)
    for bucket in range(loads):
        store.run(append_bucket, bucket, load_id=f"share {bucket}")
    before, after = _run_job(store, maintenance.compact)
    return _union_normalized_tables(
        after,
        files_before=make_file_counter(before),
        files_after=make_file_counter(after),
    )
