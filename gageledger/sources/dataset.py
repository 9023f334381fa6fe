"""Dataset readers. A dataset is either a folder of `<name>.parquet` tables or the root of a store."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gageledger.runtime import repartition_small_input, new_work_folder
from gageledger.schemas import (
    INPUT_ORDER,
    INPUT_TABLES,
    PAYLOADS,
    SHEET_ROWS,
    STORED_TABLES,
    TRIAL_RECORDS,
    WORKBOOKS,
    Table,
)
from gageledger.sources.landing import Landing
from gageledger.store import Store, TableFiles, Version, adopt_tables

# Loads into a working store use a fixed timestamp so that results are reproducible.
LOAD_TIME = datetime(2027, 1, 1)


def open_dataset(spark: SparkSession, dataset: str) -> Version:
    """Open the folder's Parquet tables. If it is a store, stored tables come from its current version."""
    version = Store(spark, dataset).current()
    parquet_tables = INPUT_TABLES if version.number else (*INPUT_TABLES, *STORED_TABLES)
    table_files = {
        table.name: TableFiles([f"{table.name}.parquet"]) for table in parquet_tables
    }
    return replace(version, tables=table_files | version.tables)


def read_table(spark: SparkSession, dataset: str, table: Table) -> DataFrame:
    return open_dataset(spark, dataset).read(table)


def read_tables(spark: SparkSession, dataset: str, *tables: Table) -> list[DataFrame]:
    return list(map(open_dataset(spark, dataset).read, tables))


def read_sheet_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the raw sheet rows, repartitioning small inputs so that cleaning uses all cores."""
    return repartition_small_input(read_table(spark, dataset, SHEET_ROWS), *INPUT_ORDER)


def read_trial_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the trial records, repartitioning small inputs so that reshaping uses all cores."""
    return repartition_small_input(
        read_table(spark, dataset, TRIAL_RECORDS), "record_id"
    )


def create_working_store(spark: SparkSession, dataset: str, *tables: Table) -> Store:
    """Create a store in the shared folder, seeded with the dataset's `tables`. The originals are never modified."""
    store = Store(spark, new_work_folder(spark, "store"))
    if tables:
        store.run(adopt_tables, open_dataset(spark, dataset), *tables)
    return store


def restore_payload_files(spark: SparkSession, dataset: str) -> str:
    """Write the dataset's archived payloads as JSON Lines to a new shared work folder and return its path."""
    folder = new_work_folder(spark, "payloads")
    read_table(spark, dataset, PAYLOADS).select("seq", "body").write.json(folder)
    return folder


def restore_landing(spark: SparkSession, dataset: str) -> Landing:
    """Restore the dataset's archived workbooks as files to a new landing area in the shared folder."""
    landing = Landing(spark, new_work_folder(spark, "landing"), escaped=True)
    landing.restore(read_table(spark, dataset, WORKBOOKS))
    return landing
