"""Queries that scan the raw input of a dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, to_json

from gageledger.operators.headers import record_fields
from gageledger.runtime import materialize, repartition_small_input, new_work_folder
from gageledger.schemas import (
    INPUT_ORDER,
    NOMINALS,
    PAYLOADS,
    SHEET_LAYOUT,
    SNAPSHOT_COLUMNS,
    WORKBOOKS,
)
from gageledger.sources import workbooks
from gageledger.sources.dataset import read_table, restore_landing
from gageledger.sources.landing import materialize_file_listing

log = logging.getLogger(__name__)


def _decode_archived_sheets(
    spark: SparkSession, dataset: str, *, or_active: bool = False
) -> DataFrame:
    return workbooks.decode_sheets(
        repartition_small_input(read_table(spark, dataset, WORKBOOKS), "src_file"),
        or_active=or_active,
    )


def select_workbooks(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the file each loader would select in each landing folder, without reading any content."""
    return workbooks.select_workbooks(read_table(spark, dataset, WORKBOOKS))


def scan_workbook_cells(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the non-empty cells of the landed workbooks, and write a list of unreadable files to a work folder."""
    landing = restore_landing(spark, dataset)
    parts_df = materialize(
        workbooks.decode_sheets(
            landing.read(*materialize_file_listing(landing.files())), or_active=True
        )
    )
    unreadable_df = parts_df.filter("error IS NOT NULL").select("src_file", "error")
    folder = new_work_folder(spark, "unreadable")
    unreadable_df.write.parquet(folder)
    log.info(
        "%d files are no readable workbooks; they are listed in %s.",
        unreadable_df.count(),
        folder,
    )
    return workbooks.cells(parts_df)


def workbook_intake_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report whether the positional loaders can read each landed file, with the reason if they cannot."""
    return workbooks.intake_report(_decode_archived_sheets(spark, dataset))


def scan_sheet_positional(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the data rows of each workbook's input sheet, with their typed cells as JSON."""
    rows_df = workbooks.extract_cell_rows(
        _decode_archived_sheets(spark, dataset)
    ).filter("src_row > 1")
    return rows_df.select(*INPUT_ORDER, to_json("cells").alias("cells"))


def scan_sheet_header(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the cells of each workbook's input sheet, with field names taken from the header row."""
    records_df = record_fields(
        materialize(
            workbooks.extract_cell_rows(_decode_archived_sheets(spark, dataset))
        )
    )
    return records_df.select(*INPUT_ORDER, inline("fields")).select(
        *INPUT_ORDER, "name", "cell.*"
    )


def scan_sheet_fallback(spark: SparkSession, dataset: str) -> DataFrame:
    """Report which sheet the header import reads per workbook: the input sheet, or the active sheet as a fallback."""
    readable_df = _decode_archived_sheets(spark, dataset, or_active=True).filter(
        "part = 0 AND error IS NULL"
    )
    used_fallback = col("sheet_name") != workbooks.INPUT_SHEET
    return readable_df.select(
        "src_file", "sheet_name", used_fallback.alias("fell_back"), "width", "data_rows"
    )


def filter_short_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the serial number of each data row, skipping input sheets too narrow to contain that column."""
    serial_index = SHEET_LAYOUT.index("serial_number")
    rows_df = workbooks.extract_cell_rows(
        _decode_archived_sheets(spark, dataset).filter(col("width") > serial_index)
    ).filter("src_row > 1")
    return rows_df.select(
        *INPUT_ORDER, get("cells", serial_index)["text"].alias("serial_number")
    )


def project_positional(spark: SparkSession, dataset: str) -> DataFrame:
    """Map the rows of all workbooks in the entry layout to its 24 named columns by position."""
    return workbooks.extract_layout_rows(_decode_archived_sheets(spark, dataset))


def project_flat(spark: SparkSession, dataset: str) -> DataFrame:
    """Project the rows of all workbooks in the entry layout to the 15 snapshot columns."""
    rows_df = project_positional(spark, dataset).withColumnRenamed(
        "procedure", "procedure_name"
    )
    return rows_df.select(*INPUT_ORDER, *SNAPSHOT_COLUMNS)
