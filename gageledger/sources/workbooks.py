"""Select workbooks and decode them into rows, in parallel across files."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from gageledger.operators.checks import first_violation
from gageledger.operators.sheets import cells_to_columns
from gageledger.schemas import CELL, INT, LONG, SHEET_LAYOUT, TEXT, struct_of
from gageledger.sources import xlsx
from gageledger.sources.landing import Batches, folder_of, name_of

# Pickle the decoder by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The entry template, its data sheet, and the file name prefix each loader falls back to if the template is missing.
TEMPLATE_FILENAME = "calibration_template_v2.xlsx"
INPUT_SHEET = "MAIN_INPUT"
NORMALIZED_PREFIX = "calibration_template_v2"
SNAPSHOT_PREFIX = "calibration_template"

# Keep parts small because Spark reads thousands of them at a time once they are materialized.
_ROWS_PER_PART = 32
_ROWS_PER_BATCH = 1_000
# Sheets that reach this limit are decoded a second time rather than buffered in memory.
_ROWS_IN_MEMORY = 50_000
_SHEET_PARTS_SCHEMA = struct_of(
    src_file=TEXT,
    part=INT,
    error=TEXT,
    sheets=INT,
    active_sheet=TEXT,
    sheet_name=TEXT,
    width=INT,
    data_rows=LONG,
    rows=ArrayType(struct_of(src_row=LONG, cells=ArrayType(CELL))),
)


def select_template(value: Column, prefix: str | None) -> Column:
    """Build an aggregate that returns `value` for a folder's template, falling back to the first `<prefix>*.xlsx`."""
    filename = name_of("src_file")
    is_candidate = (
        filename == TEMPLATE_FILENAME
        if prefix is None
        else filename.startswith(prefix) & filename.endswith(".xlsx")
    )
    return min_by(
        value, when(is_candidate, struct(filename != TEMPLATE_FILENAME, filename))
    )


def select_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the name of the file each loader would read in each folder, or null if none matches."""
    filename = name_of("src_file")
    return files_df.groupBy(folder_of("src_file").alias("folder")).agg(
        count("*").alias("files"),
        select_template(filename, NORMALIZED_PREFIX).alias("normalized_pick"),
        select_template(filename, SNAPSHOT_PREFIX).alias("snapshot_pick"),
        select_template(filename, None).alias("header_pick"),
    )


def decode_sheets(
    files_df: DataFrame, sheet: str = INPUT_SHEET, *, or_active: bool = False
) -> DataFrame:
    """Decode one sheet of each file (`src_file`, `content`), splitting its `rows` into numbered parts.

    Every file produces a part 0 that includes its metadata: `error` if it is unreadable, otherwise
    `sheets` and `active_sheet`, plus `sheet_name`, `width` and `data_rows` if the sheet exists.
    With `or_active`, fall back to the active sheet when the requested one is missing.
    """
    decode = partial(
        _decode_batches, sheet, or_active, to_arrow_schema(_SHEET_PARTS_SCHEMA)
    )
    return files_df.select("src_file", "content").mapInArrow(
        decode, _SHEET_PARTS_SCHEMA
    )


def extract_cell_rows(parts_df: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, including the header, with `cells` starting at column A."""
    return parts_df.select("src_file", "sheet_name", inline("rows"))


def cells(parts_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its row and column numbers in the sheet."""
    exploded_df = extract_cell_rows(parts_df).select(
        "src_file", "sheet_name", "src_row", posexplode("cells")
    )
    return exploded_df.where("col IS NOT NULL").selectExpr(
        "src_file",
        "sheet_name",
        "src_row",
        "pos + 1 AS src_column",
        "col.kind",
        "col.text",
    )


def extract_layout_rows(parts_df: DataFrame) -> DataFrame:
    """Return the raw data rows of sheets that are wide enough for the entry layout."""
    return cells_to_columns(
        extract_cell_rows(parts_df.where(col("width") >= len(SHEET_LAYOUT))).where(
            "src_row > 1"
        )
    )


def sheet_state(min_width: int, valid_state: str, **extra_checks: Column) -> Column:
    """Return the first reason a decoded sheet cannot be loaded, or `valid_state` if there is none."""
    return first_violation(
        {
            "unreadable": isnotnull("error"),
            "no_sheet": isnull("sheet_name"),
            **extra_checks,
            "narrow": col("width") < min_width,
            valid_state: lit(True),
        }
    )


def intake_report(parts_df: DataFrame) -> DataFrame:
    """Report whether the positional loaders can read each file, with the reason if they cannot."""
    state = sheet_state(len(SHEET_LAYOUT), "ok", empty=col("data_rows") == 0)
    return parts_df.where("part = 0").select(
        "src_file", state.alias("state"), "sheets", "active_sheet", "width", "data_rows"
    )


def _decode_batches(
    sheet: str, or_active: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    parts, batch_size = [], 0
    for batch in batches:
        for src_file, content in zip(batch["src_file"], batch["content"]):
            for part_number, part in enumerate(
                _iter_sheet_parts(content.as_py(), sheet, or_active)
            ):
                parts.append(
                    {"src_file": src_file.as_py(), "part": part_number, **part}
                )
                batch_size += 1 + len(part["rows"])
                if batch_size >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(parts, schema)
                    parts, batch_size = [], 0
    yield pa.RecordBatch.from_pylist(parts, schema)


def _iter_sheet_parts(
    content: bytes | None, sheet: str, or_active: bool
) -> Iterator[dict]:
    metadata = {"error": "The file is gone or may not be read"}
    rows = []
    try:
        if content is not None:
            metadata, rows = _read_sheet(xlsx.Workbook(content), sheet, or_active)
    except xlsx.CORRUPT_FILE_ERRORS as error:
        metadata = {"error": f"{type(error).__name__}: {error}"}
    for part in batched(rows, _ROWS_PER_PART) if rows else [()]:
        yield {**metadata, "rows": part}


def _read_sheet(
    workbook: xlsx.Workbook, sheet: str, or_active: bool
) -> tuple[dict, Iterable]:
    """Return a sheet's metadata and rows.

    The whole sheet is scanned first, so a truncated or corrupt sheet never produces partial output.
    """
    metadata = {
        "sheets": len(workbook.sheet_names),
        "active_sheet": workbook.active_sheet,
    }
    if sheet not in workbook.sheet_names:
        if not or_active:
            return metadata, []
        sheet = workbook.active_sheet
    buffered_rows, width, data_row_count = [], 0, 0
    for row_number, row in workbook.rows(sheet):
        width = max(width, len(row))
        data_row_count = data_row_count + (row_number > 1)
        if len(buffered_rows) < _ROWS_IN_MEMORY:
            buffered_rows.append((row_number, row))
    metadata |= {"sheet_name": sheet, "width": width, "data_rows": data_row_count}
    return metadata, (
        buffered_rows if len(buffered_rows) < _ROWS_IN_MEMORY else workbook.rows(sheet)
    )
