"""Test workbook scans and loads against a naive reader whose cells are fed to the reference SQL queries."""

import io
import json
import random
from datetime import datetime
from fnmatch import fnmatchcase
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import FileSelector

from gageledger.catalog import QUERIES
from gageledger.schemas import (
    CALIBRATIONS,
    HEADED_ROWS,
    READINGS,
    SHEET_LAYOUT,
    SHEET_ROWS,
    WORKBOOKS,
)
from gageledger.sources import workbooks
from gageledger.sources.dataset import read_table
from gageledger.sources.landing import Landing
from gageledger.sources.xlsx import Workbook
from gageledger.sql_twins import get_reference_sql
from gageledger.streaming.loads import stream_workbooks
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    on_both_datasets,
    run_sql,
)
from tests.odd_data import arrow_table
from tests.records import sheet_row
from tests.xlsx_files import naive_read_workbook, build_xlsx_package, build_workbook

TEMPLATE_FILENAME = "calibration_template_v2.xlsx"


@cache
def books(dataset: str) -> dict[str, tuple | None]:
    files = pq.read_table(f"{dataset}/workbooks.parquet").to_pylist()
    return {file["src_file"]: naive_read_workbook(file["content"]) for file in files}


def get_selected_files(dataset: str, pattern: str) -> list[str]:
    selected_by_folder = {}
    for path in sorted(books(dataset)):
        folder, _, name = path.rpartition("/")
        if name == TEMPLATE_FILENAME or (
            fnmatchcase(name, pattern) and folder not in selected_by_folder
        ):
            selected_by_folder[folder] = path
    return list(selected_by_folder.values())


def sheets(
    dataset: str, paths=None, or_active: bool = False
) -> dict[str, tuple[str, dict]]:
    selected_sheets = {}
    for path in books(dataset) if paths is None else paths:
        all_sheets, active_sheet = books(dataset)[path] or ({}, None)
        name = (
            active_sheet
            if or_active and "MAIN_INPUT" not in all_sheets
            else "MAIN_INPUT"
        )
        if name in all_sheets:
            selected_sheets[path] = (name, all_sheets[name])
    return selected_sheets


def max_column(cells: dict) -> int:
    return max((column for _, column in cells), default=0)


def data_rows(cells: dict) -> list[int]:
    return sorted({row for row, _ in cells if row > 1})


def build_layout_rows(dataset: str, paths=None) -> list[dict]:
    rows = []
    for path, (_, cells) in sheets(dataset, paths).items():
        for row_num in data_rows(cells) if max_column(cells) >= 24 else ():
            fields = {
                name: cells.get((row_num, column), (None, None))
                for column, name in enumerate(SHEET_LAYOUT, 1)
            }
            texts = {
                name: (
                    str(int(text == "True"))
                    if kind == "bool" and name in READINGS
                    else text
                )
                for name, (kind, text) in fields.items()
            }
            kinds = {
                "serial_kind": fields["serial_number"][0],
                "date_kind": fields["date_calibrated"][0],
            }
            rows.append({"src_file": path, "src_row": row_num, **texts, **kinds})
    return rows


def build_cell_rows(dataset: str, paths=None, or_active: bool = False) -> list[dict]:
    rows = []
    for path, (_, cells) in sheets(dataset, paths, or_active).items():
        for row_num in {row for row, _ in cells}:
            row_cells = [
                cells.get((row_num, n + 1))
                for n in range(max(c for row, c in cells if row == row_num))
            ]
            typed_cells = [
                cell and {"kind": cell[0], "text": cell[1]} for cell in row_cells
            ]
            rows.append({"src_file": path, "src_row": row_num, "cells": typed_cells})
    return rows


def run_equivalent_sql(query_name: str, dataset: str, table, rows: list[dict]):
    return run_sql(
        dataset,
        get_reference_sql(QUERIES[query_name]),
        **{table.name: arrow_table(table, rows)},
    )


@on_both_datasets("scan_workbook_cells")
def test_every_cell_is_scanned(result, datasets, query, dataset):
    expected = [
        {
            "src_file": path,
            "sheet_name": name,
            "src_row": row,
            "src_column": column,
            "kind": kind,
            "text": text,
        }
        for path, (name, cells) in sheets(datasets[dataset], or_active=True).items()
        for (row, column), (kind, text) in cells.items()
    ]
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@on_both_datasets("workbook_intake_report")
def test_intake_report_classifies_every_file(result, datasets, query, dataset):
    expected = []
    for path, workbook in books(datasets[dataset]).items():
        row = {"src_file": path, "state": "unreadable"}
        row |= dict.fromkeys(["sheets", "active_sheet", "width", "data_rows"])
        if workbook:
            row |= {
                "state": "no_sheet",
                "sheets": len(workbook[0]),
                "active_sheet": workbook[1],
            }
        if workbook and (cells := workbook[0].get("MAIN_INPUT")) is not None:
            state = (
                "empty"
                if not data_rows(cells)
                else "narrow" if max_column(cells) < 24 else "ok"
            )
            row |= {
                "state": state,
                "width": max_column(cells),
                "data_rows": len(data_rows(cells)),
            }
        expected.append(row)
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@on_both_datasets("scan_sheet_positional")
def test_positional_scan_preserves_empty_cells(result, datasets, query, dataset):
    rows = [
        row | {"cells": json.loads(row["cells"])}
        for row in result(query, dataset).to_pylist()
    ]
    assert_same_rows(
        rows, [row for row in build_cell_rows(datasets[dataset]) if row["src_row"] > 1]
    )


@on_both_datasets("scan_sheet_header")
def test_header_scan_maps_cells_to_column_names(result, datasets, query, dataset):
    expected = run_equivalent_sql(
        "project_headers",
        datasets[dataset],
        HEADED_ROWS,
        build_cell_rows(datasets[dataset]),
    )
    assert_same_table(result(query, dataset), expected)


@on_both_datasets("scan_sheet_fallback")
def test_missing_sheet_falls_back_to_active_sheet(result, datasets, query, dataset):
    expected = [
        {"src_file": path, "sheet_name": name, "fell_back": name != "MAIN_INPUT"}
        | {"width": max_column(cells), "data_rows": len(data_rows(cells))}
        for path, (name, cells) in sheets(datasets[dataset], or_active=True).items()
    ]
    assert any(row["fell_back"] for row in expected)
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@on_both_datasets("filter_short_rows")
def test_drops_rows_too_short_for_serial_number_column(
    result, datasets, query, dataset
):
    expected = [
        {
            "src_file": path,
            "src_row": row,
            "serial_number": cells.get((row, 7), (None, None))[1],
        }
        for path, (_, cells) in sheets(datasets[dataset]).items()
        for row in data_rows(cells)
        if max_column(cells) >= 7
    ]
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@on_both_datasets("project_positional")
def test_positional_projection_maps_cells_to_layout_columns(
    result, datasets, query, dataset
):
    assert_same_rows(
        result(query, dataset).to_pylist(), build_layout_rows(datasets[dataset])
    )


@on_both_datasets("project_flat")
def test_flat_projection_excludes_readings(result, datasets, query, dataset):
    excluded_columns = {*READINGS, "procedure", "serial_kind", "date_kind"}
    expected = [
        {name: row[name] for name in row.keys() - excluded_columns}
        | {"procedure_name": row["procedure"]}
        for row in build_layout_rows(datasets[dataset])
    ]
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@on_both_datasets("stream_import_workbooks")
def test_stream_reports_every_template_once(result, datasets, query, dataset):
    folder = datasets[dataset]
    templates = get_selected_files(folder, TEMPLATE_FILENAME)
    rows = build_layout_rows(folder, templates)
    readable_sheets = sheets(folder, templates)
    counts = {
        row["src_file"]: row
        for row in run_equivalent_sql(
            "load_counts", folder, SHEET_ROWS, rows
        ).to_pylist()
    }
    readings = run_equivalent_sql(
        "unpivot_readings", folder, SHEET_ROWS, rows
    ).to_pylist()
    expected = []
    for path in templates:
        state = "no_sheet" if books(folder)[path] else "unreadable"
        if path in readable_sheets:
            state = "loaded" if max_column(readable_sheets[path][1]) >= 24 else "narrow"
        values = [row["value"] for row in readings if row["src_file"] == path]
        expected.append(
            {"src_file": path, "state": state}
            | {
                "measurements": len(values),
                "value_sum": sum(values) if values else None,
            }
            | {
                name: counts.get(path, {}).get(name, 0)
                for name in ("found", "imported")
            }
        )
    assert_same_rows(result(query, dataset).to_pylist(), expected)


@pytest.mark.parametrize(
    ("xml", "cell"),
    [
        ('<c t="s"><v>0</v></c>', ("text", "rich text")),
        ('<c t="str"><f>A1</f><v> cached </v></c>', ("text", " cached ")),
        ('<c t="e"><f>1/0</f><v>#DIV/0!</v></c>', ("text", "#DIV/0!")),
        ("<c><f>1+1</f><v>2</v></c>", ("int", "2")),
        ("<c><v>9.100</v></c>", ("float", "9.1")),
        ("<c><v>5.0000000000000002E-5</v></c>", ("float", "5e-05")),
        ('<c s="4"><v>2.0</v></c>', ("float", "2.0")),
        ('<c s="5"><v>0.5</v></c>', ("float", "0.5")),
        ('<c t="b"><v>0</v></c>', ("bool", "False")),
        ('<c s="3"><v>46183</v></c>', ("datetime", "2026-06-10 00:00:00")),
        (
            '<c s="2"><v>46183.500001</v></c>',
            ("datetime", "2026-06-10 12:00:00.086000"),
        ),
        ('<c s="1"><v>59</v></c>', ("datetime", "1900-02-28 00:00:00")),
        ('<c s="1"><v>61</v></c>', ("datetime", "1900-03-01 00:00:00")),
        ('<c s="1"><v>99999999</v></c>', ("text", "#VALUE!")),
        (
            '<c t="d"><v>2026-06-10T08:00:00Z</v></c>',
            ("datetime", "2026-06-10 08:00:00"),
        ),
    ],
)
def test_cell_kinds(xml, cell):
    shared_strings = '<si><r><t xml:space="preserve">rich </t></r><r><t>text</t></r><rPh><t>sound</t></rPh></si>'
    content = build_xlsx_package(
        {"S": f'<row r="3"><c s="4"/>{xml}<c r="Z3" s="1"/></row><row/>'},
        shared_strings,
    )
    assert list(Workbook(content).rows("S")) == [(3, [None, cell])]


def test_dates_use_workbook_epoch():
    content = build_xlsx_package(
        {"S": '<row><c s="1"><v>44721</v></c></row>'}, from_1904=True
    )
    assert list(Workbook(content).rows("S")) == [
        (1, [("datetime", "2026-06-10 00:00:00")])
    ]


@pytest.mark.parametrize("rows_in_memory", [10, 10_000])
def test_large_sheet_yields_all_rows_and_truncated_sheet_yields_none(
    frame, monkeypatch, rows_in_memory
):
    monkeypatch.setattr(workbooks, "_ROWS_IN_MEMORY", rows_in_memory)
    rows = "".join(f"<row><c><v>{row_num}</v></c></row>" for row_num in range(1, 2501))
    # The second sheet is corrupted on purpose.
    contents = {
        "long": build_xlsx_package({"MAIN_INPUT": rows}),
        "broken": build_xlsx_package({"MAIN_INPUT": f"{rows}<row><c>"}),
    }
    decoded_df = workbooks.decode_sheets(
        frame(WORKBOOKS, [{"src_file": k, "content": v} for k, v in contents.items()])
    )
    cells = workbooks.cells(decoded_df).select("src_file", "src_row", "text").collect()
    assert sorted(map(tuple, cells)) == [
        ("long", row_num, str(row_num)) for row_num in range(1, 2501)
    ]


def test_scan_tolerates_corrupt_files(frame):
    # Fuzz both the raw archive bytes and the XML inside the archive.
    rng = random.Random(0)
    valid_xlsx = build_workbook([["text", 1, 0.5, True, datetime(2026, 6, 10)]] * 2)
    with ZipFile(io.BytesIO(valid_xlsx)) as archive:
        members = {name: archive.read(name) for name in archive.namelist()}

    def corrupt_byte(data: bytes, alphabet: bytes) -> bytes:
        offset = rng.randrange(len(data))
        return data[:offset] + bytes([rng.choice(alphabet)]) + data[offset + 1 :]

    def corrupt_member(member_name: str) -> bytes:
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for name, data in members.items():
                archive.writestr(
                    name,
                    corrupt_byte(data, b'09-.eAz"< ') if name == member_name else data,
                )
        return buffer.getvalue()

    contents = [corrupt_byte(valid_xlsx, bytes(range(256))) for _ in range(3000)] + [
        *map(corrupt_member, list(members) * 1000)
    ]
    files_df = frame(
        WORKBOOKS,
        [
            {"src_file": str(index), "content": data}
            for index, data in enumerate(contents)
        ],
    )
    state_counts = dict(
        workbooks.intake_report(workbooks.decode_sheets(files_df))
        .groupBy("state")
        .count()
        .collect()
    )
    assert sum(state_counts.values()) == len(contents) > state_counts["unreadable"] > 0


def test_unescaped_landing_area_lists_and_reads_every_file(spark, tmp_path):
    contents = {"top.xlsx": b"1", "a/b/c/d/50%41 ä.xlsx": b"22", "a/_empty": b""}
    for path, content in contents.items():
        (tmp_path / "a b" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a b" / path).write_bytes(content)
    landing = Landing(spark, str(tmp_path / "a b"))
    assert dict(landing.read(landing.files()).collect()) == contents


def write_workbook(landing_dir: Path, folder: str) -> Path:
    path = landing_dir / folder / TEMPLATE_FILENAME
    cells = sheet_row(2, folder)
    path.parent.mkdir(parents=True)
    path.write_bytes(
        build_workbook([list(SHEET_LAYOUT), [cells.get(name) for name in SHEET_LAYOUT]])
    )
    return path


def test_restore_prevents_path_traversal(spark, frame, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"), escaped=True)
    landing.restore(frame(WORKBOOKS, [{"src_file": "../escape.xlsx", "content": b"x"}]))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert [row.src_file for row in landing.files().collect()] == ["../escape.xlsx"]
