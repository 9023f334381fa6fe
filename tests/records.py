"""Helpers for building synthetic input records and reading stored tables in tests."""

import json
from datetime import datetime

from gageledger.schemas import Table
from gageledger.store import Store

RECEIVED_AT = datetime(2026, 7, 1)


def sheet_row(
    src_row: int, serial: str | None, src_file: str = "sheet", **cells
) -> dict:
    source_metadata = {
        "src_file": src_file,
        "src_row": src_row,
        "received_at": RECEIVED_AT,
    }
    return (
        source_metadata
        | {"serial_number": serial, "date_calibrated": "06/10/2026"}
        | cells
    )


def event(date: str = "6/10/2026", **readings: list) -> dict:
    return {"date": date, "readings": {"A": [], "B": [], "C": []} | readings}


def make_payload(seq: int, serial: str, *history: dict, **fields) -> dict:
    document = {
        "serial_number": serial,
        "checkpoints": dict.fromkeys("ABC", "1.0"),
        "history": history,
    } | fields
    return {"seq": seq, "received_at": RECEIVED_AT, "body": json.dumps(document)}


def edit(
    edit_id: int, calibration_id: int | None, value: str, checkpoint: str = "A"
) -> dict:
    key = {
        "calibration_id": calibration_id,
        "checkpoint": checkpoint,
        "reading_number": 1,
    }
    return {"edit_id": edit_id, "received_at": RECEIVED_AT, "value": value} | key


def read_stored_rows(store: Store, table: Table, *columns: str) -> list[tuple]:
    """Return the selected columns of a stored table as tuples, sorted by the table's first column."""
    rows = sorted(
        store.current().read(table, lineage=True).collect(), key=lambda row: row[0]
    )
    return [tuple(row[name] for name in columns or table.columns) for row in rows]
