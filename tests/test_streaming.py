"""Streaming tests covering late-arriving data, duplicate deliveries, and replayed batches."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from gageledger.partitioning import ID_RANGE_SETTING
from gageledger.plans.edits import upsert_measurements
from gageledger.schemas import (
    CALIBRATIONS,
    DAILY_COUNTS,
    EDIT_LOG,
    GAGES,
    MEASUREMENT_EDITS,
    MEASUREMENTS,
    OPEN_FAILURES,
    OPEN_RUNS,
    PAYLOAD_LOG,
    PAYLOADS,
    REJECTED_ROWS,
    SHEET_ROWS,
    SNAPSHOT,
)
from gageledger.store import Store
from gageledger.streaming import loads, monitors
from gageledger.streaming.replay import split_into_batches
from tests.odd_data import arrow_table
from tests.records import edit, event, make_payload, sheet_row, read_stored_rows


@pytest.fixture
def deliver(store, tmp_path):
    """Return a helper that writes an input file and runs a stream from its checkpoint until it has caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(
        start_stream, table, rows: list[dict], modified_at: datetime | None = None
    ) -> None:
        if rows:
            path = input_dir / f"{uuid4().hex}.parquet"
            pq.write_table(arrow_table(table, rows), path)
            if modified_at:
                os.utime(path, (modified_at.timestamp(),) * 2)
        start_stream(store, str(input_dir)).awaitTermination()

    return write_and_process


def uncommit_last_batch(store, stream_name: str) -> None:
    """Simulate a crash after the last batch was published to the store but before its checkpoint commit."""
    commits_dir = Path(store.root, "_streams", stream_name, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_late_row_appends_history_without_overwriting_and_replayed_batch_is_skipped(
    store, deliver
):
    deliver(
        loads.stream_sheet_rows,
        SHEET_ROWS,
        [sheet_row(2, "G1", "b", gage_type="new", a1="1")],
    )
    gages = read_stored_rows(store, GAGES)
    late_rows = [
        sheet_row(9, "G1", "a", gage_type="old", a1="2"),
        sheet_row(10, "G2", "a", a1="x"),
    ]
    deliver(
        loads.stream_sheet_rows, SHEET_ROWS, late_rows, modified_at=datetime(2020, 1, 1)
    )
    uncommit_last_batch(store, "sheet_rows")
    deliver(loads.stream_sheet_rows, SHEET_ROWS, [])
    assert read_stored_rows(store, GAGES) == gages
    assert read_stored_rows(store, CALIBRATIONS, "gage_id") == [gages[0][:1]] * 2
    assert read_stored_rows(store, MEASUREMENTS, "value") == [(1,), (2,)]
    assert read_stored_rows(store, REJECTED_ROWS, "serial_number") == [("G2",)]


def test_snapshot_follows_source_order_not_arrival_order(store, deliver):
    deliver(
        loads.stream_snapshot,
        SHEET_ROWS,
        [sheet_row(2, "G1", "b", notes="b"), sheet_row(3, "G2", "b", notes="b")],
    )
    before = read_stored_rows(store, SNAPSHOT, "id", "updated_at")
    deliver(
        loads.stream_snapshot,
        SHEET_ROWS,
        [sheet_row(2, "G1", "a", notes="a"), sheet_row(2, "G2", "c")],
    )
    after = read_stored_rows(store, SNAPSHOT, "id", "updated_at")
    assert read_stored_rows(store, SNAPSHOT, "serial_number", "notes") == [
        ("G1", "b"),
        ("G2", None),
    ]
    assert after[0] == before[0]
    assert after[1][0] == before[1][0] and after[1][1] > before[1][1]


def test_payloads_are_deduplicated_across_batches(store, deliver):
    newer_payload = make_payload(5, "G1", event(), gage_type="new")
    deliver(loads.stream_payloads, PAYLOADS, [newer_payload])
    deliver(
        loads.stream_payloads,
        PAYLOADS,
        [newer_payload, make_payload(4, "G1", event(), gage_type="old")],
    )
    assert read_stored_rows(store, GAGES, "gage_type") == [("new",)]
    assert read_stored_rows(store, CALIBRATIONS, "seq") == [(5,), (4,)]
    assert read_stored_rows(store, PAYLOAD_LOG, "seq") == [(4,), (5,)]


def test_late_edit_does_not_overwrite_newer_edit(store, frame, deliver):
    def add_calibration(load):
        load.append(CALIBRATIONS, frame(CALIBRATIONS, [{"id": 1}]))

    store.run(add_calibration)
    deliver(
        loads.stream_edits,
        MEASUREMENT_EDITS,
        [edit(5, 1, "0.5"), edit(6, None, "0.6"), edit(7, 1, "0.7", "B")],
    )
    ids = read_stored_rows(store, MEASUREMENTS, "id")
    deliver(
        loads.stream_edits,
        MEASUREMENT_EDITS,
        [edit(4, 1, "0.4"), edit(6, None, "0.6"), edit(8, 1, "0.8", "B")],
    )
    assert read_stored_rows(store, MEASUREMENTS, "id") == ids
    assert sorted(read_stored_rows(store, MEASUREMENTS, "value")) == [
        (Decimal(text),) for text in ("0.5", "0.6", "0.8")
    ]


def test_stream_does_not_skip_batches_after_checkpoint_reset(store, deliver, tmp_path):
    deliver(loads.stream_snapshot, SHEET_ROWS, [sheet_row(2, "G1")])
    Path(store.root, "_streams").rename(tmp_path / "old progress")
    deliver(loads.stream_snapshot, SHEET_ROWS, [sheet_row(3, "G2")])
    assert read_stored_rows(store, SNAPSHOT, "serial_number") == [("G1",), ("G2",)]


def test_daily_counts_include_late_rows_and_count_replayed_batch_once(store, deliver):
    deliver(
        monitors.monitor_daily_counts,
        SHEET_ROWS,
        [sheet_row(2, "G1"), sheet_row(3, "G1", a1="x")],
    )
    uncommit_last_batch(store, DAILY_COUNTS.name)
    deliver(
        monitors.monitor_daily_counts,
        SHEET_ROWS,
        [sheet_row(4, None, received_at=datetime(2020, 1, 1))],
    )
    assert read_stored_rows(store, DAILY_COUNTS) == [
        (date(2020, 1, 1), 1, 1, 0, 0, None),
        (date(2026, 7, 1), 2, 0, 1, 1, 0.5),
    ]


def test_late_rows_shorten_and_close_open_failures(store, deliver):
    def make_status_row(day: int, status: str) -> dict:
        return sheet_row(day, "G1", date_calibrated=f"6/{day}/2026", status=status)

    deliver(
        monitors.monitor_open_failures,
        SHEET_ROWS,
        [make_status_row(day, "failed") for day in (2, 4, 6)],
    )
    deliver(
        monitors.monitor_open_failures,
        SHEET_ROWS,
        [make_status_row(3, "PASSED"), make_status_row(1, "FAILED")],
    )
    assert read_stored_rows(store, OPEN_FAILURES) == [
        ("G1", 2, date(2026, 6, 4), date(2026, 6, 6))
    ]
    deliver(monitors.monitor_open_failures, SHEET_ROWS, [make_status_row(7, "PASSED")])
    assert read_stored_rows(store, OPEN_FAILURES) == []


def corrupt_other_partitions(store, table, key_col: str, value) -> set[str]:
    """Corrupt each partition without `value` in `key_col` so that reading it fails, and return those folders."""
    version = store.current()
    corrupted_folders = set()
    for folder in version.files(table).folders:
        files = list(Path(version.locate(folder)).glob("*.parquet"))
        if not any(
            value in pq.ParquetFile(file).read()[key_col].to_pylist() for file in files
        ):
            corrupted_folders.add(folder)
            for file in files:
                file.write_bytes(b"not to be read")
    assert corrupted_folders
    return corrupted_folders


def test_small_edit_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, frame, tmp_path
):
    def add_history(load):
        readings = [
            {"id": n, "calibration_id": n, "checkpoint": "A", "reading_number": 1}
            for n in range(300)
        ]
        load.append(CALIBRATIONS, frame(CALIBRATIONS, [{"id": n} for n in range(300)]))
        load.append(MEASUREMENTS, frame(MEASUREMENTS, readings))

    store = Store(spark.newSession(), str(tmp_path))
    store.spark.conf.set(ID_RANGE_SETTING, "100")
    store.run(add_history)
    store.run(
        upsert_measurements,
        frame(MEASUREMENT_EDITS, [edit(1, 5, "1"), edit(500, 150, "1")]),
        batch=0,
    )
    target_keys = {
        CALIBRATIONS: ("id", 150),
        MEASUREMENTS: ("calibration_id", 150),
        EDIT_LOG: ("edit_id", 500),
    }
    corrupted_folders = {
        table: corrupt_other_partitions(store, table, *target_key)
        for table, target_key in target_keys.items()
    }
    for batch in range(1, 11):
        store.run(
            upsert_measurements,
            frame(MEASUREMENT_EDITS, [edit(500 + batch, 150, str(batch))]),
            batch=batch,
        )
    version = store.current()
    assert all(
        folders < set(version.files(table).folders)
        for table, folders in corrupted_folders.items()
    )
    intact_folders = (
        set(version.files(MEASUREMENTS).folders) - corrupted_folders[MEASUREMENTS]
    )
    values = dict(
        version.read(MEASUREMENTS, folders=list(intact_folders))
        .select("id", "value")
        .collect()
    )
    assert values == dict.fromkeys(range(100, 200)) | {150: 10}


def test_small_row_batches_do_not_read_or_rewrite_unaffected_open_failure_partitions(
    store, deliver
):
    deliver(
        monitors.monitor_open_failures,
        SHEET_ROWS,
        [sheet_row(n, f"G{n}", status="FAILED") for n in range(20)],
    )
    tables = OPEN_RUNS, OPEN_FAILURES
    corrupted_folders = {
        table: corrupt_other_partitions(store, table, "serial_number", "G1")
        for table in tables
    }
    for batch in range(10):
        deliver(
            monitors.monitor_open_failures,
            SHEET_ROWS,
            [sheet_row(100 + batch, "G1", status="FAILED")],
        )
    version = store.current()
    assert all(
        folders < set(version.files(table).folders)
        for table, folders in corrupted_folders.items()
    )
    intact_folders = (
        set(version.files(OPEN_FAILURES).folders) - corrupted_folders[OPEN_FAILURES]
    )
    assert (
        version.read(OPEN_FAILURES, folders=list(intact_folders))
        .filter("serial_number = 'G1'")
        .first()
        .failures
        == 11
    )


def test_split_into_batches_includes_each_row_once_in_arrival_order(frame):
    payloads = frame(
        PAYLOADS,
        [{"seq": day, "received_at": datetime(2026, 1, day)} for day in range(1, 31)],
    )
    batches = [
        sorted(row.seq for row in batch_df.collect())
        for batch_df in split_into_batches(payloads)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == list(range(1, 31))
