"""Tests for the table state produced by the maintenance jobs on the edge-case ("odd") dataset."""

import json

import pytest

from gageledger.plans import export, maintenance
from gageledger.plans.edits import upsert_measurements
from gageledger.plans.lifecycle import rebuild_store, reset_store
from gageledger.plans.summary import refresh_summary, write_summary
from gageledger.reports.summary import calibration_summary
from gageledger.schemas import (
    APPLIED_EDITS,
    CALIBRATIONS,
    DELETE_REQUESTS,
    DELETED_ROWS,
    GAGES,
    MEASUREMENT_EDITS,
    MEASUREMENT_KEY,
    MEASUREMENTS,
    MERGED_GAGES,
    NORMALIZED_TABLES,
    NORMALIZED_LOGS,
    PAYLOADS,
    REMOVED_COPIES,
    SHEET_ROWS,
    STORED_TABLES,
    SUMMARY,
    SUMMARY_COLUMNS,
)
from gageledger.sources.dataset import open_dataset, read_table, read_tables
from gageledger.store import Store, adopt_tables
from tests.records import read_stored_rows


@pytest.fixture
def filled(spark, store, datasets) -> Store:
    store.run(adopt_tables, open_dataset(spark, datasets["odd"]), *STORED_TABLES)
    return store


def test_cascade_delete_removes_exactly_the_logged_rows(spark, filled, datasets):
    before = {table: read_stored_rows(filled, table) for table in NORMALIZED_TABLES}
    filled.run(
        maintenance.cascade_delete, read_table(spark, datasets["odd"], DELETE_REQUESTS)
    )
    deleted_keys = set(read_stored_rows(filled, DELETED_ROWS, "table_name", "id"))
    for table, rows in before.items():
        assert (
            read_stored_rows(filled, table)
            == [row for row in rows if (table.name, row[0]) not in deleted_keys]
            != rows
        )


def test_upsert_preserves_ids_and_unedited_measurements(spark, filled, datasets):
    before = read_stored_rows(filled, MEASUREMENTS)
    filled.run(
        upsert_measurements, read_table(spark, datasets["odd"], MEASUREMENT_EDITS)
    )
    applied_edits = read_stored_rows(
        filled, APPLIED_EDITS, *MEASUREMENT_KEY, "value", "action"
    )
    updates = {row[:3]: row[3] for row in applied_edits if row[4] == "updated"}
    after = read_stored_rows(filled, MEASUREMENTS)
    assert after[: len(before)] == [
        (*row[:4], updates.get(row[1:4], row[4])) for row in before
    ]
    inserted = [row[:4] for row in applied_edits if row[4] == "inserted"]
    assert sorted((row[1:] for row in after[len(before) :]), key=repr) == sorted(
        inserted, key=repr
    )
    assert len({row[0] for row in after}) == len(after)


def test_history_deduplication_cascades_to_measurements_and_is_idempotent(filled):
    calibrations = read_stored_rows(filled, CALIBRATIONS)
    measurements = read_stored_rows(filled, MEASUREMENTS)
    assert filled.run(maintenance.remove_doubled_history)["removed"] > 30
    removed_ids = {
        calibration_id
        for (calibration_id,) in read_stored_rows(
            filled, REMOVED_COPIES, "calibration_id"
        )
    }
    assert read_stored_rows(filled, CALIBRATIONS) == [
        row for row in calibrations if row[0] not in removed_ids
    ]
    assert read_stored_rows(filled, MEASUREMENTS) == [
        row for row in measurements if row[1] not in removed_ids
    ]
    assert filled.run(maintenance.remove_doubled_history) == {"removed": 0}


def test_merging_serial_variants_reassigns_calibrations_to_surviving_gages(filled):
    gages = read_stored_rows(filled, GAGES)
    calibrations = read_stored_rows(filled, CALIBRATIONS)
    filled.run(maintenance.merge_serial_variants)
    survivor_by_gage = dict(
        read_stored_rows(filled, MERGED_GAGES, "gage_id", "survivor_id")
    )
    assert read_stored_rows(filled, GAGES) == [
        row for row in gages if row[0] not in survivor_by_gage
    ]
    expected = [
        (row[0], survivor_by_gage.get(row[1], row[1]), *row[2:]) for row in calibrations
    ]
    assert read_stored_rows(filled, CALIBRATIONS) == expected != calibrations


def test_snapshot_migration_is_append_only_and_idempotent(filled):
    before = {table: read_stored_rows(filled, table) for table in (GAGES, CALIBRATIONS)}
    assert all(filled.run(maintenance.migrate_snapshot).values())
    assert not any(filled.run(maintenance.migrate_snapshot).values())
    for table, rows in before.items():
        after = read_stored_rows(filled, table)
        assert after[: len(rows)] == rows
        assert len({row[0] for row in after}) == len(after)


def test_incremental_summary_refresh_matches_full_recompute(spark, filled, datasets):
    edits, delete_requests = read_tables(
        spark, datasets["odd"], MEASUREMENT_EDITS, DELETE_REQUESTS
    )
    filled.run(write_summary)
    assert all(filled.run(refresh_summary, edits, delete_requests).values())
    refreshed = read_stored_rows(filled, SUMMARY)
    filled.run(upsert_measurements, edits)
    filled.run(maintenance.cascade_delete, delete_requests)
    filled.run(write_summary)
    assert read_stored_rows(filled, SUMMARY) == refreshed


def test_reset_handles_new_populated_and_already_reset_stores(spark, store, datasets):
    reset_store(store)
    store.run(
        adopt_tables,
        open_dataset(spark, datasets["odd"]),
        *STORED_TABLES,
        load_id="adopt"
    )
    reset_store(store)
    reset_store(store)
    version = store.current()
    assert version.loads == {}
    for table in STORED_TABLES:
        (folder,) = version.files(table).folders
        written_df = spark.read.parquet(version.locate(folder))
        assert (written_df.schema, written_df.count()) == (table.schema, 0)
        assert read_table(spark, datasets["odd"], table).count() > 0
    view = spark.sql("SELECT * FROM calibration_summary")
    assert (view.columns, view.count()) == (list(SUMMARY_COLUMNS), 0)


def test_export_raises_when_gage_history_exceeds_row_size_limit(
    filled, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "_LARGEST_ROW_BYTES", 1000)
    with pytest.raises(ValueError, match="The history of gage .* fits in no document"):
        export.export_payloads(
            *map(filled.current().read, NORMALIZED_TABLES), str(tmp_path / "export")
        )
    assert not (tmp_path / "export").exists()


def test_repeated_rebuild_produces_identical_logs(spark, store, datasets):
    def rebuild_and_read_logs() -> list[list]:
        store.run(
            rebuild_store, *read_tables(spark, datasets["odd"], SHEET_ROWS, PAYLOADS)
        )
        return [
            sorted(store.current().read(log).collect(), key=repr)
            for log in NORMALIZED_LOGS
        ]

    initial_logs = rebuild_and_read_logs()
    store.run(
        upsert_measurements, read_table(spark, datasets["odd"], MEASUREMENT_EDITS)
    )
    assert rebuild_and_read_logs() == initial_logs and sum(map(bool, initial_logs)) == 2
