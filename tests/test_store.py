"""Tests for the store's atomic commits, idempotent loads, and non-destructive writes."""

from pathlib import Path

import pytest

from gageledger.plans.maintenance import compact
from gageledger.runtime import materialize
from gageledger.schemas import CALIBRATIONS, GAGES
from gageledger.sources.dataset import open_dataset, read_table
from gageledger.store import Store, adopt_tables
from tests.odd_data import write_dataset
from tests.records import read_stored_rows


@pytest.fixture
def put_gage(frame):
    def job(load, gage_id: int, serial: str):
        load.put(GAGES, frame(GAGES, [{"id": gage_id, "serial_number": serial}]))
        return {"gage": gage_id}

    return job


def test_failed_job_leaves_store_unchanged(store, frame, put_gage):
    def write_then_fail(load):
        put_gage(load, 2, "B")
        assert read_stored_rows(store, GAGES, "serial_number") == [("A",)]
        raise InterruptedError

    store.run(put_gage, 1, "A")
    with pytest.raises(InterruptedError):
        store.run(write_then_fail, load_id="second")
    assert (store.current().number, store.current().loads) == (1, {})


def test_committed_load_is_not_rerun(store, put_gage):
    assert store.run(put_gage, 1, "A", load_id="monday") == {"gage": 1}
    assert Store(store.spark, store.root).run(put_gage, 2, "B", load_id="monday") == {
        "gage": 1
    }
    assert read_stored_rows(store, GAGES, "serial_number") == [("A",)]


def test_concurrent_write_conflict_rejects_later_commit(store, put_gage):
    def write_with_conflict(load):
        put_gage(load, 1, "slow")
        store.run(put_gage, 1, "fast")

    with pytest.raises(FileExistsError):
        store.run(write_with_conflict)
    assert read_stored_rows(store, GAGES, "serial_number") == [("fast",)]


def test_previous_version_remains_readable(store, put_gage):
    store.run(put_gage, 1, "old")
    previous_version = store.current()
    store.run(put_gage, 1, "new")
    assert previous_version.read(GAGES).first().serial_number == "old"


def test_unused_folders_excludes_current_version_and_in_progress_writes(
    store, put_gage
):
    def write_and_check_unused_folders(load):
        put_gage(load, 1, "newer")
        assert store.unused_folders() == unused_folders

    store.run(put_gage, 1, "old")
    store.run(put_gage, 1, "new")
    version = store.current()
    unused_folders = store.unused_folders()
    active_folders = set(map(version.locate, version.files(GAGES).folders))
    assert (
        set(unused_folders)
        == {str(path) for path in Path(store.root, GAGES.name).iterdir()}
        - active_folders
        != set()
    )
    store.run(write_and_check_unused_folders)


def test_streaming_upsert_rewrites_only_affected_partitions(store, frame):
    def upsert(load, *gages: tuple):
        updates = frame(
            GAGES,
            [
                {"id": n, "serial_number": f"G{n}", "gage_type": gage_type}
                for n, gage_type in gages
            ],
        )
        load.put(GAGES, updates, load.folders_around(GAGES, updates))

    store.run(upsert, *((n, "old") for n in range(40)))
    store.run(upsert, (1, "new"), load_id="stream", batch=0)
    before = store.current()
    store.run(upsert, (2, "new"), load_id="stream", batch=1)
    store.run(upsert, (2, "replayed"), load_id="stream", batch=1)
    (replaced_folder,) = set(before.files(GAGES).folders) - set(
        store.current().files(GAGES).folders
    )
    unused_folders = set(store.unused_folders())
    assert unused_folders & set(map(before.locate, before.files(GAGES).folders)) == {
        before.locate(replaced_folder)
    }
    assert str(Path(before.locate(replaced_folder)).parent) not in unused_folders
    expected = [("new" if n in (1, 2) else "old",) for n in range(40)]
    assert read_stored_rows(store, GAGES, "gage_type") == expected

    assert [store.run(compact) for _ in range(2)] == [{"tables": 1}, {"tables": 0}]
    assert len(store.current().read(GAGES).inputFiles()) == 1
    assert read_stored_rows(store, GAGES, "gage_type") == expected


def test_new_ids_start_above_orphaned_foreign_keys(spark, store, tmp_path):
    dataset = write_dataset(
        tmp_path, {GAGES: [{"id": 5}], CALIBRATIONS: [{"id": 1, "gage_id": 9}]}
    )
    store.run(adopt_tables, open_dataset(spark, dataset), GAGES, CALIBRATIONS)
    assert store.current().files(GAGES).last_id == 9
    assert read_table(spark, store.root, GAGES).first().id == 5


def test_intermediate_tables_are_cleaned_up_after_load(store):
    files = []
    store.run(lambda load: files.extend(materialize(load.spark.range(3)).inputFiles()))
    assert files
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
