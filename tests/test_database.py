"""Tests for the database jobs, run against an embedded database."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from gageledger.schemas import (
    CALIBRATIONS,
    GAGES,
    MEASUREMENTS,
    NORMALIZED_TABLES,
    PAYLOADS,
    SHEET_ROWS,
    SNAPSHOT,
)
from gageledger.sinks.database import Database, database_or_stand_in
from tests.records import event, sheet_row

THEN = datetime(2025, 1, 1)
NOW = datetime(2027, 1, 1)


@pytest.fixture
def database(spark):
    with database_or_stand_in(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def tables(frame):
    day = date(2025, 1, 1)
    key = {"checkpoint": "A", "reading_number": 1}
    return (
        frame(
            GAGES,
            [
                {"id": 1, "serial_number": "G", "gage_type": ""},
                {"id": 2, "serial_number": "x" * 51},
            ],
        ),
        frame(
            CALIBRATIONS,
            [
                {"id": n, "gage_id": fk, "date_calibrated": day}
                for n, fk in enumerate([1, 2, None])
            ],
        ),
        frame(
            MEASUREMENTS,
            [
                {"id": n, "calibration_id": fk, **key}
                for n, fk in enumerate([0, 0, 1, None, None])
            ],
        ),
    )


def test_task_retry_does_not_duplicate_staged_rows(database, tables, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_urls = {database.url}

    def duplicate_first_write(writer, url, *args):
        original_jdbc(writer, url, *args)
        if url in pending_urls:
            pending_urls.remove(url)
            original_jdbc(writer, url, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    with database.staged(tables[2], "id") as staging_table:
        assert database.numbers(
            f'SELECT COUNT(*), COUNT(DISTINCT "id") FROM {staging_table}'
        ) == [5, 5]


def test_generates_postgresql_statements(spark):
    postgres = Database(spark, "jdbc:postgresql:never-connected")
    assert postgres.upsert_statements(
        SNAPSHOT, "new", "serial_number", ["serial_number", "status", "notes"]
    ) == [
        'MERGE INTO gage_snapshot t USING new s ON t."serial_number" = s."serial_number" WHEN MATCHED THEN UPDATE SET '
        '"status" = CAST(s."status" AS VARCHAR(20)), "notes" = CAST(s."notes" AS TEXT)',
        'INSERT INTO gage_snapshot ("serial_number", "status", "notes") '
        'SELECT s."serial_number", s."status", s."notes" '
        'FROM new s LEFT JOIN gage_snapshot t ON t."serial_number" = s."serial_number" WHERE t."id" IS NULL',
    ]
    assert postgres.insert_statement(SNAPSHOT, "new", ["notes"]) == (
        'INSERT INTO gage_snapshot ("notes") SELECT "notes" FROM new'
    )
    update_sql, _, calibrations_sql, measurements_sql = postgres.history_statements(
        "new_g", "new_c", "new_m", 70
    )
    assert update_sql.endswith(
        '"procedure_number" = CAST(s."procedure_number" AS VARCHAR(50))'
    )
    assert calibrations_sql == (
        'INSERT INTO calibrations ("id", "gage_id", "sn_gage_used_to_cal", "date_calibrated", "calibrated_by", '
        '"checkpoint_a_value", "checkpoint_b_value", "checkpoint_c_value", "status", "notes", "created_at") '
        'SELECT c."id" + 70, t."id", c."sn_gage_used_to_cal", c."date_calibrated", c."calibrated_by", '
        'c."checkpoint_a_value", c."checkpoint_b_value", c."checkpoint_c_value", c."status", c."notes", c."created_at" '
        'FROM new_c c JOIN new_g s ON s."id" = c."gage_id" JOIN gages t ON t."serial_number" = s."serial_number"'
    )
    assert measurements_sql == (
        'INSERT INTO calibration_measurements ("calibration_id", "checkpoint", "reading_number", "value") '
        'SELECT "calibration_id" + 70, "checkpoint", "reading_number", "value" FROM new_m'
    )
    sequence = "pg_get_serial_sequence('calibrations', 'id')"
    assert (
        postgres.used_ids_query(CALIBRATIONS)
        == f'SELECT MAX("id"), nextval({sequence}) - 1 FROM calibrations'
    )
    assert (
        postgres.next_id_statement(CALIBRATIONS, 81)
        == f"SELECT setval({sequence}, 81, false)"
    )
