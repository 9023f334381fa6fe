"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from gageledger.catalog import QUERIES


@pytest.fixture
def plan(spark, datasets, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(name: str) -> str:
        QUERIES[name](session, datasets["sample"]).explain()
        return capsys.readouterr().out

    return explain


def columns_read(plan_text: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def test_select_workbooks_prunes_content_columns(plan):
    assert columns_read(plan("select_workbooks")) == {"src_file"}


def test_snapshot_preview_prunes_reading_columns(plan):
    assert not columns_read(plan("preview_snapshot_changes")) & {"a1", "c3"}


def test_load_counts_prunes_notes_column(plan):
    assert "notes" not in columns_read(plan("load_counts"))


def test_report_date_filter_is_pushed_down(plan):
    assert "LessThanOrEqual(date_calibrated,2026-01-01)" in plan("overdue_gages")


def test_validity_filter_does_not_reparse_readings(plan):
    assert not re.search(r"Filter .*decimal\(10,5\)", plan("unpivot_readings"))


@pytest.mark.parametrize("name", ["trial_matrix", "split_rows", "unpivot_readings"])
def test_row_level_transformations_require_no_shuffle(plan, name):
    assert "ENSURE_REQUIREMENTS" not in plan(name)


@pytest.mark.parametrize("name", ["audit_sample", "worst_gages_per_type"])
def test_top_n_per_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "calibration_summary",
        "master_status_at_use",
        "mistyped_serials",
        "fleet_status_by_month",
        "payload_outcomes",
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(plan, name):
    assert not re.search("Broadcast|Cartesian|Python|MapIn", plan(name))
