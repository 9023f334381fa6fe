"""Tests that each query with reference SQL returns the same columns, types and rows as its reference."""

import pytest

from gageledger.catalog import QUERIES
from gageledger.sql_twins import load_named_sql, get_reference_sql
from tests.comparing import (
    assert_same_table,
    on_both_datasets,
    run_sql,
    check_and_mask_new_ids,
)

REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_query_matches_reference_sql(result, datasets, query, dataset):
    expected = run_sql(datasets[dataset], REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_table(result(query, dataset), expected)


@pytest.mark.parametrize("query", ["upsert_snapshot"])
@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_snapshot_upsert_matches_reference_sql_except_for_generated_ids(
    result, datasets, query, dataset
):
    expected = run_sql(
        datasets[dataset],
        load_named_sql("gageledger.plans", "synced_snapshot_without_new_ids"),
    )
    assert_same_table(
        check_and_mask_new_ids(
            result(query, dataset), datasets[dataset], "gage_snapshot"
        ),
        expected,
    )


@on_both_datasets("compact_store")
def test_compaction_merges_files_and_preserves_rows(result, datasets, query, dataset):
    compacted = result(query, dataset)
    file_count_cols = ["files_before", "files_after"]
    assert all(
        row["files_before"] >= 10 and row["files_after"] == 1
        for row in compacted.select(file_count_cols).to_pylist()
    )
    expected = run_sql(
        datasets[dataset], load_named_sql("gageledger.plans", "compact_store_rows")
    )
    assert_same_table(compacted.drop_columns(file_count_cols), expected)


@pytest.mark.parametrize(
    "query",
    [
        "rebuild_store",
        "stream_sync_snapshot",
        "sheet_column_profile",
        "store_integrity_audit",
        "fleet_status_by_month",
        "master_dependents",
    ],
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_matches_reference_sql_on_empty_tables(result, datasets, query, dataset):
    assert_same_table(
        result(query, dataset), run_sql(datasets[dataset], REFERENCE_SQL[query])
    )
