"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pytest

from gageledger.schemas import INPUT_TABLES, STORED_TABLES


def on_both_datasets(query: str):
    """Parametrize a query's test over the sample and edge-case ("odd") datasets."""
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, "sample"), (query, "odd")]
    )


def run_sql(dataset: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL against a dataset's tables, replacing any that are named in `overrides`."""
    with duckdb.connect() as connection:
        for table in (*INPUT_TABLES, *STORED_TABLES):
            if table.name in overrides:
                connection.register(table.name, overrides[table.name])
            else:
                connection.read_parquet(f"{dataset}/{table.name}.parquet").create_view(
                    table.name
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def check_and_mask_new_ids(
    actual: pa.Table, dataset: str, table: str, column: str = "id"
) -> pa.Table:
    """Assert that IDs are unique, then replace those above the stored table's maximum ID with null."""
    last_id = run_sql(dataset, f"SELECT coalesce(max(id), 0) AS id FROM {table}")["id"][
        0
    ].as_py()
    ids = actual[column].to_pylist()
    assert len(set(ids)) == len(ids)
    masked = pa.array([None if value > last_id else value for value in ids], pa.int64())
    return actual.set_column(actual.column_names.index(column), column, masked)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and `body` as parsed JSON."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            row.keys() == expected_row.keys()
            and all(_values_match(row[name], expected_row[name]) for name in row)
        ), f"\n{row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_rows(rows: Iterable[dict]) -> list[dict]:
    parsed = (
        row | {"body": json.loads(row["body"])} if "body" in row else row
        for row in rows
    )
    return sorted(
        parsed,
        key=lambda row: repr(
            [row[name] for name in sorted(row) if not isinstance(row[name], float)]
        ),
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
