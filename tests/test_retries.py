"""Tests that results are unchanged when tasks fail partway through and are retried."""

import pytest

from gageledger.catalog import QUERIES
from gageledger.sql_twins import get_reference_sql
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("name", ["failure_episodes"])
def test_query_matches_reference_sql_when_every_write_task_fails_once(
    unreliable_spark, datasets, name
):
    query = QUERIES[name]
    assert_same_table(
        query(unreliable_spark, datasets["odd"]).toArrow(),
        run_sql(datasets["odd"], get_reference_sql(query)),
    )
