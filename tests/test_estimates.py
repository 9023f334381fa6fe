"""Tests that compare sketch estimates and the audit sample with exact counts."""

from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from gageledger.catalog import QUERIES
from gageledger.reports import sketches
from gageledger.reports.history import audit_sample
from gageledger.schemas import CALIBRATIONS, MASTER, SHEET_ROWS
from gageledger.sources.dataset import read_table
from gageledger.sql_twins import get_reference_sql
from tests.comparing import on_both_datasets, run_sql
from tests.records import sheet_row


def found_rows(dataset: str) -> list[dict]:
    clean_text_sql = get_reference_sql(QUERIES["clean_text"])
    sql = f"SELECT c.*, received_at FROM ({clean_text_sql}) c JOIN sheet_rows USING (src_file, src_row)"
    return run_sql(dataset, sql).to_pylist()


@on_both_datasets("approx_distinct_gages")
def test_distinct_gage_estimates_are_within_five_percent(
    result, datasets, query, dataset
):
    serials_by_month = defaultdict(list)
    for row in found_rows(datasets[dataset]):
        serials_by_month[row["received_at"].date().replace(day=1)].append(
            row["serial_number"]
        )
    estimates = {row["month_start"]: row for row in result(query, dataset).to_pylist()}
    assert estimates.keys() == serials_by_month.keys()
    seen = set()
    for month, serials in sorted(serials_by_month.items()):
        seen |= set(serials)
        assert estimates[month]["found"] == len(serials)
        assert estimates[month]["gages"] == pytest.approx(len(set(serials)), rel=0.05)
        assert estimates[month]["gages_to_date"] == pytest.approx(len(seen), rel=0.05)


@on_both_datasets("approx_deviation_quantiles")
def test_quantiles_are_observed_values_within_rank_tolerance(
    result, datasets, query, dataset
):
    gage_types = {
        (row["src_file"], row["src_row"]): row["gage_type"]
        for row in found_rows(datasets[dataset])
    }
    groups = defaultdict(list)
    for row in run_sql(
        datasets[dataset], get_reference_sql(QUERIES["unpivot_readings"])
    ).to_pylist():
        groups[gage_types[row["src_file"], row["src_row"]], row["checkpoint"]].append(
            abs(row["value"])
        )
    estimates = {
        (row["gage_type"], row["checkpoint"]): row
        for row in result(query, dataset).to_pylist()
    }
    assert estimates.keys() == groups.keys()
    for group, values in groups.items():
        assert (estimates[group]["readings"], estimates[group]["max_deviation"]) == (
            len(values),
            max(values),
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            estimate = estimates[group][name]
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


@on_both_datasets("approx_frequent_serials")
def test_reports_all_frequent_serials_and_excludes_rare_ones(
    result, datasets, query, dataset
):
    rows = found_rows(datasets[dataset])
    roles = {"gage": "serial_number", "master": MASTER}
    counts = Counter(
        (role, row[column])
        for row in rows
        for role, column in roles.items()
        if row[column]
    )
    reported = {
        (row["role"], row["serial_number"]): row
        for row in result(query, dataset).to_pylist()
    }
    assert (
        reported.keys()
        >= {key for key, count in counts.items() if count >= 0.01 * len(rows)}
        != set()
    )
    for key, row in reported.items():
        assert counts[key] >= 0.005 * len(rows)
        assert abs(row["estimated_rows"] - counts[key]) <= 0.005 * len(rows)
        assert row["total_rows"] == len(rows)


def test_sketches_merge_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    serials = ["HOT" if number % 50 == 0 else f"G{number}" for number in range(30_000)]
    rows = [
        sheet_row(n, serial, sn_gage_used_to_cal="M" if n < 400 else None)
        for n, serial in enumerate(serials)
    ]
    df = frame(SHEET_ROWS, rows).repartitionByRange(6, "src_row")
    assert sorted(sketches.approx_frequent_serials(df).collect()) == [
        ("gage", "HOT", pytest.approx(600, abs=60), 30_000),
        ("master", "M", pytest.approx(400, abs=60), 30_000),
    ]
    assert sketches.approx_distinct_gages(df).first().gages == pytest.approx(
        len(set(serials)), rel=0.03
    )


def test_merge_group_without_frequent_serials_counts_toward_total(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 1)
    # A 4,096-slot sketch purges all serials with a count of one when the 3,073rd distinct serial is added.
    row_count = 12 * 3073
    serial_expr = "IF(id < 70, 'RARE', concat('G', id)) AS serial_number"
    df = spark.range(row_count, numPartitions=12).selectExpr(
        serial_expr, "'text' AS serial_kind", f"'M' AS {MASTER}"
    )
    assert sketches.approx_frequent_serials(df).collect() == [
        ("master", "M", row_count, row_count)
    ]


@on_both_datasets("audit_sample")
def test_audit_sample_is_unbiased_and_independent_of_row_order(
    spark, result, datasets, query, dataset
):
    strata = defaultdict(list)
    sampled_ids = defaultdict(set)
    for row in (
        pq.read_table(f"{datasets[dataset]}/calibrations.parquet")
        .sort_by("id")
        .to_pylist()
    ):
        strata[row["calibrated_by"], row["date_calibrated"].year].append(row["id"])
    relative_ranks = []
    for row in result(query, dataset).to_pylist():
        ids = strata[row["calibrated_by"], row["calibration_year"]]
        assert row["stratum_size"] == len(ids)
        sampled_ids[row["calibrated_by"], row["calibration_year"]].add(
            row["calibration_id"]
        )
        relative_ranks.append((ids.index(row["calibration_id"]) + 0.5) / len(ids))
    assert {key: len(ids) for key, ids in sampled_ids.items()} == {
        key: min(5, len(ids)) for key, ids in strata.items()
    }
    assert 0.44 < mean(relative_ranks) < 0.56

    resampled_df = audit_sample(
        read_table(spark, datasets[dataset], CALIBRATIONS).repartition(5)
    )
    assert {row.calibration_id for row in resampled_df.collect()} == set().union(
        *sampled_ids.values()
    )
