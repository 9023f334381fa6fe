"""Tests for the shuffles, output size and per-task volume of loads, on synthetic tables with auto-broadcast disabled."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from gageledger.catalog import QUERIES
from gageledger.operators.directory import DIRECTORY_BYTES_SETTING, lookup_numbers
from gageledger.operators.queries import upsert_snapshot
from gageledger.operators.sheets import snapshot_outcomes, winning_rows
from gageledger.operators.skew import in_even_shares
from gageledger.plans import lifecycle
from gageledger.reports.summary import summarize
from gageledger.runtime import observe_metrics, small_shares
from gageledger.schemas import (
    CALIBRATIONS,
    MEASUREMENTS,
    NORMALIZED_TABLES,
    PAYLOADS,
    SHEET_ROWS,
    SNAPSHOT,
    SUMMARY,
)
from gageledger.store import Store
from tests.odd_data import arrow_table
from tests.records import event, make_payload, sheet_row, read_stored_rows


@pytest.fixture
def session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture
def rows(session, tmp_path) -> DataFrame:
    """Return 200 sheet rows, of which the last 50 repeat the serial number and date of the first 50."""
    records = [
        sheet_row(i, f"G{i % 150}", a1=str(i), notes=f"note {i}") for i in range(200)
    ]
    path = str(tmp_path / "sheet_rows.parquet")
    session.createDataFrame(
        arrow_table(SHEET_ROWS, records), SHEET_ROWS.schema
    ).write.parquet(path)
    return session.read.parquet(path)


@pytest.fixture
def written(session, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame the session writes after this fixture is set up."""
    df_class, written_dfs = type(session.range(0)), []
    original_write = df_class.write.fget

    def capture_write(frame):
        if frame.sparkSession is session:
            written_dfs.append(frame)
        return original_write(frame)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return written_dfs


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each planned shuffle matching a given origin."""

    def get_shuffle_columns(dfs: list[DataFrame], origin: str = "") -> list[set[str]]:
        for df in dfs:
            df.explain("formatted")
        matches = re.findall(
            rf"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*{origin}",
            capsys.readouterr().out,
        )
        return [set(re.findall(r"(\w+)#", names)) for names in matches]

    return get_shuffle_columns


@pytest.mark.parametrize("key", ["id", "STRING(id)"])
@pytest.mark.parametrize(
    ("room", "copies", "shuffled"),
    [(10**6, 1, False), (100, 1, True), (10**6, 2, True)],
)
def test_lookup_numbers_matches_inner_join(
    session, shuffles, key, room, copies, shuffled
):
    session.conf.set(DIRECTORY_BYTES_SETTING, str(room))
    wide_df = (
        session.range(900)
        .selectExpr("nullif(id % 300, 7) AS id", "id AS text")
        .selectExpr(f"{key} AS key", "text")
    )
    numbers_df = session.range(300 * copies).selectExpr(
        "nullif(id % 300, 7) AS id", "nullif(id, 5) AS number"
    )
    lookup_df = numbers_df.selectExpr(f"{key} AS key", "number")
    joined_df = lookup_numbers(wide_df, lookup_df, ["key"], spread_by=["text"])
    assert sorted(joined_df.collect(), key=repr) == sorted(
        wide_df.join(lookup_df, "key").collect(), key=repr
    )
    assert any("text" in columns for columns in shuffles([joined_df])) == shuffled


def test_increasing_ids_compress_to_under_one_byte_each(session, tmp_path):
    readings_df = session.range(200_000).withColumns(
        {
            "calibration_id": expr("id DIV 9"),
            "checkpoint": lit("A"),
            "reading_number": lit(1),
            "value": lit(0).cast("decimal(10,5)"),
        }
    )
    Store(session, str(tmp_path)).run(
        lambda load: {"rows": load.append(MEASUREMENTS, readings_df).count()}
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")) < 400_000
    )


def assert_skewed_partitions_split(deduplicate, df: DataFrame, capsys) -> None:
    df.sparkSession.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    latest_df = deduplicate(
        df.withColumn("serial_number", expr("left(serial_number, 1)")).repartition(8)
    )
    assert [(row.serial_number, row.notes) for row in latest_df.collect()] == [
        ("G", "note 199")
    ]
    latest_df.explain()
    assert "skewed" in capsys.readouterr().out


def test_snapshot_sync_splits_skewed_partitions(rows, capsys):
    assert_skewed_partitions_split(snapshot_outcomes, rows, capsys)


def test_snapshot_dry_run_splits_skewed_partitions(rows, capsys):
    assert_skewed_partitions_split(winning_rows, rows, capsys)


def test_rebuild_without_broadcast_does_not_shuffle_summary_rows(
    session, tmp_path, rows, written, shuffles
):
    session.conf.set(DIRECTORY_BYTES_SETTING, "0")
    payloads_df = session.createDataFrame(
        arrow_table(PAYLOADS, [make_payload(1, "P", event(A=["200"]))]), PAYLOADS.schema
    )
    store = Store(session, str(tmp_path / "store"))
    store.run(lifecycle.rebuild_store, rows, payloads_df)
    assert not any(
        {"calibration_id", "manufacturer"} <= columns for columns in shuffles(written)
    )
    expected = [(i, f"G{i % 150}") for i in range(200)] + [(200, "P")]
    assert read_stored_rows(store, SUMMARY, "a1", "serial_number") == expected


def test_snapshot_upsert_rebalances_before_sorting(
    session, datasets, written, shuffles
):
    upsert_snapshot(session, datasets["odd"])
    assert any("notes" in columns for columns in shuffles(written, "REBALANCE"))


@pytest.fixture(scope="module")
def one_gage_backlog(spark, frame, tmp_path_factory) -> str:
    """Write one file of 3,000 rows for a single serial number, padded to 48 MB with incompressible `src_file` values."""
    data_dir = tmp_path_factory.mktemp("backlog")
    padding_expr = "array_join(transform(sequence(1, 125), part -> sha2(concat(id, '/', part), 512)), '')"
    padded_df = spark.range(3000).selectExpr(
        f"lpad(id, 4, '0') || {padding_expr} AS src_file", "STRING(id) AS notes"
    )
    backlog_df = padded_df.crossJoin(
        frame(SHEET_ROWS, [sheet_row(1, "G")]).drop(*padded_df.columns)
    )
    backlog_df.coalesce(1).write.option("parquet.block.size", 2**20).parquet(
        str(data_dir / f"{SHEET_ROWS.name}.parquet")
    )
    snapshot_row = {"id": 7, "serial_number": "G", "date_calibrated": date(2099, 1, 1)}
    frame(SNAPSHOT, [snapshot_row]).write.parquet(
        str(data_dir / f"{SNAPSHOT.name}.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["upsert_snapshot", "preview_snapshot_changes", "stale_overwrites"]
)
def test_large_single_key_split_is_sorted_across_tasks(
    session, one_gage_backlog, monkeypatch, name
):
    metric_getters = []

    def rebalance_with_metrics(df, *keys):
        row_offset = monotonically_increasing_id() % 2**33
        rebalanced_df, get_metrics = observe_metrics(
            in_even_shares(df, *keys), rows=count("*"), most=F.max(row_offset + 1)
        )
        metric_getters.append(get_metrics)
        return rebalanced_df

    monkeypatch.setattr(
        "gageledger.operators.sheets.in_even_shares", rebalance_with_metrics
    )
    # Simulate a large table, where Spark does not shrink input splits to fill idle cores.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    result_df = QUERIES[name](session, one_gage_backlog)
    row_id_expr = "notes" if "notes" in result_df.columns else "left(src_file, 4)"
    assert set(result_df.selectExpr(row_id_expr).collect()) == {("2999",)}
    [get_metrics] = metric_getters
    assert get_metrics()["rows"] == 3000
    assert get_metrics()["most"] < 1500


@pytest.mark.parametrize(("given", "used"), [("1g", 16 * 2**20), ("1k", 2**10)])
def test_advisory_partition_size_is_capped_and_restored_on_failure(
    session, given, used
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(conf_key, given)
    with pytest.raises(InterruptedError), small_shares(session):
        assert session.conf.get(conf_key) == str(used)
        raise InterruptedError
    assert session.conf.get(conf_key) == given


def test_snapshot_dry_run_prunes_reading_columns(session, datasets, written, capsys):
    QUERIES["preview_snapshot_changes"](session, datasets["odd"])
    [latest_df] = written
    latest_df.explain("formatted")
    [read_schema] = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert "notes:" in read_schema and not re.search(r"\b[abc][123]:", read_schema)
