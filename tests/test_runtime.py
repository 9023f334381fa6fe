"""Tests for the storage location of intermediate tables, using config-only fake Spark sessions."""

from types import SimpleNamespace

from pathlib import Path

import pytest

from gageledger.runtime import (
    CHECKPOINT_SETTING,
    make_iteration_materializer,
    shared_folder,
)
from gageledger.sinks.database import DatabaseUnreachable, database_or_stand_in


class FakeSparkContext:
    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


@pytest.mark.parametrize("master", ["local[8]", "yarn"])
def test_shared_folder_uses_configured_checkpoint_dir(master):
    spark = session(master, {CHECKPOINT_SETTING: "hdfs://cluster/shared/"})
    assert shared_folder(spark) == "hdfs://cluster/shared/gageledger"
    assert spark.sparkContext.folder is None


def test_local_session_without_checkpoint_config_reuses_one_temp_dir():
    spark = session("local[8]", {})
    assert (
        shared_folder(spark)
        == shared_folder(spark)
        == f"{spark.sparkContext.folder}/gageledger"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir_or_embedded_database(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session(master, {}))
    with pytest.raises(DatabaseUnreachable, match="embedded"), database_or_stand_in(
        session(master, {})
    ):
        pass


def test_iteration_materializer_retains_only_latest_iteration(spark):
    materialize = make_iteration_materializer(spark)
    state_df = spark.range(1)
    files = []
    for _ in range(3):
        state_df = materialize(state_df.selectExpr("id + 1 AS id"))
        files.append(Path(state_df.inputFiles()[0].removeprefix("file://")))
    assert [file.exists() for file in files] == [False, False, True]
    assert state_df.first().id == 3
