"""An LSM-style index of line hashes, stored as sorted runs, for incremental boilerplate detection.

A run is a Parquet table, bucketed and sorted by `line_hash`, with each line's document count
(`n_docs`) and largest document id (`keeper`). All runs use the same bucketing, so Spark merges
a batch with them bucket by bucket without shuffling the runs.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from gageledger.filesystem import (
    list_names,
    make_folder,
    write_text_atomically,
    qualify_path,
    read_text,
)
from gageledger.runtime import shuffle_partitions

_RUN_COLUMNS = {"line_hash": "binary", "n_docs": "bigint", "keeper": "bigint"}


class Run(NamedTuple):
    name: str
    level: int


class LineIndex:
    """A single-writer index stored in `folder`, which must be new or have been written with the same `min_docs`.

    A batch is committed only when its manifest of runs is written, so an interrupted job can be
    restarted safely. Runs replaced by compaction are not deleted, since other jobs may still read them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 5, fan_in: int = 3
    ):
        if min_docs < 1 or fan_in < 2:
            raise ValueError("min_docs must be at least 1 and fan_in at least 2")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._fan_in = fan_in
        state = {
            "batch": -1,
            "min_docs": min_docs,
            "buckets": shuffle_partitions(spark),
            "runs": [],
        }
        if manifests := [
            name
            for name in list_names(spark, f"{self._folder}/batches")
            if name.endswith(".json")
        ]:
            state = json.loads(
                read_text(spark, f"{self._folder}/batches/{max(manifests)}")
            )
        if state["min_docs"] != min_docs:
            raise ValueError(
                f"The index in {folder} stops counting at {state['min_docs']} documents"
            )
        self._min_docs = min_docs
        self._buckets = state["buckets"]
        self._last_batch = state["batch"]
        self.runs = [Run(*run) for run in state["runs"]]

    def add(self, lines: DataFrame, batch: int) -> None:
        """Index a batch of `lines` (doc_id, line_hash). Its documents must not appear in any earlier batch.

        Batch numbers increase from 0; one at or below the last committed is skipped as a replay.
        Lines that are already frequent in a run, with an equal or larger `keeper`, are not added again.
        Whenever a level has `fan_in` runs, they are compacted into one run of the next level.
        """
        if batch <= self._last_batch:
            return
        aggs = count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        updates = self._bucketed(
            lines.filter("doc_id IS NOT NULL").groupBy("line_hash").agg(*aggs)
        )
        for run in self.runs:
            frequent = self._read(run).filter(col("n_docs") >= self._min_docs)
            frequent = frequent.selectExpr(
                "line_hash AS known_hash", "keeper AS known_keeper"
            ).hint("merge")
            updates = updates.join(
                frequent,
                expr("line_hash = known_hash AND keeper <= known_keeper"),
                "left_anti",
            )
        runs = [*self.runs, self._write(updates, level=0)]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._fan_in
        ):
            runs[-len(level_runs) :] = [
                self._write(
                    self._bucketed(self._merged(level_runs)), level_runs[0].level + 1
                )
            ]
        state = {
            "batch": batch,
            "min_docs": self._min_docs,
            "buckets": self._buckets,
            "runs": runs,
        }
        write_text_atomically(
            self._spark, f"{self._folder}/batches/{batch:019d}.json", json.dumps(state)
        )
        self.runs, self._last_batch = runs, batch

    def frequent_lines(self) -> DataFrame:
        """Return the `line_hash` and `keeper` of every line that occurs in at least `min_docs` documents."""
        return (
            self._merged(self.runs)
            .filter(col("n_docs") >= self._min_docs)
            .select("line_hash", "keeper")
        )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        nulls = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in _RUN_COLUMNS.items()
        )
        entries = reduce(
            DataFrame.union,
            map(self._read, runs),
            self._spark.range(0).select(*nulls).limit(0),
        )
        return entries.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _bucketed(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self._buckets, "line_hash")

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(uuid4().hex, level)
        make_folder(self._spark, self._path(run))
        with self._as_table(run) as table:
            entries.write.insertInto(table)
        return run

    def _read(self, run: Run) -> DataFrame:
        with self._as_table(run) as table:
            return self._spark.table(table)

    def _path(self, run: Run) -> str:
        return f"{self._folder}/runs/{run.name}"

    @contextmanager
    def _as_table(self, run: Run) -> Iterator[str]:
        """Temporarily register `run` as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it leaves its files in place.
        """
        table = f"line_run_{uuid4().hex}"
        columns = ", ".join(map(" ".join, _RUN_COLUMNS.items()))
        location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
