"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes new Parquet folders and then commits a small JSON manifest that lists the folders of
every table. Readers use the latest manifest, so partial writes are never visible, and a committed
load is detected if it is rerun. Files are never overwritten or deleted.
"""

import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from gageledger import filesystem
from gageledger.functions.dates import timestamp_literal, utc_now
from gageledger.operators.checks import with_defaults
from gageledger.operators.merge import apply_changes
from gageledger.partitioning import partition_column
from gageledger.runtime import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    observe_metrics,
    scratch_space,
)
from gageledger.schemas import FOREIGN_KEYS, TABLES, TIMESTAMPS, Table

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class TableFiles:
    """A table's Parquet folders and its last allocated ID."""

    folders: list[str] = field(default_factory=list)
    last_id: int = 0


@dataclass
class Version:
    """A consistent point-in-time view of all tables in a store."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, TableFiles]
    loads: dict[str, dict]

    def files(self, table: Table) -> TableFiles:
        return self.tables.get(table.name, TableFiles())

    def read(
        self, table: Table, lineage: bool = False, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to `folders`. A table that was never written is empty."""
        schema = table.schema_with_lineage if lineage else table.schema
        return self._scan(
            schema, *(self.files(table).folders if folders is None else folders)
        )

    def added_since(self, base_version: "Version", table: Table) -> DataFrame:
        """Return the rows whose IDs were allocated after `base_version`, including lineage columns."""
        return self.read(table, lineage=True).filter(
            col("id") > base_version.files(table).last_id
        )

    def locate(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are relative to the store root; external ones are full URIs."""
        return folder if ":" in folder else posixpath.join(self.root, folder)

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*map(self.locate, folders))


@dataclass
class Load(Version):
    """The uncommitted next version of a store, with read-your-writes semantics.

    `time` is the timestamp for new rows. `streaming` is true when the load processes a micro-batch.
    """

    time: datetime
    streaming: bool
    on_write: Callable[[Table], None] | None

    @property
    def timestamp(self) -> Column:
        return timestamp_literal(self.time)

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve `count` IDs and return the ID preceding the reserved range. IDs are never reused."""
        last_id = self.files(table).last_id
        self._update(table, last_id=last_id + count)
        return last_id

    def folders_around(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the table's folders that may contain the partition key values in `rows`.

        Streaming loads prune to the affected partitions, after a one-time rewrite of any folders
        that are not yet partitioned. Batch loads use the whole table.
        """
        if not self.streaming or not self.files(table).folders:
            return self.files(table).folders
        name, partition_expr = partition_column(self.spark, table)
        if unpartitioned := [
            folder for folder in self.files(table).folders if f"/{name}=" not in folder
        ]:
            self.replace(
                table,
                self.read(table, lineage=True, folders=unpartitioned),
                unpartitioned,
            )
        affected_partitions = {
            f"{name}={value}"
            for value, in rows.select(partition_expr).distinct().collect()
        }
        return [
            folder
            for folder in self.files(table).folders
            if posixpath.basename(folder) in affected_partitions
        ]

    def append(
        self, table: Table, rows: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Append rows to a table and return them as written.

        Streaming loads shuffle the rows by the table's partition column unless they are already `clustered` by it.
        """
        return self.replace(table, rows, folders=(), clustered=clustered)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        folders: Sequence[str] | None = None,
        *,
        clustered: bool = False,
    ) -> DataFrame:
        """Replace the contents of a table, or only of `folders`, with `rows` and return them as written."""
        new_folders = self._write(table, rows, clustered)
        old_folders = self.files(table).folders
        replaced = set(old_folders if folders is None else folders)
        self._update(
            table,
            folders=[folder for folder in old_folders if folder not in replaced]
            + new_folders,
        )
        return self._scan(table.schema_with_lineage, *new_folders)

    def put(
        self, table: Table, rows: DataFrame, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Upsert rows by ID and return them. `folders` limits the rewrite and must cover every replaced row."""
        changes = materialize(self._stamped(table, rows))
        self.replace(
            table,
            apply_changes(self.read(table, lineage=True, folders=folders), changes),
            folders,
        )
        return changes

    def drop(self, table: Table) -> None:
        """Drop a table from the store. Earlier versions can still read its files."""
        self.tables.pop(table.name, None)

    def _update(self, table: Table, **changes) -> None:
        self.tables[table.name] = replace(self.files(table), **changes)

    def _stamped(self, table: Table, rows: DataFrame) -> DataFrame:
        audit_columns = {
            **dict.fromkeys(TIMESTAMPS, self.timestamp),
            "version": lit(self.number).cast("long"),
        }
        df = with_defaults(rows, audit_columns)
        return df.select(
            *table.columns,
            *(name for name in table.lineage.names if name in df.columns),
        )

    def _write(self, table: Table, rows: DataFrame, clustered: bool) -> list[str]:
        folder = f"{table.name}/{self.number:08d}-{uuid4().hex}"
        rows = self._stamped(table, rows)
        path, written = self.locate(folder), [folder]
        if self.streaming and table.partition_key:
            name, partition_expr = partition_column(self.spark, table)
            rows = rows.withColumn(name, partition_expr)
            rows = rows if clustered else rows.hint("rebalance", name)
            rows.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(name).parquet(
                path
            )
            written = [
                f"{folder}/{entry}"
                for entry in sorted(filesystem.list_names(self.spark, path))
                if "=" in entry
            ]
        else:
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
        if self.on_write:
            self.on_write(table)
        return written


@dataclass(frozen=True)
class Store:
    """The tables stored under `root`. Supports concurrent readers and a single writer."""

    spark: SparkSession
    root: str

    def current(self) -> Version:
        """Return the latest version. Use the same version for consistent reads across tables."""
        number = self._newest_number()
        if not number:
            return Version(self.spark, self.root, 0, {}, {})
        manifest = json.loads(filesystem.read_text(self.spark, self._manifest(number)))
        if any(files.get("patches") for files in manifest["tables"].values()):
            raise ValueError(
                f"Run `compact` on {self.root} with the release whose streams wrote to it."
            )
        tables = {
            name: TableFiles(files["folders"], files["last_id"])
            for name, files in manifest["tables"].items()
        }
        return Version(self.spark, self.root, number, tables, manifest["loads"])

    def run(
        self,
        job: Callable[..., Counts | None],
        *inputs,
        load_id: str | None = None,
        batch: int | None = None,
        load_time: datetime | None = None,
        on_write: Callable[[Table], None] | None = None,
    ) -> Counts:
        """Run `job(load, *inputs)`, commit its writes atomically, and return its counts.

        A `load_id` that is already committed is skipped. A stream passes its name as `load_id`
        together with the `batch` number. `on_write` is called with the table after each write.
        """
        base = self.current()
        committed_load = base.loads.get(load_id)
        if committed_load and committed_load["batch"] >= (batch or 0):
            log.info("Load %s has finished before; nothing to do.", load_id)
            return committed_load["counts"]
        time = load_time or utc_now()
        tables = dict(base.tables)
        load = Load(
            self.spark,
            self.root,
            base.number + 1,
            tables,
            base.loads,
            time,
            batch is not None,
            on_write,
        )
        with scratch_space(self.spark):
            counts = job(load, *inputs) or {}
        if load_id:
            load.loads[load_id] = {"batch": batch or 0, "counts": counts}
        elif load.streaming and load.tables == base.tables:
            return counts
        manifest = {
            "time": time.isoformat(),
            "counts": counts,
            "loads": load.loads,
            "tables": {name: asdict(files) for name, files in load.tables.items()},
        }
        filesystem.write_text_atomically(
            self.spark, self._manifest(load.number), json.dumps(manifest, indent=1)
        )
        log.info("Published version %d of %s: %s", load.number, self.root, counts)
        return counts

    def unused_folders(self) -> list[str]:
        """List folders used only by earlier versions or aborted jobs, excluding those of a running job."""
        version = self.current()
        used = {folder for files in version.tables.values() for folder in files.folders}

        def list_dir(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in sorted(
                    filesystem.list_names(self.spark, version.locate(folder))
                )
            ]

        folders = [
            path
            for table in TABLES
            for path in list_dir(table)
            if path < f"{table}/{version.number + 1:08d}"
        ]
        partitioned = set(map(posixpath.dirname, used)).intersection(folders)
        folders += (
            path
            for folder in sorted(partitioned)
            for path in list_dir(folder)
            if "=" in path
        )
        return [
            version.locate(folder)
            for folder in folders
            if folder not in used and folder not in partitioned
        ]

    def _manifest(self, version_number: int) -> str:
        return f"{self.root}/_versions/{version_number:08d}.json"

    def _newest_number(self) -> int:
        # Version numbers are contiguous, so exponential search finds the latest without listing a long history.
        number, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._manifest(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def adopt_tables(load: Load, source: Version, *tables: Table) -> None:
    """Register external tables in a store without copying or modifying their files.

    New IDs start above every existing primary and foreign key, so orphaned rows never match a new parent.
    """
    id_dfs = []
    for table in tables:
        rows = source.read(table)
        id_dfs.append(rows.selectExpr(f"'{table.name}' AS owner", "id"))
        if table.name in FOREIGN_KEYS:
            foreign_key, parent = FOREIGN_KEYS[table.name]
            id_dfs.append(rows.selectExpr(f"'{parent.name}'", foreign_key))
    max_id_exprs = {
        table.name: F.max(when(col("owner") == table.name, col("id")))
        for table in tables
    }
    ids, get_max_ids = observe_metrics(reduce(DataFrame.union, id_dfs), **max_id_exprs)
    ids.write.save(format="noop", mode="append")
    for table in tables:
        files = source.files(table)
        folders = [
            filesystem.qualify_path(load.spark, source.locate(folder))
            for folder in files.folders
        ]
        last_id = max(get_max_ids()[table.name], files.last_id)
        load.tables[table.name] = TableFiles(folders, last_id)
