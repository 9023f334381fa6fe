"""List and read files in a landing area, the directory tree that sites upload to.

Executors list and read the files directly. Spark's file sources would hold the entire listing on
the driver, read files before they can be filtered, and skip empty files and those in folders
whose names start with a dot or an underscore.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from gageledger import filesystem
from gageledger.runtime import materialize, observe_metrics, repartition_small_input

# Pickle the task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 16 * 2**20
_BYTES_PER_TASK = 64 * 2**20
_FILE_OPEN_COST_BYTES = 16 * 2**10
_ENTRIES_PER_BATCH = 10_000
_CONTENT_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


def folder_of(path_column: str) -> Column:
    """Return the part of the path before the last slash, or '' if there is no slash."""
    return regexp_extract(path_column, r"(?s)\A(.*)/", 1)


def name_of(path_column: str) -> Column:
    return substring_index(path_column, "/", -1)


def materialize_file_listing(files_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a file listing so it is computed only once, and return it with its estimated read cost in bytes."""
    files_df, get_metrics = observe_metrics(
        files_df, work=F.sum(col("size") + _FILE_OPEN_COST_BYTES)
    )
    return materialize(files_df), get_metrics()["work"]


@dataclass(frozen=True)
class Landing:
    """The files under `root`, each identified by its relative path, `src_file`.

    If `escaped` is set, characters that file systems treat specially are percent-encoded on disk.
    `restore` requires this.
    """

    spark: SparkSession
    root: str
    escaped: bool = False

    def files(self) -> DataFrame:
        """List the `src_file`, on-disk `path` and `size` of every file. Subtrees are listed in parallel.

        A subfolder without list permission yields one unreadable `forbidden` entry with an empty file name.
        """
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"There is no landing area at {self.root}")
        schema = "path string, size long, is_folder boolean"
        entries_df = self.spark.sql("SELECT '' AS path, 0L AS size, true AS is_folder")
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, self._uri, False), schema
        )
        for recursive in (False, True):
            entries_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
            entries_df = entries_df.mapInArrow(
                partial(_expand_folders, self._uri, recursive), schema
            )
        forbidden = col("path").endswith("/").alias("forbidden")
        return entries_df.filter("NOT is_folder").select(
            self._src_file(col("path")), "path", "size", forbidden
        )

    def read(self, files_df: DataFrame, read_cost_bytes: int = 0) -> DataFrame:
        """Read `src_file` and `content` for selected rows of `files()`.

        Content is null if the file is missing or permission is denied. `read_cost_bytes`, the estimate
        from `materialize_file_listing`, determines the number of partitions.
        """
        num_partitions = max(
            read_cost_bytes // _BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        paths_df = files_df.select("path").repartition(num_partitions, "path")
        contents_df = paths_df.mapInArrow(
            partial(_read, self._uri), "path string, content binary"
        )
        return contents_df.select(self._src_file(col("path")), "content")

    def restore(self, archive_df: DataFrame) -> None:
        """Write the rows (`src_file`, `content`) of an archive table out as files."""
        if not self.escaped:
            raise ValueError(
                "Restore into an escaped landing area, so that no path can lead out of it."
            )
        filesystem.make_folder(self.spark, self.root)
        files_df = repartition_small_input(
            archive_df.select("src_file", "content"), "src_file"
        )
        files_df.mapInArrow(partial(_write, self._uri), "src_file string").count()

    @property
    def _uri(self) -> str:
        return quote(
            re.sub("^s3a:", "s3:", filesystem.qualify_path(self.spark, self.root)),
            safe="/:@",
        )

    def _src_file(self, path: Column) -> Column:
        return (url_decode(replace(path, lit("%00"))) if self.escaped else path).alias(
            "src_file"
        )


@dataclass(frozen=True)
class Archive:
    """A landing area stored as a table of `src_file` and `content`, suited to large numbers of small files."""

    table: DataFrame

    def files(self) -> DataFrame:
        """List files like `Landing.files`, but with null sizes to avoid reading the contents."""
        return self.table.selectExpr(
            "src_file", "src_file AS path", "BIGINT(NULL) AS size", "false AS forbidden"
        )

    def read(self, files_df: DataFrame, read_cost_bytes: int = 0) -> DataFrame:
        selected_df = self.table.join(
            files_df.selectExpr("path AS src_file"), "src_file", "left_semi"
        )
        return repartition_small_input(
            selected_df.select("src_file", "content"), "src_file"
        )


FileSource = Landing | Archive


def _escape_path(src_file: str) -> str:
    names = (quote(name, safe=" ()$") or "%00" for name in src_file.split("/"))
    return "/".join(
        f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name for name in names
    )


def _expand_folders(uri: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder with its entries. Subtrees are walked one folder at a time to limit memory use."""
    arrow_fs, root = fs.FileSystem.from_uri(uri)

    def walk(folder: str) -> Iterator[dict]:
        try:
            file_infos = _list_folder(arrow_fs, f"{root}/{folder}".rstrip("/"))
        except PermissionError:
            if not folder:
                raise
            yield {"path": f"{folder}/", "size": 0, "is_folder": False}
            return
        for info in file_infos:
            entry = {
                "path": info.path[len(root) + 1 :],
                "size": info.size or 0,
                "is_folder": not info.is_file,
            }
            yield from (
                walk(entry["path"])
                if recursive and info.type == fs.FileType.Directory
                else [entry]
            )

    for batch in batches:
        entry_groups = (
            walk(entry["path"]) if entry["is_folder"] else [entry]
            for entry in batch.to_pylist()
        )
        for entries in batched(
            (entry for group in entry_groups for entry in group), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _list_folder(arrow_fs: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    return arrow_fs.get_file_info(fs.FileSelector(folder, allow_not_found=True))


def _read(uri: str, batches: Batches) -> Batches:
    arrow_fs, root = fs.FileSystem.from_uri(uri)
    files, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            content = (
                None if path.endswith("/") else _read_file(arrow_fs, f"{root}/{path}")
            )
            files.append({"path": path, "content": content})
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files, _CONTENT_SCHEMA)
                files, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(files, _CONTENT_SCHEMA)


def _read_file(arrow_fs: fs.FileSystem, path: str) -> bytes | None:
    """Read a file, returning None on non-retryable errors. Other errors fail the task so that Spark retries it."""
    try:
        with arrow_fs.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, NotADirectoryError, PermissionError):
        return None


def _write(uri: str, batches: Batches) -> Batches:
    arrow_fs, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for src_file, content in zip(batch["src_file"], batch["content"]):
            path = f"{root}/{_escape_path(src_file.as_py())}"
            arrow_fs.create_dir(path.rpartition("/")[0])
            with arrow_fs.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["src_file"])
