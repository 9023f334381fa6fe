"""Spark runtime helpers for intermediate storage, parallelism settings and size estimates."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gageledger.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_SMALL_SPLIT_BYTES = 16 * 2**20
_SMALL_SHUFFLE_PARTITION_BYTES = 16 * 2**20

# Parquet options for large tables. Version 2 delta-encodes increasing ids; small row groups allow small splits.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(_SMALL_SPLIT_BYTES),
}

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)
_application_scratch: dict[str, TemporaryFolder] = {}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the library's path under the shared checkpoint directory, which must be configured on a cluster."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gageledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gageledger"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, rather than at application shutdown."""
    with closing(TemporaryFolder(spark, shared_folder(spark))) as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    shared_path = shared_folder(spark)
    if shared_path not in _application_scratch:
        _application_scratch[shared_path] = TemporaryFolder(spark, shared_path)
    return _application_scratch[shared_path]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the active `scratch_space` (or else the application) exits."""
    return f"{_get_scratch_folder(spark).path}/{uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at 16 MB for actions in the block, for aggregations that hold a whole split in memory."""
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    spark.conf.set(
        _MAX_PARTITION_BYTES_SETTING, str(min(max_partition_bytes, _SMALL_SPLIT_BYTES))
    )
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, previous_value)


@contextmanager
def small_shares(spark: SparkSession) -> Iterator[None]:
    """Cap the advisory shuffle partition size at 16 MB for actions in the block, for sorting wide rows.

    Spark sizes partitions by compressed bytes, and a sort needs several times as much memory. Spark never
    divides a shuffle block (one map task's output for one partition), so input splits are capped as well.
    """
    previous_value = spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING)
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_value
        )
    )
    spark.conf.set(
        _ADVISORY_PARTITION_SIZE_SETTING,
        str(min(advisory_bytes, _SMALL_SHUFFLE_PARTITION_BYTES)),
    )
    try:
        with short_splits(spark):
            yield
    finally:
        spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, previous_value)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute `rows` once by writing them to Parquet in the shared folder and reading them back.

    The table survives the loss of any executor. Unlike an RDD checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics. `options` are passed to the writer.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), **options)


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes an iteration's state, then deletes the previous iteration's output."""
    folders = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(TemporaryFolder(spark, _get_scratch_folder(spark).path))
        materialized_df = _write_and_reload(rows, f"{folders[-1].path}/rows")
        if len(folders) > 1:
            folders.pop(0).close()
        return materialized_df

    return materialize_iteration


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Collect `metrics` while `rows` are written, avoiding a separate Spark job.

    Returns the DataFrame to write and a function that retrieves the metrics afterward. Nulls default to 0.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return observed_df, lambda: {
        name: observation.get.get(name) or 0 for name in metrics
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(setting) if setting.isdigit() else 0, spark.sparkContext.defaultParallelism
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input with fewer splits than cores to parallelize expensive per-row work.

    A larger input already uses every core and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if estimated_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
        else rows
    )
