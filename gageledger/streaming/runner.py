"""Run a store job on each micro-batch of a stream with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gageledger.schemas import Table
from gageledger.store import Store

# Options shared by all file streams. By default, Spark ignores files more than a week older than
# the latest file and processes a backlog of any size in a single batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(2**40)}


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Read a folder of Parquet files as a streaming DataFrame with the schema of `table`."""
    return (
        spark.readStream.schema(table.schema)
        .options(**FILE_STREAM_OPTIONS | options)
        .parquet(folder)
    )


def start(
    store: Store,
    name: str,
    job: Callable,
    stream: DataFrame,
    *inputs,
    every: str | None = None,
    output_mode: str = "append",
    repeatable: bool = False,
) -> StreamingQuery:
    """Start a query that runs `job(load, batch, *inputs)` on the available data, or at the interval `every`.

    The checkpoint is saved inside the store under `name`. If Spark stops before checkpointing a
    batch, it redelivers the batch, and the store skips it if already committed. A `repeatable` job
    is rerun instead, which is required when evaluating the batch updates the stream's state.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs and gets a new query ID, so include the query ID in the load ID.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = None if repeatable else f"{name}/{query_id}"
        store.run(job, batch, *inputs, load_id=load_id, batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
