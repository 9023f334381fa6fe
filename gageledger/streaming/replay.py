"""Replay an archived input table through a stream in arrival order, for backfills or test runs."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from gageledger.functions.dates import timestamp_literal
from gageledger.runtime import repartition_small_input, new_work_folder
from gageledger.sources.landing import Landing
from gageledger.store import Store
from gageledger.streaming.loads import stream_workbooks

DEFAULT_REPLAY_BATCHES = 3


def split_into_batches(
    archive: DataFrame, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split an archive by `received_at` range into at most `num_batches` batches of roughly equal size."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    (boundaries,) = archive.agg(
        array_distinct(percentile_approx("received_at", quantiles, 100))
    ).first()
    batches = []
    for start, end in pairwise([None, *(boundaries or ()), None]):
        batch = (
            archive.filter(col("received_at") > timestamp_literal(start))
            if start
            else archive
        )
        batches.append(
            batch.filter(col("received_at") <= timestamp_literal(end)) if end else batch
        )
    return batches


def replay_rows(
    store: Store,
    archive: DataFrame,
    start_stream: Callable[[Store, str], StreamingQuery],
) -> None:
    """Append batches to a new Parquet input folder, restarting the stream from its checkpoint for each batch."""
    input_folder = new_work_folder(store.spark, "inbox")
    for batch in split_into_batches(archive):
        repartition_small_input(batch, *archive.columns[:2]).write.parquet(
            input_folder, mode="append"
        )
        start_stream(store, input_folder).awaitTermination()


def replay_workbooks(store: Store, archive: DataFrame) -> None:
    """Restore batches of workbook files to a new landing area, restarting the stream for each batch."""
    landing = Landing(
        store.spark, new_work_folder(store.spark, "landing"), escaped=True
    )
    for batch in split_into_batches(archive):
        landing.restore(batch)
        stream_workbooks(store, landing).awaitTermination()
