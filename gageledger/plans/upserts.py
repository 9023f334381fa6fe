"""Deduplication and upsert helpers shared by batch and streaming loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gageledger.operators.checks import flag_existing_keys
from gageledger.operators.merge import upserted_serials
from gageledger.runtime import materialize
from gageledger.schemas import Table
from gageledger.store import Load


def filter_unlogged_rows(
    load: Load, df: DataFrame, log_table: Table, key: str
) -> DataFrame:
    """Return the rows that no earlier load has recorded in `log_table`. `df` must be unique on `key`."""
    folders = (
        load.folders_around(log_table, df)
        if log_table.partition_key
        else load.files(log_table).folders
    )
    if not folders:
        return df
    flagged = flag_existing_keys(
        df, load.read(log_table, folders=folders), [key], "_logged", spread_by=[key]
    )
    return flagged.filter("NOT _logged").drop("_logged")


def upsert_by_serial(
    load: Load, table: Table, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert one row per serial number, preserving existing ids and creation times, and return the rows as stored.

    Streaming input may arrive out of order, so a streamed row only overwrites one that is earlier in
    `order_by`. Micro-batches are small, so they read and rewrite only the partitions of their serial numbers.
    """
    if not load.streaming:
        return load.put(table, upserted_serials(load.read(table), incoming))
    incoming = materialize(incoming)
    folders = load.folders_around(table, incoming)
    return load.put(
        table,
        upserted_serials(
            load.read(table, lineage=True, folders=folders), incoming, order_by
        ),
        folders,
    )
