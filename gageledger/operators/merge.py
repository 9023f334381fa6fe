"""Upserts implemented as DataFrame transforms, since Parquet tables do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from gageledger.operators.directory import lookup_numbers
from gageledger.operators.ordered import last_per_key
from gageledger.schemas import ATTRIBUTES, INPUT_ORDER, SNAPSHOT_COLUMNS


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    preserve_cols: Sequence[str],
    sequence_by: Sequence[str] = (),
) -> DataFrame:
    """Return the `incoming` rows, one per key, with their values after an upsert into `existing`.

    Matched keys retain their existing `preserve_cols`; all other columns are overwritten, even with
    nulls. If `sequence_by` is given, an existing row that is newer by those columns is left unchanged.
    """
    value_cols = [name for name in incoming.columns if name != key]
    existing_cols = value_cols if sequence_by else preserve_cols
    existing_row = col("_stored")
    joined = incoming.join(
        existing.select(key, struct(*existing_cols).alias("_stored")), key, "left"
    )
    keep_conditions = dict.fromkeys(preserve_cols, existing_row.isNotNull())
    if sequence_by:
        is_late = struct(
            *(existing_row[name].alias(name) for name in sequence_by)
        ) > struct(*sequence_by)
        keep_conditions = dict.fromkeys(value_cols, is_late) | keep_conditions
    merged = {
        name: when(keep, existing_row[name]).otherwise(col(name))
        for name, keep in keep_conditions.items()
    }
    return joined.withColumns(merged).drop("_stored")


def upserted_serials(
    existing: DataFrame, incoming: DataFrame, sequence_by: Sequence[str] = ()
) -> DataFrame:
    """Apply `upsert_rows` to a table keyed by `serial_number`, preserving `id` and `created_at`."""
    preserve_cols = [name for name in ("id", "created_at") if name in existing.columns]
    return upsert_rows(existing, incoming, "serial_number", preserve_cols, sequence_by)


def incoming_gages(
    events: DataFrame, order_cols: Sequence[str], last_id: int, created_at: Column
) -> DataFrame:
    """Return each serial's latest attributes and `order_cols`, with a new id from its first event's `position`."""
    gage_events = events.select("serial_number", *ATTRIBUTES, *order_cols, "position")
    latest = last_per_key(
        gage_events, ["serial_number"], ["position"], id=F.min("position") + last_id
    )
    return latest.drop("position").withColumn("created_at", created_at)


def incoming_flat_rows(
    outcomes: DataFrame, last_id: int, updated_at: Column
) -> DataFrame:
    """Convert the accepted rows of numbered `snapshot_outcomes` to flat table rows with new ids."""
    new_id = (col("position") + last_id).alias("id")
    return outcomes.filter("reason IS NULL").select(
        new_id, *SNAPSHOT_COLUMNS, updated_at.alias("updated_at"), *INPUT_ORDER
    )


def with_gage_ids(events: DataFrame, gages: DataFrame) -> DataFrame:
    """Add `gage_id` to numbered events by looking up their serial number in `gages`."""
    return lookup_numbers(
        events, gage_ids(gages), ["serial_number"], spread_by=["position"]
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Merge `changes` into `df`, replacing rows with a matching key and inserting the rest."""
    return df.join(changes.select(key), key, "left_anti").unionByName(
        changes, allowMissingColumns=True
    )


def gage_ids(gages: DataFrame) -> DataFrame:
    """The `gage_id` of each `serial_number`; the smallest, should adopted tables repeat a serial."""
    return gages.groupBy("serial_number").agg(F.min("id").alias("gage_id"))
