"""Export the store as JSON documents that the payload import can read back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
)

from gageledger.functions.dates import format_payload_date
from gageledger.operators.payloads import KEEP_NULLS
from gageledger.reports.summary import summarize
from gageledger.runtime import materialize
from gageledger.schemas import ATTRIBUTES, CHECKPOINTS, MASTER, NOMINALS, READINGS

# A Spark row must fit in one Java array. During the sort, each event adds a fixed overhead on top of its text.
_LARGEST_ROW_BYTES = 2**31 - 2**20
_OVERHEAD_BYTES_PER_EVENT = 48


def build_documents(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Build one payload `body` per gage, master and set of nominals, with its full history in date order.

    Events are serialized to JSON before the shuffle, so a task with a long history only sorts and
    concatenates strings. Raises ValueError if a document would exceed Spark's 2 GB row size limit.
    """
    checkpoints = struct(
        *(col(name).alias(key) for key, name in NOMINALS.items())
    ).alias("checkpoints")
    events = materialize(
        summarize(gages, calibrations, measurements).select(
            "gage_id",
            "serial_number",
            "date_calibrated",
            "calibration_id",
            to_json(
                struct("serial_number", *ATTRIBUTES, MASTER, checkpoints), KEEP_NULLS
            ).alias("head"),
            _event_json().alias("event"),
            array_size(array_compact(array(*READINGS))).alias("readings"),
        )
    )
    grouped = events.groupBy("gage_id", "serial_number", "head")
    sizes = grouped.agg(
        F.sum(octet_length("event") + _OVERHEAD_BYTES_PER_EVENT).alias("bytes")
    )
    if oversized := sizes.filter(col("bytes") > _LARGEST_ROW_BYTES).first():
        raise ValueError(
            f"The history of gage {oversized.serial_number} takes {oversized.bytes:,} bytes and fits in no document"
        )

    history = sort_array(
        collect_list(struct("date_calibrated", "calibration_id", "event"))
    )["event"]
    json_prefix = left("head", length("head") - 1)
    body = concat(json_prefix, lit(',"history":['), array_join(history, ","), lit("]}"))
    return grouped.agg(
        F.min("calibration_id").alias("first_calibration_id"),
        count("*").alias("events"),
        F.sum("readings").alias("readings"),
        body.alias("body"),
    ).select("first_calibration_id", "serial_number", "events", "readings", "body")


def _event_json() -> Column:
    reading_arrays = (
        array(
            *(
                name
                for name, (reading_checkpoint, _) in READINGS.items()
                if reading_checkpoint == checkpoint
            )
        )
        .cast("array<string>")
        .alias(checkpoint)
        for checkpoint in CHECKPOINTS
    )
    event = struct(
        format_payload_date(col("date_calibrated")).alias("date"),
        col("calibrated_by").alias("by"),
        "status",
        "notes",
        struct(*reading_arrays).alias("readings"),
    )
    return to_json(event, KEEP_NULLS)


def export_payloads(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, folder: str
) -> DataFrame:
    """Write the documents to a new folder, one per line, and return them with their counts."""
    documents = materialize(build_documents(gages, calibrations, measurements))
    documents.select("body").write.text(folder)
    return documents
