"""Materialize the calibration summary and refresh it incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from gageledger.operators.checks import count_rows, flag_matching_keys
from gageledger.operators.ordered import last_per_key
from gageledger.operators.reshape import pivot_readings
from gageledger.plans.edits import clean_edits
from gageledger.reports.summary import summarize
from gageledger.schemas import (
    MEASUREMENT_KEY,
    NORMALIZED_TABLES,
    READINGS,
    SUMMARY,
    SUMMARY_CHANGES,
)
from gageledger.store import Counts, Load


def write_summary(load: Load) -> None:
    """Rebuild the full summary table from the normalized tables."""
    load.replace(SUMMARY, summarize(*map(load.read, NORMALIZED_TABLES)))


def refresh_summary(load: Load, edits: DataFrame, requests: DataFrame) -> Counts:
    """Apply reading edits and delete requests to the materialized summary without scanning measurements.

    Deletes take precedence over edits. Changed rows are logged with their new readings.
    """
    valid_edits = clean_edits(edits).filter("value IS NOT NULL").drop("raw_value")
    edited_readings = pivot_readings(
        last_per_key(valid_edits, MEASUREMENT_KEY, ["edit_id"])
    )
    summary = load.read(SUMMARY)
    flagged = (
        flag_matching_keys(
            summary,
            requests.select("gage_id").distinct(),
            "gage_named",
            spread_by=["calibration_id"],
        )
        .join(
            requests.selectExpr("calibration_id", "true AS named").distinct(),
            "calibration_id",
            "left",
        )
        .join(
            edited_readings.select("calibration_id", struct(*READINGS).alias("new")),
            "calibration_id",
            "left",
        )
    )
    has_changes = " OR ".join(
        f"new.{name} IS NOT NULL AND NOT new.{name} <=> {name}" for name in READINGS
    )
    action = f"CASE WHEN gage_named OR named THEN 'deleted' WHEN {has_changes} THEN 'updated' END"
    new_readings = {
        name: expr(f"IF(action = 'updated', coalesce(new.{name}, {name}), NULL)")
        for name in READINGS
    }
    changed_rows = (
        flagged.withColumn("action", expr(action))
        .filter("action IS NOT NULL")
        .withColumns(new_readings)
    )
    change_log = load.append(SUMMARY_CHANGES, changed_rows)

    patches = change_log.select(
        "calibration_id", "action", struct(*READINGS).alias("new")
    )
    remaining = summary.join(patches, "calibration_id", "left").filter(
        "action IS DISTINCT FROM 'deleted'"
    )
    load.replace(
        SUMMARY,
        remaining.withColumns(
            {name: coalesce(f"new.{name}", name) for name in READINGS}
        ),
    )
    return count_rows(
        change_log,
        updated=col("action") == "updated",
        deleted=col("action") == "deleted",
    )
