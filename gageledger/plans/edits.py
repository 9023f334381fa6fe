"""Insert or correct individual readings after their calibration has been loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from gageledger.functions.readings import reading
from gageledger.functions.text import exceeds_length, trim_whitespace
from gageledger.operators.checks import (
    first_violation,
    flag_matching_keys,
    flag_existing_keys,
    find_duplicate_keys,
)
from gageledger.operators.ordered import last_per_key, number_rows
from gageledger.operators.skew import skew_join
from gageledger.plans.upserts import filter_unlogged_rows
from gageledger.runtime import materialize, observe_metrics
from gageledger.schemas import (
    APPLIED_EDITS,
    CALIBRATIONS,
    EDIT_LOG,
    MEASUREMENT_KEY,
    MEASUREMENTS,
    TEXT_LIMITS,
)
from gageledger.store import Counts, Load


def clean_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits, trim `checkpoint` and parse `raw_value` into `value`."""
    deduplicated = edits.select(
        "edit_id", *MEASUREMENT_KEY, col("value").alias("raw_value")
    ).distinct()
    return deduplicated.withColumns(
        {
            "checkpoint": trim_whitespace("checkpoint"),
            "value": reading(col("raw_value")),
        }
    )


def _with_parent_flag(edits: DataFrame, calibrations: DataFrame) -> DataFrame:
    calibration_ids = calibrations.selectExpr("id AS calibration_id")
    return flag_existing_keys(
        edits, calibration_ids, ["calibration_id"], "has_parent", spread_by=["edit_id"]
    )


def _row_rules() -> dict[str, Column]:
    return {
        "required": isnull("checkpoint") | isnull("reading_number"),
        "length": exceeds_length("checkpoint", TEXT_LIMITS["checkpoint"]),
        "number": isnotnull("raw_value") & isnull("value"),
        "reference": isnotnull("calibration_id") & ~col("has_parent"),
    }


def check_inserts(
    edits: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Validate the edits as one batch of plain inserts, returning one row per edit and violated `rule`."""
    edits = materialize(_with_parent_flag(clean_edits(edits), calibrations))
    flagged = flag_existing_keys(
        edits, measurements, MEASUREMENT_KEY, "in_table", spread_by=["edit_id"]
    )
    flagged = flag_matching_keys(
        flagged,
        find_duplicate_keys(edits, MEASUREMENT_KEY),
        "in_batch",
        spread_by=["edit_id"],
    )
    rules = _row_rules() | {
        "unique_batch": col("in_batch"),
        "unique_table": col("in_table"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return flagged.select("edit_id", explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def get_latest_accepted_edits(logged_edits: DataFrame) -> DataFrame:
    """Return the accepted edit with the highest id per key, with the accepted edit count in `edits`.

    Edits with a null calibration id never conflict, so all of them are kept.
    """
    accepted = logged_edits.filter("reason IS NULL").selectExpr(
        "edit_id",
        *MEASUREMENT_KEY,
        "value",
        "IF(calibration_id IS NULL, edit_id, NULL) AS apart"
    )
    return last_per_key(
        accepted, [*MEASUREMENT_KEY, "apart"], ["edit_id"], edits=count("*")
    ).drop("apart")


def upsert_measurements(load: Load, edits: DataFrame) -> Counts:
    """Upsert the latest accepted edit for each key into the measurements table.

    Each measurement stores the id of the edit that set it, so a late-arriving older edit has no effect.
    The target table is only probed by the edits' keys and is not shuffled for a small batch. A stream
    reads and rewrites only the id range partitions that its batch references.
    """
    edits = clean_edits(edits)
    if load.streaming:
        edits = materialize(
            filter_unlogged_rows(load, materialize(edits), EDIT_LOG, "edit_id")
        )
    reason = first_violation({"no_value": isnull("raw_value")} | _row_rules())
    parent_partitions = load.folders_around(
        CALIBRATIONS, edits.selectExpr("calibration_id AS id")
    )
    validated = _with_parent_flag(
        edits, load.read(CALIBRATIONS, folders=parent_partitions)
    ).withColumn("reason", reason)
    validated, get_counts = observe_metrics(
        validated, found=count("*"), rejected=count("reason")
    )
    logged_edits = load.append(EDIT_LOG, validated)
    latest_edits, num_latest_edits = number_rows(
        get_latest_accepted_edits(logged_edits)
    )

    target_partitions = load.folders_around(MEASUREMENTS, latest_edits)
    existing = load.read(
        MEASUREMENTS, lineage=True, folders=target_partitions
    ).selectExpr(*MEASUREMENT_KEY, "id", "value AS old_value", "edit_id AS old_edit_id")
    matched = materialize(
        skew_join(existing, latest_edits, MEASUREMENT_KEY, spread_by=["id"])
    )
    previous_values = matched.groupBy("edit_id").agg(
        F.max("old_value").alias("old_value"),
        F.max("old_edit_id").alias("old_edit_id"),
        count("*").alias("hits"),
    )
    action = "CASE WHEN hits IS NULL THEN 'inserted' WHEN old_edit_id > edit_id THEN 'outdated' ELSE 'updated' END"
    outcomes = latest_edits.join(previous_values, "edit_id", "left").withColumn(
        "action", expr(action)
    )
    load.append(APPLIED_EDITS, outcomes)

    new_id = col("position") + load.reserve_ids(MEASUREMENTS, num_latest_edits)
    inserts = outcomes.filter("action = 'inserted'").withColumn("id", new_id)
    updates = matched.filter("old_edit_id IS NULL OR old_edit_id < edit_id")
    load.put(
        MEASUREMENTS,
        updates.unionByName(inserts, allowMissingColumns=True),
        target_partitions,
    )
    return get_counts() | {"winning": num_latest_edits}
