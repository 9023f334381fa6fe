"""Traceability reports: the direct and transitive dependencies of calibrations on master gages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    struct,
)

from gageledger.functions.text import is_failed
from gageledger.operators.checks import first_violation
from gageledger.operators.graph import (
    connected_components,
    count_dependents,
    find_chain_roots,
)
from gageledger.operators.merge import gage_ids
from gageledger.operators.ordered import as_of_join
from gageledger.operators.skew import skew_join
from gageledger.reports.history import gage_history, latest_calibrations
from gageledger.reports.readings import gages_with_graduation
from gageledger.runtime import materialize
from gageledger.schemas import INTERVAL_DAYS, MASTER


def _select_masters(gages: DataFrame) -> DataFrame:
    return gage_ids(gages.filter("serial_number != ''")).toDF(MASTER, "master_id")


def _select_master_uses(calibrations: DataFrame) -> DataFrame:
    return calibrations.select(
        col("id").alias("calibration_id"),
        "gage_id",
        "date_calibrated",
        MASTER,
        is_failed("status").alias("failed"),
    )


def with_master_check(
    master_uses: DataFrame,
    gages: DataFrame,
    calibrations: DataFrame,
    *,
    spread_by: Sequence[str],
    after: bool = False,
) -> DataFrame:
    """Add `master_id` and `check` to rows containing a master serial number and a date.

    `check` is the master's latest calibration on or before that date or, with `after`, its first
    later one, as a struct of `calibration_id`, `date_calibrated` and `failed`. Keys are deduplicated
    before the as-of join, so each (master, date) pair is looked up only once.
    """
    lookup_keys_df = (
        master_uses.select(MASTER, "date_calibrated")
        .distinct()
        .join(_select_masters(gages), MASTER)
    )
    entry = struct(
        col("id").alias("calibration_id"),
        "date_calibrated",
        is_failed("status").alias("failed"),
    )
    history_df = gage_history(calibrations, entry.alias("entry")).withColumnRenamed(
        "gage_id", "master_id"
    )
    as_of_df = as_of_join(
        lookup_keys_df, history_df, "master_id", "date_calibrated", after=after
    )
    checks_df = as_of_df.withColumnRenamed("entry", "check")
    return skew_join(
        master_uses, checks_df, [MASTER, "date_calibrated"], "left", spread_by=spread_by
    )


def master_fault(interval_days: int = INTERVAL_DAYS) -> Column:
    """Return the reason the master in a `with_master_check` row was not in calibration, or null if it was."""
    return first_violation(
        {
            "unnamed": isnull(MASTER) | (col(MASTER) == ""),
            "unknown": isnull("master_id"),
            "uncalibrated": isnull("check"),
            "failed": col("check.failed"),
            "expired": datediff("date_calibrated", "check.date_calibrated")
            > interval_days,
        }
    )


def master_status_at_use(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Report whether each calibration's master was in calibration on the date of use."""
    return with_master_check(
        _select_master_uses(calibrations),
        gages,
        calibrations,
        spread_by=["calibration_id"],
    ).select(
        "calibration_id",
        "master_id",
        col("check.calibration_id").alias("master_calibration_id"),
        datediff("date_calibrated", "check.date_calibrated").alias("age_days"),
        coalesce(master_fault(), lit("valid")).alias("state"),
    )


def failed_master_recall(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Find calibrations whose master failed its next check, flagging those `superseded` by a later calibration."""
    last_dates_df = calibrations.groupBy("gage_id").agg(
        F.max("date_calibrated").alias("last_date")
    )
    checks_df = with_master_check(
        _select_master_uses(calibrations),
        gages,
        calibrations,
        spread_by=["calibration_id"],
        after=True,
    )
    recalled_df = materialize(checks_df.filter("check.failed").drop(MASTER, "failed"))
    return skew_join(
        recalled_df, last_dates_df, ["gage_id"], "left", spread_by=["calibration_id"]
    ).selectExpr(
        "calibration_id",
        "gage_id",
        "date_calibrated",
        "master_id",
        "check.calibration_id AS failed_calibration_id",
        "check.date_calibrated AS failed_date",
        "coalesce(last_date > date_calibrated, false) AS superseded",
    )


def transitive_recall(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Find calibrations that depend, over any number of `hops`, on a master used while in a failed state.

    The traversal covers only calibrations that others depend on, a small subset of the table.
    """
    checks_df = with_master_check(
        _select_master_uses(calibrations),
        gages,
        calibrations,
        spread_by=["calibration_id"],
    )
    edges_df = materialize(
        checks_df.selectExpr(
            "calibration_id", "gage_id", "failed", "check.calibration_id AS basis"
        )
    )
    parents_df = materialize(
        edges_df.join(
            edges_df.selectExpr("basis AS calibration_id").distinct(), "calibration_id"
        )
    )
    chains_df = find_chain_roots(
        parents_df.selectExpr(
            "calibration_id AS node", "IF(failed, NULL, basis) AS parent"
        )
    )
    failures_df = parents_df.filter("failed").selectExpr(
        "calibration_id AS top", "gage_id AS failed_gage_id"
    )
    affected_df = skew_join(
        chains_df, failures_df, ["top"], spread_by=["node"]
    ).withColumnRenamed("node", "basis")
    return (
        skew_join(edges_df, affected_df, ["basis"], spread_by=["calibration_id"])
        .filter("top != calibration_id")
        .selectExpr(
            "calibration_id",
            "gage_id",
            "top AS failed_calibration_id",
            "failed_gage_id",
            "hops + 1 AS hops",
        )
    )


def _current_masters(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return each gage as a `node` whose `parent` is the master used in its latest calibration."""
    latest_df = latest_calibrations(calibrations, MASTER).selectExpr(
        "gage_id AS node", "calibration_id", MASTER
    )
    nodes_df = materialize(
        gages.selectExpr("id AS node").join(latest_df, "node", "left")
    )
    return skew_join(
        nodes_df, _select_masters(gages), [MASTER], "left", spread_by=["node"]
    ).withColumnRenamed("master_id", "parent")


def traceability_chains(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Find the root of each gage's chain of current masters and the reason the chain terminates."""
    edges_df = _current_masters(gages, calibrations)
    roots_df = edges_df.filter("parent IS NULL").selectExpr(
        "node AS top",
        f"CASE WHEN calibration_id IS NULL THEN 'uncalibrated' WHEN {MASTER} != '' THEN 'outside' ELSE 'unnamed' END"
        " AS ending",
        f"nullif({MASTER}, '') AS outside_serial",
    )
    return skew_join(
        find_chain_roots(edges_df), roots_df, ["top"], "left", spread_by=["node"]
    ).selectExpr(
        "node AS gage_id",
        "coalesce(ending, 'cycle') AS ending",
        "top AS top_gage_id",
        "hops AS depth",
        "outside_serial",
    )


def master_dependents(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Count the gages that depend on each master, directly and transitively."""
    counts_df = count_dependents(
        _current_masters(gages, calibrations).select("node", "parent")
    )
    return counts_df.join(
        gages.selectExpr("id AS node", "serial_number"), "node"
    ).selectExpr(
        "node AS master_id",
        "serial_number",
        "direct AS direct_dependents",
        "total AS all_dependents",
        "INT(depth) AS max_depth",
    )


def traceability_networks(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Label each gage with the minimum gage id and size of its connected component in the calibration graph."""
    ids_df = gages.selectExpr("id AS gage_id")
    pairs_df = materialize(calibrations.select("gage_id", MASTER).dropna().distinct())
    matched_df = skew_join(
        pairs_df, ids_df, ["gage_id"], "left_semi", spread_by=[MASTER]
    )
    edges_df = skew_join(
        matched_df, _select_masters(gages), [MASTER], spread_by=["gage_id"]
    ).selectExpr("gage_id AS a", "master_id AS b")
    components_df = connected_components(edges_df).toDF("gage_id", "network_id")
    sizes_df = components_df.groupBy("network_id").agg(
        (count("*") + 1).alias("network_size")
    )
    members_df = ids_df.join(components_df, "gage_id", "left").withColumn(
        "network_id", coalesce("network_id", "gage_id")
    )
    return skew_join(
        members_df, sizes_df, ["network_id"], "left", spread_by=["gage_id"]
    ).selectExpr("gage_id", "network_id", "coalesce(network_size, 1) AS network_size")


def master_accuracy_ratios(
    gages: DataFrame, calibrations: DataFrame, min_ratio: int = 4
) -> DataFrame:
    """Count calibrations per master where the gage-to-master graduation ratio is below `min_ratio`.

    A master needs a substantially finer resolution than the gage it verifies; 4:1 is the customary rule.
    Only pairs in which both graduations are valid are included.
    """
    pairs_df = calibrations.groupBy("gage_id", MASTER).agg(count("*").alias("uses"))
    with_graduation_df = materialize(
        skew_join(
            pairs_df, gages_with_graduation(gages), ["gage_id"], spread_by=[MASTER]
        )
    )
    masters_df = gages_with_graduation(
        gages.filter("serial_number != ''"), "serial_number"
    ).toDF("master_id", "fine", MASTER)
    return (
        skew_join(with_graduation_df, masters_df, [MASTER], spread_by=["gage_id"])
        .groupBy("master_id", col(MASTER).alias("serial_number"))
        .agg(
            F.sum("uses").alias("calibrations"),
            expr(f"sum(IF(step < {min_ratio} * fine, uses, 0))").alias("below_ratio"),
            expr("min(DOUBLE(step / fine))").alias("worst_ratio"),
        )
    )
