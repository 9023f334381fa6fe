"""Reports on gage calibration history and outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    grouping_id,
    lag,
    last_day,
    lead,
    lit,
    median,
    product,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from gageledger.functions.text import is_failed
from gageledger.operators.ordered import Timeline, last_per_key
from gageledger.runtime import materialize, short_splits
from gageledger.schemas import INTERVAL_DAYS

# A gage's history is ordered by calibration date, with id as the tiebreaker. Creation time is ignored.
HISTORY_ORDER = ("date_calibrated", "calibration_id")


def gage_history(calibrations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `gage_id`, `date_calibrated`, `calibration_id` and `columns` where `gage_id` is not null."""
    return calibrations.filter("gage_id IS NOT NULL").select(
        "gage_id", "date_calibrated", col("id").alias("calibration_id"), *columns
    )


def latest_calibrations(
    calibrations: DataFrame, /, *columns: str, **aggregations: Column
) -> DataFrame:
    """Return each gage's latest `gage_history` row, with any `aggregations` over its full history."""
    return last_per_key(
        gage_history(calibrations, *columns), ["gage_id"], HISTORY_ORDER, **aggregations
    )


def history_totals(
    calibrations: DataFrame, measurements: DataFrame, by: str, **counts: Column
) -> DataFrame:
    """Aggregate `calibrations`, `measurements`, `value_sum`, `last_date` and any extra `counts` per value of `by`."""
    reading_totals = measurements.groupBy(col("calibration_id").alias("id")).agg(
        F.count("*").alias("measurements"), F.sum("value").alias("value_sum")
    )
    return (
        calibrations.join(reading_totals, "id", "left")
        .groupBy(by)
        .agg(
            F.count("*").alias("calibrations"),
            zeroifnull(F.sum("measurements")).alias("measurements"),
            F.sum("value_sum").cast("decimal(28,5)").alias("value_sum"),
            F.max("date_calibrated").alias("last_date"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )


def gage_totals(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, **counts: Column
) -> DataFrame:
    """Return every gage with its `history_totals`. Counts are 0 for gages that were never calibrated."""
    totals = history_totals(
        calibrations, measurements, "gage_id", **counts
    ).withColumnRenamed("gage_id", "id")
    with short_splits(totals.sparkSession):
        totals = materialize(totals)
    return gages.join(totals, "id", "left").fillna(
        0, ["calibrations", "measurements", *counts]
    )


def current_gage_state(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return every gage with its calibration count and latest calibration."""
    fields = ("status", "calibrated_by", "sn_gage_used_to_cal")
    latest = latest_calibrations(
        calibrations,
        *fields,
        calibrations=F.count("*"),
        first_date=F.min("date_calibrated"),
    )
    return (
        gages.withColumnRenamed("id", "gage_id")
        .join(latest, "gage_id", "left")
        .selectExpr(
            "gage_id",
            "serial_number",
            "gage_type",
            "coalesce(calibrations, 0) AS calibrations",
            "first_date",
            "calibration_id",
            "date_calibrated",
            *fields,
        )
    )


def overdue_gages(
    gages: DataFrame,
    calibrations: DataFrame,
    report_date: date,
    interval_days: int = INTERVAL_DAYS,
) -> DataFrame:
    """Return the gages that are overdue or have never been calibrated as of `report_date`."""
    as_of_date = lit(report_date)
    last_dates = (
        calibrations.filter(col("date_calibrated") <= as_of_date)
        .groupBy("gage_id")
        .agg(F.max("date_calibrated").alias("last_date"))
        .withColumn("due_date", date_add("last_date", interval_days))
    )
    return (
        gages.withColumnRenamed("id", "gage_id")
        .join(last_dates, "gage_id", "left")
        .withColumn("days_overdue", datediff(as_of_date, "due_date"))
        .filter("last_date IS NULL OR days_overdue > 0")
        .selectExpr(
            "gage_id",
            "serial_number",
            "gage_type",
            "IF(last_date IS NULL, 'never', 'overdue') AS state",
            "last_date",
            "due_date",
            "days_overdue",
        )
    )


def upcoming_workload(
    gages: DataFrame,
    calibrations: DataFrame,
    report_date: date,
    interval_days: int = INTERVAL_DAYS,
) -> DataFrame:
    """Count the gages due per type and month, starting from `report_date`.

    Gages that are overdue, currently failed or never calibrated are due immediately and count as `backlog`.
    """
    as_of_date = lit(report_date)
    latest = latest_calibrations(
        calibrations.filter(col("date_calibrated") <= as_of_date), "status"
    )
    due_date = when(~is_failed("status"), date_add("date_calibrated", interval_days))
    return (
        gages.withColumnRenamed("id", "gage_id")
        .join(latest, "gage_id", "left")
        .groupBy(
            trunc(greatest(due_date, as_of_date), "month").alias("month_start"),
            "gage_type",
        )
        .agg(
            F.count("*").alias("gages_due"),
            count_if(due_date.isNull() | (due_date < as_of_date)).alias("backlog"),
        )
    )


def calibration_intervals(
    calibrations: DataFrame, interval_days: int = INTERVAL_DAYS
) -> DataFrame:
    """Return each calibration that has a predecessor, with the days between them and both statuses."""
    timeline = Timeline.of(
        gage_history(calibrations, "status"), ["gage_id"], HISTORY_ORDER
    )
    lagged = timeline.look_back(
        1,
        lambda window: {"previous": lag(struct(*HISTORY_ORDER, "status")).over(window)},
    )
    return (
        lagged.rows()
        .filter("previous IS NOT NULL")
        .withColumn(
            "days_since", datediff("date_calibrated", "previous.date_calibrated")
        )
        .selectExpr(
            "calibration_id",
            "gage_id",
            "date_calibrated",
            "previous.calibration_id AS previous_id",
            "days_since",
            f"days_since > {interval_days} AS late",
            "previous.status AS previous_status",
            "status",
        )
    )


def failure_episodes(calibrations: DataFrame) -> DataFrame:
    """Return each run of consecutive failed calibrations per gage, with its recovery date."""
    history = gage_history(calibrations, is_failed("status").alias("failed"))
    # Gaps and islands: a run of failures and the pass that ends it have the same number of preceding passes.
    runs = (
        Timeline.of(history, ["gage_id"], HISTORY_ORDER)
        .sum_before("passes", expr("INT(NOT failed)"))
        .rows()
    )
    failed = col("failed")
    episodes = runs.groupBy("gage_id", "passes").agg(
        count_if(failed).alias("failures"),
        F.min(struct(*HISTORY_ORDER)).alias("start"),
        F.max(when(failed, col("date_calibrated"))).alias("last_failed_date"),
        F.max(when(~failed, col("date_calibrated"))).alias("recovered_date"),
    )
    return episodes.filter("failures > 0").selectExpr(
        "start.calibration_id AS first_calibration_id",
        "gage_id",
        "failures",
        "start.date_calibrated AS start_date",
        "last_failed_date",
        "recovered_date",
        "datediff(recovered_date, start.date_calibrated) AS days_out",
    )


def fleet_status_by_month(
    gages: DataFrame, calibrations: DataFrame, interval_days: int = INTERVAL_DAYS
) -> DataFrame:
    """Count the gages that were in calibration, overdue or failed at each month end.

    To avoid a row for every gage in every month, each state change emits deltas to the counts.
    The deltas are aggregated to one row per month, and a running sum gives the totals.
    """
    history = gage_history(
        calibrations,
        is_failed("status").alias("failed"),
        last_day("date_calibrated").alias("month_end"),
    )
    latest_per_month = last_per_key(history, ["gage_id", "month_end"], HISTORY_ORDER)
    intervals = latest_per_month.join(
        gages.selectExpr("id AS gage_id"), "gage_id", "left_semi"
    ).withColumns(
        {
            "ends": lead("month_end").over(
                Window.partitionBy("gage_id").orderBy("month_end")
            ),
            "lapses": last_day(date_add("date_calibrated", interval_days + 1)),
        }
    )
    deltas = intervals.withColumn(
        "lapsed", expr("NOT failed AND (ends IS NULL OR lapses < ends)")
    ).selectExpr(
        "month_end AS active",
        """stack(3,
            month_end,                 1, 0,            INT(failed),
            IF(lapsed, lapses, NULL),  0, 1,            0,
            ends,                     -1, -INT(lapsed), -INT(failed)
        ) AS (month_end, gages, overdue, failed)""",
    )
    count_columns = ("gages", "overdue", "failed")
    month_window = Window.orderBy("month_end")
    totals = (
        deltas.filter("month_end IS NOT NULL")
        .groupBy("month_end")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("active").alias("active"),
        )
        .withColumns(
            {
                **{name: F.sum(name).over(month_window) for name in count_columns},
                "until": add_months(lead("month_end").over(month_window), -1),
                "final": F.max("active").over(
                    month_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    months_expr = "explode(sequence(trunc(month_end, 'month'), least(until, final), INTERVAL 1 MONTH)) AS month"
    return (
        totals.filter("month_end <= final")
        .selectExpr(months_expr, *count_columns)
        .selectExpr(
            "last_day(month) AS month_end",
            "gages - overdue - failed AS in_calibration",
            "overdue",
            "failed",
        )
    )


def time_to_first_failure(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to first failure for each gage type."""
    calibration_date = col("date_calibrated")
    first_failure = F.min(when(is_failed("status"), calibration_date))
    durations = calibrations.groupBy(col("gage_id").alias("id")).agg(
        datediff(
            coalesce(first_failure, F.max(calibration_date)), F.min(calibration_date)
        ).alias("days"),
        first_failure.isNotNull().alias("fails"),
    )
    # Aggregating to one row per type and duration bounds each window partition by the date range.
    duration_counts = (
        durations.join(gages, "id")
        .groupBy("gage_type", "days")
        .agg(F.count("*").alias("leaving"), count_if("fails").alias("failures"))
    )
    type_window = Window.partitionBy("gage_type")
    survival = product(expr("(at_risk - failures) / at_risk")).over(
        type_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("leaving").over(type_window.orderBy(desc("days")))
        )
        .filter("failures > 0")
        .select("gage_type", "days", "at_risk", "failures", survival.alias("survival"))
    )


def failure_rate_rollup(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Roll up failure rates by type, manufacturer and model. `depth` is the number of grouped columns."""
    levels = ("gage_type", "manufacturer", "model_number")
    counts_by_gage = calibrations.groupBy(col("gage_id").alias("id")).agg(
        F.count("*").alias("calibrations"),
        count_if(is_failed("status")).alias("failures"),
    )
    totals = (
        counts_by_gage.join(gages, "id")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.count("*").alias("gages"),
            F.sum("calibrations").alias("calibrations"),
            F.sum("failures").alias("failures"),
        )
    )
    return totals.selectExpr(
        "depth",
        *levels,
        "gages",
        "calibrations",
        "failures",
        "failures / calibrations AS failure_rate",
    )


def technician_workload(calibrations: DataFrame) -> DataFrame:
    """Return calibration counts, failure counts and the median data entry delay per technician and month."""
    # A struct key makes the join null-safe when the technician is null.
    group_key = struct(
        "calibrated_by", trunc("date_calibrated", "month").alias("month_start")
    ).alias("group")
    counts = calibrations.groupBy(group_key).agg(
        F.count("*").alias("calibrations"),
        count_distinct("gage_id").alias("gages"),
        expr("BIGINT(bit_count(bit_or(shiftleft(1L, day(date_calibrated)))))").alias(
            "working_days"
        ),
        count_if(is_failed("status")).alias("failures"),
    )
    # The median's aggregation buffer holds one counter per distinct delay, not one entry per row.
    delay = datediff(col("created_at").cast("date"), "date_calibrated")
    median_delays = calibrations.groupBy(group_key).agg(
        median(delay).alias("median_delay_days")
    )
    return counts.join(median_delays, "group").select("group.*", "*").drop("group")


def audit_sample(calibrations: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to `size` calibrations per technician and year. The same data and seed give the same sample."""
    stratum = struct(
        "calibrated_by", year("date_calibrated").alias("calibration_year")
    ).alias("stratum")
    strata = calibrations.select(col("id").alias("calibration_id"), stratum)
    # Spark also applies the rank filter before the shuffle, so even a large stratum shuffles few rows.
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), "calibration_id"), "calibration_id"
    )
    sampled = strata.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    stratum_sizes = strata.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "calibration_id", "stratum.*", "stratum_size"
    )
