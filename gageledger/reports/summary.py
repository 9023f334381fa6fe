"""The calibration summary: one row per calibration, with its gage and nine readings pivoted into columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc, first, row_number, struct

from gageledger.operators.reshape import pivot_readings
from gageledger.operators.skew import estimate_salt_buckets, skew_join, add_salt_keys
from gageledger.runtime import materialize, will_broadcast
from gageledger.schemas import ATTRIBUTES, SUMMARY, SUMMARY_COLUMNS


def _select_gage_attributes(gages: DataFrame) -> DataFrame:
    return gages.selectExpr("id AS gage_id", "serial_number", *ATTRIBUTES)


def with_gages(calibrations: DataFrame, gages: DataFrame) -> DataFrame:
    """Inner join calibrations to their gage's serial number and attributes, renaming `id` to `calibration_id`."""
    events_df = calibrations.withColumnRenamed("id", "calibration_id")
    return skew_join(
        events_df,
        _select_gage_attributes(gages),
        ["gage_id"],
        spread_by=["calibration_id"],
    )


def with_measurements(calibrations: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each calibration's gage, date and readings in long format, with nulls if it has no readings.

    A left join cannot split a skewed calibration key, so matched and unmatched rows are computed separately.
    """
    events_df = calibrations.selectExpr(
        "id AS calibration_id", "gage_id", "date_calibrated"
    )
    readings_df = measurements.withColumnRenamed("id", "measurement_id")
    matched_df = skew_join(
        readings_df, events_df, ["calibration_id"], spread_by=["measurement_id"]
    )
    unmatched_df = events_df.join(
        readings_df.select("calibration_id").distinct(), "calibration_id", "left_anti"
    )
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)


def summarize(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Build the unsorted summary, with all columns of `calibrations` and any `aggregates` of the readings.

    Pivoting readings before the join cuts their shuffled rows to a ninth. Calibrations are shuffled once,
    without gage attributes: when they are partitioned by gage, the readings are co-partitioned with them.
    """
    events_df = calibrations.withColumnRenamed("id", "calibration_id")
    attributes_df = _select_gage_attributes(gages)
    readings_df = pivot_readings(measurements, **aggregates)
    if will_broadcast(attributes_df):
        return events_df.join(readings_df, "calibration_id", "left").join(
            attributes_df, "gage_id"
        )

    keys = ["gage_id", "calibration_id"]

    def pack_into_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*df.drop(*keys).columns).alias(name))

    keyed_readings_df = pack_into_struct(
        events_df.select(*keys).join(readings_df, "calibration_id"), "readings"
    )
    union_df = pack_into_struct(events_df, "event").unionByName(
        keyed_readings_df, allowMissingColumns=True
    )
    join_keys = ["gage_id"]
    if (salt_buckets := estimate_salt_buckets(events_df, join_keys)) is not None:
        union_df, attributes_df = add_salt_keys(
            union_df, attributes_df, join_keys, salt_buckets, ["calibration_id"]
        )
        join_keys.append("_salt")
    event_readings = first("readings", ignorenulls=True).over(
        Window.partitionBy(*join_keys, "calibration_id")
    )
    enriched_df = (
        union_df.repartition(*join_keys)
        .withColumn("readings", event_readings)
        .filter("event IS NOT NULL")
    )
    return enriched_df.join(attributes_df, join_keys).select(
        *keys, "event.*", "readings.*", "serial_number", *ATTRIBUTES
    )


def _newest_first() -> list[Column]:
    # The id tiebreaker also lets the sort split a skewed date across partitions.
    return [desc("date_calibrated"), asc("calibration_id")]


def calibration_summary(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return the summary with `calibration_id`, sorted newest first."""
    summary_df = summarize(gages, calibrations, measurements)
    return summary_df.select("calibration_id", *SUMMARY_COLUMNS).orderBy(
        _newest_first()
    )


def create_summary_view(summary: DataFrame) -> None:
    """Offer the report columns of a summary to SQL, as the view `calibration_summary`."""
    summary.select(*SUMMARY_COLUMNS).createOrReplaceTempView(SUMMARY.name)


def newest_calibrations(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    page_size: int = 100,
) -> DataFrame:
    """Return the first page of the summary with each row's `position`, pivoting only that page's readings."""
    page_df = materialize(
        with_gages(calibrations, gages)
        .orderBy(_newest_first())
        .limit(page_size)
        .withColumn("position", row_number().over(Window.orderBy(_newest_first())))
    )
    page_ids_df = broadcast(page_df.select("calibration_id").limit(page_size))
    readings_df = pivot_readings(
        measurements.join(page_ids_df, "calibration_id", "left_semi")
    )
    return (
        page_df.join(readings_df, "calibration_id", "left")
        .select("position", "calibration_id", *SUMMARY_COLUMNS)
        .orderBy("position")
    )
