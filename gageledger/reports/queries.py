"""Report entry points that read a dataset's tables and run each report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gageledger.operators import trials
from gageledger.reports import (
    consistency,
    duplicates,
    history,
    intake,
    readings,
    sketches,
    summary,
    traceability,
)
from gageledger.runtime import new_work_folder
from gageledger.schemas import (
    ATTRIBUTES,
    CALIBRATIONS,
    EVENT_FIELDS,
    GAGES,
    HEADED_ROWS,
    MEASUREMENTS,
    NORMALIZED_TABLES,
    PAYLOADS,
    SHEET_ROWS,
    SNAPSHOT,
)
from gageledger.sources.dataset import (
    read_sheet_rows,
    read_table,
    read_tables,
    read_trial_records,
)

# The first day after the stored history.
REPORT_DATE = date(2026, 1, 1)


def calibration_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each calibration with its gage and nine readings, newest first, and register the SQL view."""
    summary_df = summary.calibration_summary(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )
    summary.create_summary_view(summary_df)
    return summary_df


def gage_calibrations(spark: SparkSession, dataset: str) -> DataFrame:
    """Inner join calibrations to their gage's serial number and attributes."""
    joined_df = summary.with_gages(*read_tables(spark, dataset, CALIBRATIONS, GAGES))
    return joined_df.select(
        "calibration_id", "gage_id", "serial_number", *ATTRIBUTES, *EVENT_FIELDS
    )


def calibration_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per calibration and measurement, or one null-padded row if a calibration has none."""
    return summary.with_measurements(
        *read_tables(spark, dataset, CALIBRATIONS, MEASUREMENTS)
    )


def calibration_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Count measurements per calibration in the summary, without deduplicating identical calibrations."""
    totals_df = summary.summarize(
        *read_tables(spark, dataset, *NORMALIZED_TABLES), measurements=count("*")
    )
    return totals_df.select(
        "calibration_id", "serial_number", *EVENT_FIELDS, "measurements"
    ).fillna(0, "measurements")


def newest_calibrations(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the first page of the summary: the 100 most recent calibrations."""
    return summary.newest_calibrations(*read_tables(spark, dataset, *NORMALIZED_TABLES))


def trial_matrix(spark: SparkSession, dataset: str) -> DataFrame:
    """Reshape each test record's trial columns into a sorted nominal-by-trial matrix."""
    return trials.trial_matrix(read_trial_records(spark, dataset))


def load_outcomes(spark: SparkSession, dataset: str) -> DataFrame:
    """Validate each sheet row for the normalized load, write the outcomes and errors to Parquet, and return them."""
    outcomes_df = intake.load_outcomes(read_sheet_rows(spark, dataset))
    output_path = new_work_folder(spark, "load-outcomes")
    outcomes_df.write.parquet(output_path)
    return spark.read.schema(outcomes_df.schema).parquet(output_path)


def load_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count found, accepted and rejected rows per file for the normalized load and the snapshot sync."""
    return intake.load_counts(read_sheet_rows(spark, dataset))


def payload_outcomes(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify each payload as accepted, empty or rejected, with the reason."""
    return intake.payload_outcomes(read_table(spark, dataset, PAYLOADS))


def unresolved_rejections(spark: SparkSession, dataset: str) -> DataFrame:
    """List rejected sheet rows that have no valid resubmission."""
    return intake.unresolved_rejections(read_sheet_rows(spark, dataset))


def gage_attribute_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the version history of each gage's attributes, which the upsert overwrites."""
    return intake.gage_attribute_history(read_sheet_rows(spark, dataset))


def sheet_column_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each raw sheet column for missing values, padding, cardinality, length and invalid values."""
    return intake.sheet_column_profile(read_sheet_rows(spark, dataset))


def header_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the column names observed in sheets with headers."""
    return intake.header_drift(read_table(spark, dataset, HEADED_ROWS))


def duplicate_sheets(spark: SparkSession, dataset: str) -> DataFrame:
    """Find duplicates of earlier files, which would duplicate history if loaded."""
    return duplicates.duplicate_sheets(read_sheet_rows(spark, dataset))


def near_duplicate_sheets(spark: SparkSession, dataset: str) -> DataFrame:
    """Find pairs of files that are revisions of the same sheet and share most of their rows."""
    return duplicates.near_duplicate_sheets(read_sheet_rows(spark, dataset))


def mistyped_serials(spark: SparkSession, dataset: str) -> DataFrame:
    """Find new serial numbers within one edit of an existing serial number."""
    return duplicates.mistyped_serials(
        read_sheet_rows(spark, dataset), read_table(spark, dataset, GAGES)
    )


def store_integrity_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count violations per check: broken foreign keys, duplicate keys and rows omitted from the summary."""
    return consistency.store_integrity_audit(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def reconcile_snapshot(spark: SparkSession, dataset: str) -> DataFrame:
    """Find mismatches between the snapshot and the normalized tables."""
    return consistency.reconcile_snapshot(
        *read_tables(spark, dataset, SNAPSHOT, GAGES, CALIBRATIONS)
    )


def preview_snapshot_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """List the stored values that the snapshot sync would overwrite or clear."""
    return consistency.preview_snapshot_changes(
        read_sheet_rows(spark, dataset), read_table(spark, dataset, SNAPSHOT)
    )


def stale_overwrites(spark: SparkSession, dataset: str) -> DataFrame:
    """Find gages whose snapshot row would be overwritten with an older or missing date."""
    return consistency.stale_overwrites(
        read_sheet_rows(spark, dataset), read_table(spark, dataset, SNAPSHOT)
    )


def current_gage_state(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per gage with its latest calibration, by date rather than by load order."""
    return history.current_gage_state(*read_tables(spark, dataset, GAGES, CALIBRATIONS))


def overdue_gages(
    spark: SparkSession, dataset: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find gages that are overdue on the report date or were never calibrated."""
    return history.overdue_gages(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS), as_of
    )


def upcoming_workload(
    spark: SparkSession, dataset: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count gages due by type and upcoming month, for lab capacity planning."""
    return history.upcoming_workload(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS), as_of
    )


def calibration_intervals(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the interval between each calibration and the gage's previous one, with both statuses."""
    return history.calibration_intervals(read_table(spark, dataset, CALIBRATIONS))


def failure_episodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each run of consecutive failed calibrations with the gage's time to recovery."""
    return history.failure_episodes(read_table(spark, dataset, CALIBRATIONS))


def fleet_status_by_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Count in-calibration, overdue and failed gages at each month end."""
    return history.fleet_status_by_month(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def time_to_first_failure(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the survival curve for time to first failed calibration, per gage type."""
    return history.time_to_first_failure(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def failure_rate_rollup(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll up failure rates by type, manufacturer and model, with subtotals and a grand total."""
    return history.failure_rate_rollup(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def technician_workload(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize calibrations, failures and data entry lag per technician and month."""
    return history.technician_workload(read_table(spark, dataset, CALIBRATIONS))


def audit_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a reproducible random sample of five calibrations per technician and year."""
    return history.audit_sample(read_table(spark, dataset, CALIBRATIONS))


def trial_statistics(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute measurement counts, bias and mean range across trials for each nominal."""
    return readings.trial_statistics(read_trial_records(spark, dataset))


def checkpoint_statistics(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute bias and dispersion per calibration and checkpoint."""
    return readings.checkpoint_statistics(
        *read_tables(spark, dataset, CALIBRATIONS, MEASUREMENTS)
    )


def status_against_readings(spark: SparkSession, dataset: str) -> DataFrame:
    """Find calibrations whose recorded status contradicts their readings."""
    return readings.status_against_readings(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def gage_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the drift rate per gage and checkpoint."""
    return readings.gage_drift(*read_tables(spark, dataset, *NORMALIZED_TABLES))


def control_chart(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare each calibration's mean deviation with its gage's rolling baseline and flag outliers."""
    return readings.control_chart(
        *read_tables(spark, dataset, CALIBRATIONS, MEASUREMENTS)
    )


def repeatability_by_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare gage models by variation within and between calibrations."""
    return readings.repeatability_by_model(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def reproducibility_by_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare gage models by variation between technicians who calibrate the same gage."""
    return readings.reproducibility_by_model(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def worst_gages_per_type(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten gages of each type with the largest error in their latest calibration."""
    return readings.worst_gages_per_type(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def master_status_at_use(spark: SparkSession, dataset: str) -> DataFrame:
    """Report whether each calibration's master was in calibration on the date of use."""
    return traceability.master_status_at_use(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def failed_master_recall(spark: SparkSession, dataset: str) -> DataFrame:
    """Find calibrations to repeat because their master failed its own next calibration."""
    return traceability.failed_master_recall(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def transitive_recall(spark: SparkSession, dataset: str) -> DataFrame:
    """Find calibrations that depend, directly or transitively, on a master used while in a failed state."""
    return traceability.transitive_recall(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def traceability_chains(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the root of each gage's chain of masters."""
    return traceability.traceability_chains(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def master_dependents(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the gages that depend on each master, directly or transitively."""
    return traceability.master_dependents(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def traceability_networks(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the connected components of gages linked by any past calibration."""
    return traceability.traceability_networks(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def master_accuracy_ratios(spark: SparkSession, dataset: str) -> DataFrame:
    """Count how often each master was used at an accuracy ratio below 4:1."""
    return traceability.master_accuracy_ratios(
        *read_tables(spark, dataset, GAGES, CALIBRATIONS)
    )


def approx_distinct_gages(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct gages in the sheets."""
    return sketches.approx_distinct_gages(read_table(spark, dataset, SHEET_ROWS))


def approx_deviation_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the median and upper quantiles of incoming deviations."""
    return sketches.approx_deviation_quantiles(read_sheet_rows(spark, dataset))


def approx_frequent_serials(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the most frequent gage and master serial numbers in the incoming rows."""
    return sketches.approx_frequent_serials(read_table(spark, dataset, SHEET_ROWS))
