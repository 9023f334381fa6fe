"""Entry points that fit each model on a dataset's tables and return its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gageledger.models import bias, gage_types, header_names, notes, profiles, wear
from gageledger.runtime import materialize
from gageledger.schemas import (
    BATCH_LOG,
    CALIBRATIONS,
    GAGES,
    HEADED_ROWS,
    NORMALIZED_TABLES,
    SNAPSHOT,
)
from gageledger.sources.dataset import (
    LOAD_TIME,
    read_table,
    read_tables,
    create_working_store,
)

# The last year of the stored history is held out as the test set for the forecasts.
CUTOFF = date(2025, 1, 1)


def predict_failure(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict the failure probability of each calibration in the holdout year from prior history."""
    return wear.predict_failure(
        *read_tables(spark, dataset, *NORMALIZED_TABLES), CUTOFF
    ).predictions


def forecast_deviation(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the forecast and actual mean deviation of each calibration in the holdout year."""
    return wear.forecast_deviation(
        *read_tables(spark, dataset, *NORMALIZED_TABLES), CUTOFF
    ).predictions


def recommend_intervals(spark: SparkSession, dataset: str) -> DataFrame:
    """Recommend each gage's next calibration interval from its estimated drift and failure risk."""
    return wear.recommend_intervals(*read_tables(spark, dataset, *NORMALIZED_TABLES))


def technician_bias(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each technician's measurement bias, controlling for gage error."""
    return bias.technician_bias(*read_tables(spark, dataset, *NORMALIZED_TABLES))


def cluster_error_profiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign gages to five clusters by their error profile across the checkpoints."""
    return profiles.cluster_error_profiles(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    ).members


def score_unusual_calibrations(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank calibrations by outlier score and label outliers with a suspected cause."""
    return profiles.score_unusual_calibrations(
        *read_tables(spark, dataset, *NORMALIZED_TABLES)
    )


def infer_gage_type(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer each gage's type from its other attributes."""
    return gage_types.infer_gage_type(read_table(spark, dataset, GAGES))


def group_failure_notes(spark: SparkSession, dataset: str) -> DataFrame:
    """Count recurring failure causes in the notes by gage type."""
    return notes.group_failure_notes(*read_tables(spark, dataset, GAGES, CALIBRATIONS))


def match_unknown_headers(spark: SparkSession, dataset: str) -> DataFrame:
    """Match each unknown sheet header to the most likely column of the flat table."""
    return header_names.match_unknown_headers(read_table(spark, dataset, HEADED_ROWS))
