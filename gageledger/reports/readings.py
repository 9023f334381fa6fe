"""Measurement statistics: bias, dispersion, drift and tolerance."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    regr_slope,
    row_number,
    stddev_samp,
    transform,
    unix_date,
    var_samp,
)

from gageledger.functions.readings import (
    exact_mean,
    mean_reading,
    reading,
    parse_graduation,
)
from gageledger.functions.text import is_failed
from gageledger.operators.ordered import Timeline
from gageledger.operators.skew import skew_join
from gageledger.operators.trials import TRIAL_COLUMNS, trial_lines
from gageledger.reports.history import HISTORY_ORDER, gage_history, latest_calibrations
from gageledger.runtime import materialize
from gageledger.schemas import CHECKPOINTS, NOMINALS


def gages_with_graduation(gages: DataFrame, *columns: str) -> DataFrame:
    """Select `gage_id`, the parsed graduation as `step`, and `columns` for gages with a valid graduation."""
    step = parse_graduation(col("graduation")).alias("step")
    return gages.select(col("id").alias("gage_id"), step, *columns).filter(
        "step IS NOT NULL"
    )


def calibration_results(measurements: DataFrame) -> DataFrame:
    """Compute `mean_value` and `worst_deviation` per calibration from non-null values at any checkpoint."""
    return (
        measurements.filter("value IS NOT NULL")
        .groupBy("calibration_id")
        .agg(
            mean_reading("value").alias("mean_value"),
            F.max(F.abs("value")).alias("worst_deviation"),
        )
    )


def aggregate_readings(measurements: DataFrame) -> DataFrame:
    """Compute the count, mean, range and sample variance of readings per calibration and checkpoint (A, B, C)."""
    valid_df = measurements.filter(
        isnotnull("value") & col("checkpoint").isin(*CHECKPOINTS)
    )
    return valid_df.groupBy("calibration_id", "checkpoint").agg(
        count("*").alias("readings"),
        mean_reading("value").alias("mean_value"),
        (F.max("value") - F.min("value")).alias("value_range"),
        var_samp("value").alias("variance"),
    )


def trial_statistics(records: DataFrame) -> DataFrame:
    """Compute measurement counts, bias and mean range across trials for each nominal in the test records."""
    values = array_compact(transform(array(*TRIAL_COLUMNS), reading))
    line_stats_df = (
        trial_lines(records)
        .select("nominal", values.alias("values"))
        .selectExpr(
            "nominal",
            "array_size(values) AS readings",
            " + ".join(
                f"coalesce(get(values, {index}), 0BD)"
                for index in range(len(TRIAL_COLUMNS))
            )
            + " AS total",
            f"IF(array_size(values) = {len(TRIAL_COLUMNS)}, array_max(values) - array_min(values), NULL) AS spread",
        )
    )
    return line_stats_df.groupBy("nominal").agg(
        count("*").alias("records"),
        F.sum("readings").alias("readings"),
        exact_mean(F.sum("total"), F.sum("readings")).alias("mean_reading"),
        count("spread").alias("complete_records"),
        mean_reading("spread").alias("mean_range"),
    )


def checkpoint_statistics(
    calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute the bias and dispersion of readings per calibration and checkpoint."""
    nominal_cases = " ".join(
        f"WHEN '{checkpoint}' THEN {name}" for checkpoint, name in NOMINALS.items()
    )
    return (
        aggregate_readings(measurements)
        .join(calibrations.withColumnRenamed("id", "calibration_id"), "calibration_id")
        .selectExpr(
            "calibration_id",
            "checkpoint",
            f"CASE checkpoint {nominal_cases} END AS nominal",
            "readings",
            "mean_value",
            "value_range",
            "sqrt(variance) AS std_dev",
        )
    )


def status_against_readings(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Find calibrations whose recorded status contradicts their readings, using a tolerance of one graduation."""
    tolerances_df = gages_with_graduation(gages, "serial_number")
    joined_df = skew_join(
        gage_history(calibrations, "status"),
        tolerances_df,
        ["gage_id"],
        spread_by=["calibration_id"],
    )
    return (
        joined_df.join(calibration_results(measurements), "calibration_id")
        .filter(is_failed("status") != expr("worst_deviation > step"))
        .selectExpr(
            "calibration_id",
            "serial_number",
            "date_calibrated",
            "status",
            "worst_deviation",
            "step AS allowed",
            "IF(worst_deviation > step, 'missed_failure', 'unsupported_failure') AS finding",
        )
    )


def gage_drift(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Estimate annual drift by least squares for each gage and checkpoint with at least three distinct dates."""
    points_df = aggregate_readings(measurements).join(
        gage_history(calibrations), "calibration_id"
    )
    regression_df = points_df.groupBy("gage_id", "checkpoint").agg(
        count("*").alias("points"),
        F.min("date_calibrated").alias("first_date"),
        F.max("date_calibrated").alias("last_date"),
        (regr_slope("mean_value", unix_date("date_calibrated")) * 365).alias(
            "drift_per_year"
        ),
        count_distinct("date_calibrated").alias("dates"),
    )
    return (
        regression_df.filter("dates >= 3")
        .drop("dates")
        .join(gages.selectExpr("id AS gage_id"), "gage_id")
    )


def control_chart(
    calibrations: DataFrame,
    measurements: DataFrame,
    window_size: int = 20,
    min_baseline_points: int = 5,
) -> DataFrame:
    """Compare each calibration's mean with its gage's previous `window_size` means and flag three-sigma outliers."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-window_size, -1)
        return {
            "baseline_points": count("mean_value").over(baseline_window).cast("int"),
            "center": avg("mean_value").over(baseline_window),
            "sigma": stddev_samp("mean_value").over(baseline_window),
        }

    means_df = calibration_results(measurements).select("calibration_id", "mean_value")
    points_df = materialize(gage_history(calibrations).join(means_df, "calibration_id"))
    chart_df = (
        Timeline.of(points_df, ["gage_id"], HISTORY_ORDER)
        .look_back(window_size, build_baseline_columns)
        .rows()
    )
    return chart_df.filter(col("baseline_points") >= min_baseline_points).selectExpr(
        "calibration_id",
        "gage_id",
        "mean_value",
        "baseline_points",
        "center",
        "sigma",
        "abs(mean_value - center) > 3 * sigma + 1e-9 AS out_of_control",
    )


def repeatability_by_model(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute pooled standard deviations within and between a gage's calibrations, per model."""
    reading_stats_df = aggregate_readings(measurements).join(
        gage_history(calibrations), "calibration_id"
    )
    checkpoint_stats_df = reading_stats_df.groupBy("gage_id", "checkpoint").agg(
        count("*").alias("sets"),
        F.sum("readings").alias("readings"),
        expr("sum(variance * (readings - 1))").alias("squares_within"),
        expr("var_pop(mean_value) * count(*)").alias("squares_between"),
    )
    with_model_df = checkpoint_stats_df.join(
        gages.selectExpr("id AS gage_id", "model_number"), "gage_id"
    )
    return with_model_df.groupBy("model_number").agg(
        count_distinct("gage_id").alias("gages"),
        F.sum("sets").alias("reading_sets"),
        expr("sqrt(try_divide(sum(squares_within), sum(readings - sets)))").alias(
            "repeatability"
        ),
        expr("sqrt(try_divide(sum(squares_between), sum(sets - 1)))").alias(
            "between_calibrations"
        ),
    )


def reproducibility_by_model(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compute the pooled standard deviation between technicians on the same gage and checkpoint, per model.

    Each technician contributes one value per comparison: the mean of their calibration means.
    """
    history_df = gage_history(
        calibrations.filter("calibrated_by != ''"), "calibrated_by"
    )
    reading_stats_df = aggregate_readings(measurements).join(
        history_df, "calibration_id"
    )
    group_keys = ["gage_id", "checkpoint"]
    means_df = materialize(
        reading_stats_df.groupBy(*group_keys, "calibrated_by").agg(
            avg("mean_value").alias("level")
        )
    )
    sum_of_squares = expr("var_pop(level) * count(*) AS squares")
    group_stats_df = means_df.groupBy(*group_keys).agg(
        expr("count(*) - 1 AS freedom"), sum_of_squares
    )
    group_stats_df = materialize(
        group_stats_df.join(
            gages.selectExpr("id AS gage_id", "model_number"), "gage_id"
        )
    )
    comparisons_df = skew_join(
        means_df,
        group_stats_df.filter("freedom > 0"),
        group_keys,
        spread_by=["calibrated_by"],
    )
    technicians_df = comparisons_df.select("model_number", "calibrated_by").distinct()
    return (
        group_stats_df.unionByName(technicians_df, allowMissingColumns=True)
        .groupBy("model_number")
        .agg(
            expr("count(DISTINCT IF(freedom > 0, gage_id, NULL))").alias("gages"),
            count("calibrated_by").alias("technicians"),
            expr("count_if(freedom > 0)").alias("comparisons"),
            expr("sqrt(try_divide(sum(squares), sum(freedom)))").alias(
                "reproducibility"
            ),
        )
    )


def worst_gages_per_type(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` gages of each type, ranked by their latest calibration's error in graduations."""
    errors_df = (
        gages_with_graduation(gages, "gage_type", "serial_number")
        .join(latest_calibrations(calibrations), "gage_id")
        .join(calibration_results(measurements), "calibration_id")
    )
    # Distinct ratios of two readings differ within 20 decimal places; this quotient has a scale of 26.
    ratios_df = errors_df.withColumn(
        "ratio", expr("CAST(worst_deviation AS DECIMAL(20, 15)) / step")
    )
    rank_window = Window.partitionBy("gage_type").orderBy(desc("ratio"), "gage_id")
    return (
        ratios_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .selectExpr(
            "gage_type",
            "position",
            "gage_id",
            "serial_number",
            "calibration_id",
            "worst_deviation",
            "DOUBLE(ratio) AS error_ratio",
        )
    )
