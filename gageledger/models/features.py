"""Point-in-time features from a gage's history before each calibration. Deviations are in graduations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    when,
    zeroifnull,
)

from gageledger.functions.readings import parse_graduation
from gageledger.functions.text import is_failed
from gageledger.operators.skew import skew_join
from gageledger.reports.history import gage_history
from gageledger.reports.readings import calibration_results
from gageledger.runtime import materialize

# Larger deviations are far more often data entry errors than wear, so they are clipped to this value.
PLAUSIBLE_DEVIATION = 2.0
_MAX_GAP_YEARS = 3.0


def clip(value: Column, bound: float) -> Column:
    """Clip the value to [-bound, bound], preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def observations(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, *columns: str
) -> DataFrame:
    """Return each calibration of a known gage with its `failed` flag, mean `deviation` and `worst` deviation.

    The deviations are null if there are no readings or the gage has no usable graduation.
    """
    graduations = gages.select(
        col("id").alias("gage_id"), parse_graduation(col("graduation")).alias("step")
    )
    history = gage_history(calibrations, is_failed("status").alias("failed"), *columns)
    return (
        skew_join(history, graduations, ["gage_id"], spread_by=["calibration_id"])
        .join(calibration_results(measurements), "calibration_id", "left")
        .selectExpr(
            *history.columns,
            "mean_value / step AS deviation",
            "DOUBLE(worst_deviation / step) AS worst",
        )
    )


def gage_states(observed: DataFrame) -> DataFrame:
    """Return each gage's state after every calibration date (`last_date`), valid until `next_date`.

    Aggregating to one row per gage and day bounds the size of each window partition. `drift` is the
    change in deviation per year, assuming a gage is adjusted to zero after it fails. It is smoothed
    with a prior of one drift-free year to stabilize the estimate for short histories.
    """
    daily = observed.groupBy("gage_id", col("date_calibrated").alias("last_date")).agg(
        F.max("failed").cast("double").alias("last_failed"),
        avg(clip(col("deviation"), PLAUSIBLE_DEVIATION)).alias("deviation"),
        F.max(clip(col("worst"), PLAUSIBLE_DEVIATION)).alias("worst"),
    )
    gage_window = Window.partitionBy("gage_id").orderBy("last_date")
    as_left_deviation = expr("(1 - last_failed) * deviation")
    daily_deltas = daily.withColumns(
        {
            "gained": col("deviation") - lag(as_left_deviation).over(gage_window),
            "years": datediff("last_date", lag("last_date").over(gage_window)) / 365,
        }
    )
    observed_years = F.sum(when(isnotnull("gained"), col("years"))).over(gage_window)
    features = {
        "last_deviation": last("deviation", ignorenulls=True).over(gage_window),
        "last_worst": last("worst", ignorenulls=True).over(gage_window),
        "usual_deviation": avg("deviation").over(gage_window),
        "drift": F.sum("gained").over(gage_window) / (observed_years + 1),
        "failure_share": F.sum("last_failed").over(gage_window)
        / (count("*").over(gage_window) + 2),
    }
    return daily_deltas.select(
        "gage_id",
        "last_date",
        lead("last_date").over(gage_window).alias("next_date"),
        "last_failed",
        (count("deviation").over(gage_window) == 0).cast("double").alias("unmeasured"),
        *(zeroifnull(value).alias(name) for name, value in features.items()),
    )


def build_examples(observed: DataFrame) -> DataFrame:
    """Join each observation to its gage's previous state and add the elapsed `years`.

    Observations with no strictly earlier calibration date are dropped.
    """
    states = gage_states(observed).withColumnRenamed("next_date", "date_calibrated")
    examples = skew_join(
        observed, states, ["gage_id", "date_calibrated"], spread_by=["calibration_id"]
    )
    years = clip(datediff("date_calibrated", "last_date") / 365, _MAX_GAP_YEARS)
    return materialize(examples.withColumn("years", years))


def expected_deviation() -> Column:
    """Extrapolate a gage's deviation `years` ahead from its state, using its drift rate."""
    return expr("(1 - last_failed) * last_deviation + drift * years")
