"""Gage wear models: failure prediction, deviation forecasting and calibration interval recommendation."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from gageledger.models.features import (
    PLAUSIBLE_DEVIATION,
    build_examples,
    clip,
    expected_deviation,
    gage_states,
    observations,
)
from gageledger.operators.checks import count_rows
from gageledger.runtime import materialize

log = logging.getLogger(__name__)

CANDIDATE_INTERVALS = (30, 60, 90, 180, 270, 365, 545, 730)


class EvaluationResult(NamedTuple):
    """A model's predictions and evaluation metrics on the holdout set."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _fit_failure_risk(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a transform that adds `probability` to gage states with `years`.

    Falls back to the Laplace-smoothed failure rate unless the training data contains both classes.
    """
    features = [
        F.abs(clip(expected_deviation(), PLAUSIBLE_DEVIATION)),
        expr("last_worst * (1 - last_failed)"),
        expr("last_worst * last_failed"),
        *map(col, ("last_failed", "failure_share", "unmeasured", "years")),
    ]
    counts = count_rows(train_df, cases=lit(True), failures=col("failed"))
    if counts["failures"] in (0, counts["cases"]):
        return lambda df: df.withColumn(
            "probability", lit((counts["failures"] + 1) / (counts["cases"] + 2))
        )
    feature_vector = array_to_vector(array(*features)).alias("features")
    examples = train_df.select(
        feature_vector, col("failed").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1 / counts["cases"], tol=1e-4).fit(examples)
    # Score manually: Spark 4.1 cannot serialize this model type once the session has observed any metrics.
    weights = model.coefficients.toArray().tolist()
    logit = (
        sum(weight * feature for weight, feature in zip(weights, features))
        + model.intercept
    )
    return lambda df: df.withColumn("probability", 1 / (1 + exp(-logit)))


def predict_failure(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, cutoff: date
) -> EvaluationResult:
    """Train on calibrations before `cutoff` and predict the failure probability of the rest."""
    examples = build_examples(
        materialize(observations(gages, calibrations, measurements))
    )
    is_train = col("date_calibrated") < cutoff
    predict_risk = _fit_failure_risk(examples.filter(is_train))
    predictions = predict_risk(examples.filter(~is_train)).select(
        "calibration_id", "gage_id", "failed", "probability"
    )

    metrics = count_rows(predictions, cases=lit(True), failures=col("failed")) | {
        "area_under_roc": None
    }
    if 0 < metrics["failures"] < metrics["cases"]:
        labelled = predictions.selectExpr(
            "probability AS rawPrediction", "DOUBLE(failed) AS label"
        )
        metrics["area_under_roc"] = BinaryClassificationEvaluator().evaluate(labelled)
    log.info("Failure prediction from %s on: %s", cutoff, metrics)
    return EvaluationResult(predictions, metrics)


def forecast_deviation(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame, cutoff: date
) -> EvaluationResult:
    """Train on calibrations before `cutoff` and forecast the mean deviation of the rest.

    The baseline extrapolates each gage's drift, and a ridge regression on its residuals corrects it.
    Smaller training sets are regularized more strongly; with no nonzero residuals the correction is 0.
    """
    examples = build_examples(
        materialize(
            observations(gages, calibrations, measurements).filter(
                "deviation IS NOT NULL"
            )
        )
    )
    feature_exprs = (
        "last_deviation * (1 - last_failed)",
        "last_deviation * last_failed",
        "drift * years",
        "usual_deviation",
        "usual_deviation * years",
    )
    labelled = examples.withColumns(
        {
            "features": array_to_vector(array(*map(expr, feature_exprs))),
            "label": clip(col("deviation"), PLAUSIBLE_DEVIATION) - expected_deviation(),
        }
    )
    is_train = col("date_calibrated") < cutoff
    train_df = labelled.filter(is_train)
    test_df = labelled.filter(~is_train)
    counts = count_rows(train_df, cases=lit(True), misses=col("label") != 0)
    if counts["misses"]:
        ridge = LinearRegression(
            regParam=1 / counts["cases"], solver="normal", predictionCol="correction"
        )
        test_df = ridge.fit(train_df).transform(test_df)
    else:
        test_df = test_df.withColumn("correction", lit(0.0))
    forecast = (expected_deviation() + col("correction")).alias("forecast")
    predictions = test_df.select(
        "calibration_id", "gage_id", col("deviation").alias("actual"), forecast
    )

    errors = predictions.selectExpr(
        "count(*) AS cases",
        "percentile_approx(abs(forecast - actual), 0.5) AS median_error",
        "percentile_approx(abs(actual), 0.5) AS median_deviation",
    )
    metrics = errors.first().asDict()
    log.info("Deviation forecast from %s on: %s", cutoff, metrics)
    return EvaluationResult(predictions, metrics)


def recommend_intervals(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    max_risk: float = 0.15,
    candidate_intervals: Sequence[int] = CANDIDATE_INTERVALS,
) -> DataFrame:
    """Return the longest safe candidate interval, in days, for each calibrated gage.

    An interval is safe while the predicted failure risk stays within `max_risk` and the expected
    deviation within one graduation. `limited_by` names the limit that the next longer candidate
    exceeds. Falls back to the shortest candidate if none is safe.
    """
    observations_df = materialize(observations(gages, calibrations, measurements))
    predict_risk = _fit_failure_risk(build_examples(observations_df))
    candidates = (
        gage_states(observations_df)
        .filter("next_date IS NULL")
        .withColumn("interval_days", explode(lit(list(candidate_intervals))))
        .withColumn("years", col("interval_days") / 365)
    )
    candidate_struct = struct(
        "interval_days",
        col("probability").alias("failure_risk"),
        expected_deviation().alias("expected_deviation"),
        when(F.abs(expected_deviation()) > 1, "drift")
        .when(col("probability") > max_risk, "risk")
        .alias("limit"),
    )
    candidates_by_gage = (
        predict_risk(candidates)
        .groupBy("gage_id", "last_date", "drift")
        .agg(sort_array(collect_list(candidate_struct)).alias("options"))
    )
    safe_count = expr(
        "INT(array_position(array_append(transform(options, o -> o.limit IS NULL), false), false)) - 1"
    )
    selected = candidates_by_gage.withColumn("safe", safe_count).withColumn(
        "choice", expr("options[greatest(safe - 1, 0)]")
    )
    return selected.join(
        gages.selectExpr("id AS gage_id", "serial_number"), "gage_id"
    ).selectExpr(
        "gage_id",
        "serial_number",
        "last_date",
        "drift AS drift_per_year",
        "choice.interval_days",
        "date_add(last_date, choice.interval_days) AS due_date",
        "choice.failure_risk",
        "choice.expected_deviation",
        "get(options, safe).limit AS limited_by",
    )
