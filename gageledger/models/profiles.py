"""K-means clustering of gage error profiles and outlier scoring for calibrations."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from gageledger.functions.readings import exact_mean
from gageledger.models.features import clip
from gageledger.operators.ordered import number_rows
from gageledger.operators.skew import skew_join
from gageledger.reports.history import gage_history
from gageledger.reports.readings import gages_with_graduation
from gageledger.reports.summary import with_gages
from gageledger.runtime import materialize
from gageledger.schemas import CHECKPOINTS, READING

log = logging.getLogger(__name__)

_BIASES = {checkpoint: f"bias_{checkpoint.lower()}" for checkpoint in CHECKPOINTS}
_MAX_BIAS = 3.0

# A misplaced decimal point or a wrong unit inflates a value at least 10x. The factor is set lower
# to allow for normal variation in the readings.
_GROSS_FACTOR = 5
_RESOLUTION = 10**-READING.scale


class Clustering(NamedTuple):
    """Cluster assignments per gage, plus the size and centroid of each cluster."""

    members: DataFrame
    centers: list[Row]


def error_profiles(
    gages: DataFrame, calibrations: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return the mean deviation at checkpoints A, B and C, in graduations, for each gage measured at all three."""
    aggregates = {}
    for checkpoint in CHECKPOINTS:
        value = when(col("checkpoint") == checkpoint, col("value"))
        aggregates |= {
            f"total_{checkpoint}": F.sum(value),
            f"count_{checkpoint}": count(value),
        }
    gage_totals = (
        measurements.groupBy("calibration_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(gage_history(calibrations), "calibration_id")
        .groupBy("gage_id")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    biases = (
        clip(
            exact_mean(col(f"total_{key}"), col(f"count_{key}")) / col("step"),
            _MAX_BIAS,
        ).alias(name)
        for key, name in _BIASES.items()
    )
    return (
        gage_totals.join(gages_with_graduation(gages), "gage_id")
        .select("gage_id", *biases)
        .dropna()
    )


def cluster_error_profiles(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
) -> Clustering:
    """Cluster gages by error profile, such as a constant offset or a slope, using k-means."""
    profiles = materialize(error_profiles(gages, calibrations, measurements))
    if profiles.isEmpty():
        return Clustering(profiles.withColumn("cluster", lit(0)), [])
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*_BIASES.values()))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster").fit(
        features_df
    )
    members = model.transform(features_df).drop("features")
    means = (avg(name).alias(name) for name in _BIASES.values())
    centers = sorted(
        members.groupBy("cluster")
        .agg(count("*").alias("gages"), *means)
        .take(num_clusters)
    )
    log.info("Error profile clusters: %s", centers)
    return Clustering(members, centers)


def score_unusual_calibrations(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    threshold: float = 5.0,
    prior_weight: int = 10,
) -> DataFrame:
    """Rank measured calibrations by how far their largest absolute deviation exceeds the gage model's baseline.

    The baseline uses quantiles, which are robust to outliers: `score` is 0 at the median of the
    model's largest deviations and 1 at their 90th percentile. At or above `threshold`, `suspicion` is
    'slipped_decimal' if one reading is an outlier, 'wrong_unit' if all are far too large, else 'damage'.

    Each model's quantiles are shrunk toward those of all gages with the same graduation. This prior
    counts as `prior_weight` calibrations, so it dominates for models with little data.
    """
    deviations = (
        measurements.filter("value IS NOT NULL")
        .groupBy("calibration_id")
        .agg(
            F.expr("max(abs(value)) AS worst_deviation"),
            F.expr(
                "try_divide(DOUBLE(sum(abs(value)) - max(abs(value))), count(*) - 1) AS other_deviation"
            ),
        )
    )
    enriched = with_gages(calibrations, gages).select(
        "calibration_id",
        "gage_id",
        "serial_number",
        "model_number",
        "graduation",
        "date_calibrated",
    )
    # Struct join keys still match when the model number or graduation is null.
    model_key = struct("model_number", struct("graduation").alias("grade"))
    measured = materialize(enriched.join(deviations, "calibration_id")).withColumn(
        "model", model_key
    )
    quantiles = array_append(
        F.expr("percentile_approx(DOUBLE(worst_deviation), array(0.5, 0.9), 1000)"),
        F.expr("percentile_approx(other_deviation, 0.9, 1000)"),
    )
    by_model = materialize(
        measured.groupBy("model", "model.grade").agg(
            quantiles.alias("own"), count("*").alias("peers")
        )
    )
    by_graduation = measured.groupBy("model.grade").agg(quantiles.alias("borrowed"))
    baselines = skew_join(
        by_model, by_graduation, ["grade"], spread_by=["model"]
    ).selectExpr(
        "model",
        f"zip_with(own, borrowed, (a, b) -> b + (a - b) * peers / (peers + {prior_weight})) AS norm",
    )

    worst = col("worst_deviation").cast("double")
    other_mean = col("other_deviation")
    median, p90, other_p90 = (col("norm")[index] for index in range(3))
    score = (worst - median) / greatest(p90 - median, median / 2, lit(_RESOLUTION))
    suspected_cause = (
        when(score < threshold, None)
        .when(
            other_mean.isNull() | (worst >= _GROSS_FACTOR * other_mean),
            "slipped_decimal",
        )
        .when(other_mean >= _GROSS_FACTOR * other_p90, "wrong_unit")
        .otherwise("damage")
    )
    scored = skew_join(
        measured, baselines, ["model"], spread_by=["calibration_id"]
    ).select(
        "calibration_id",
        "gage_id",
        "serial_number",
        "model_number",
        "date_calibrated",
        "worst_deviation",
        median.alias("normal_deviation"),
        score.alias("score"),
        suspected_cause.alias("suspicion"),
    )
    ranked, _ = number_rows(scored.orderBy(desc("score"), "calibration_id"))
    return ranked.select("position", *scored.columns)
