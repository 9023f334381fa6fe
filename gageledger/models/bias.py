"""Estimate each technician's measurement bias, controlling for the errors of the gages they calibrate."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gageledger.models.features import clip, observations
from gageledger.operators.skew import skew_join, make_skew_joiner
from gageledger.runtime import materialize, make_iteration_materializer

_MAX_DEVIATION = 3.0


def technician_bias(
    gages: DataFrame,
    calibrations: DataFrame,
    measurements: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Fit deviation = gage effect + technician effect by ridge regression, in graduations.

    Gage effects have a closed form given the technician effects. Eliminating them leaves a linear
    system in the technician effects, which is solved by the matrix-free conjugate gradient method.
    Every `bias` is within `tolerance` of the exact solution.
    """
    observed = observations(
        gages, calibrations.filter("calibrated_by != ''"), measurements, "calibrated_by"
    )
    pairs = materialize(
        observed.filter("deviation IS NOT NULL")
        .groupBy("gage_id", "calibrated_by")
        .agg(
            count("*").alias("n"),
            F.sum(clip(col("deviation"), _MAX_DEVIATION)).alias("total"),
        )
    )
    weight = F.sum("n") + penalty
    gage_stats = pairs.groupBy("gage_id").agg(
        weight.alias("weight"), (F.sum("total") / weight).alias("level")
    )
    pairs = materialize(
        skew_join(pairs, gage_stats, ["gage_id"], spread_by=["calibrated_by"])
    )
    join_on_gage = make_skew_joiner(pairs, ["gage_id"], spread_by=["calibrated_by"])
    technician_stats = pairs.groupBy("calibrated_by").agg(
        F.sum("n").alias("observations"),
        expr("sum(total) / sum(n)").alias("raw_mean"),
        expr("sum(total - n * level)").alias("residual"),
        (expr("sum(n * (1 - n / weight))") + penalty).alias("diagonal"),
        (expr("sum(n / weight) + 1") * penalty).alias("row_sum"),
    )
    state = materialize(
        technician_stats.selectExpr(
            "*", "0D AS bias", "residual / diagonal AS direction"
        )
    )

    join_on_technician = make_skew_joiner(
        pairs, ["calibrated_by"], spread_by=["gage_id"]
    )
    materialize_iteration = make_iteration_materializer(state.sparkSession)
    while True:
        state = materialize_iteration(
            _with_matvec_product(state, join_on_technician, join_on_gage, penalty)
        )
        # The matrix is diagonally dominant with no positive off-diagonal entries, so the error of
        # every effect is bounded by the largest ratio of absolute residual to row sum.
        stats = state.selectExpr(
            "coalesce(max(abs(residual) / row_sum), 0) AS error",
            "sum(residual * residual / diagonal) AS energy",
            "sum(direction * image) AS curvature",
            "sum(residual * image / diagonal) AS mixed",
            "sum(image * image / diagonal) AS image_energy",
        ).first()
        if stats.error <= tolerance:
            return state.select("calibrated_by", "observations", "raw_mean", "bias")
        alpha = stats.energy / stats.curvature
        beta = (
            stats.energy - 2 * alpha * stats.mixed + alpha**2 * stats.image_energy
        ) / stats.energy
        residual = col("residual") - alpha * col("image")
        state = state.withColumns(
            {
                "bias": col("bias") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        )


def _with_matvec_product(
    state: DataFrame,
    join_on_technician: Callable,
    join_on_gage: Callable,
    penalty: float,
) -> DataFrame:
    """Set `image` to the product of the system matrix and `direction`, aggregating by gage and then by technician."""
    pair_directions = join_on_technician(state.select("calibrated_by", "direction"))
    gage_shifts = pair_directions.groupBy("gage_id").agg(
        expr("sum(n * direction / weight) AS shift")
    )
    corrections = (
        join_on_gage(gage_shifts)
        .groupBy("calibrated_by")
        .agg(expr("sum(n * shift) AS absorbed"))
    )
    product = (col("observations") + penalty) * col("direction") - col("absorbed")
    return (
        state.join(corrections, "calibrated_by")
        .withColumn("image", product)
        .drop("absorbed")
    )
