"""Reshape readings between wide format (nine columns) and long format (one row per reading)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gageledger.schemas import READINGS


def unpivot_readings(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null reading, including zeros, with its `slot` from 1 (a1) to 9 (c3)."""
    stack_args = ", ".join(
        f"{slot}, '{checkpoint}', {number}, {name}"
        for slot, (name, (checkpoint, number)) in enumerate(READINGS.items(), start=1)
    )
    stack_expr = f"stack({len(READINGS)}, {stack_args}) AS (slot, checkpoint, reading_number, value)"
    return df.selectExpr(*id_columns, stack_expr).filter("value IS NOT NULL")


def pivot_readings(measurements: DataFrame, /, **extra_aggs: Column) -> DataFrame:
    """Pivot to one row per `calibration_id` with columns a1 to c3, taking the maximum of any duplicates.

    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    reading_aggs = (
        expr(
            f"max(IF(reading_number = {number} AND checkpoint = '{checkpoint}', value, NULL)) AS {name}"
        )
        for name, (checkpoint, number) in READINGS.items()
    )
    return measurements.groupBy("calibration_id").agg(
        *reading_aggs, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
