"""Single-pass approximate aggregations over sheet rows. Tasks shuffle fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode_outer,
    trunc,
    xxhash64,
)

from gageledger.functions.text import blank_to_null, trim_whitespace
from gageledger.operators.reshape import unpivot_readings
from gageledger.operators.sheets import is_found, filter_valid_for_store
from gageledger.schemas import MASTER

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_SKETCHES_PER_MERGE = 1_000


def _merge_group() -> Column:
    """Return a key for pre-merging sketches by partition group, so that no single task receives them all."""
    return expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")


def approx_distinct_gages(rows: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct serial numbers received."""
    month = trunc(col("received_at").cast("date"), "month").alias("month_start")
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = hll_sketch_agg(
        xxhash64(trim_whitespace("serial_number")), _DISTINCT_SKETCH_BITS
    )
    monthly_df = (
        rows.filter(is_found())
        .groupBy(month, _merge_group())
        .agg(count("*").alias("found"), sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(F.sum("found").alias("found"), hll_union_agg("sketch").alias("sketch"))
    )
    # The window for the cumulative union processes only one sketch per month.
    return monthly_df.select(
        "month_start",
        "found",
        hll_sketch_estimate("sketch").alias("gages"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(Window.orderBy("month_start"))
        ).alias("gages_to_date"),
    )


def approx_deviation_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute readings per gage type and checkpoint."""
    deviation = F.abs("value")
    stats_df = (
        unpivot_readings(filter_valid_for_store(rows), ["gage_type"])
        .groupBy("gage_type", "checkpoint")
        .agg(
            count("*").alias("readings"),
            percentile_approx(
                deviation, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max(deviation).alias("max_deviation"),
        )
    )
    quantiles = (
        get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    return stats_df.select(
        "gage_type", "checkpoint", "readings", *quantiles, "max_deviation"
    )


def approx_frequent_serials(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Find gage and master serial numbers that occur in roughly `share` or more of the rows matching `is_found`.

    The frequency error is less than `share / 5`, so a threshold of `0.75 * share` includes every
    serial number with a frequency of at least `share` and none below `share / 2`.
    """
    role_columns = {"gage": "serial_number", "master": MASTER}
    serials_df = rows.filter(is_found()).select(
        *(blank_to_null(name).alias(role) for role, name in role_columns.items())
    )
    sketches_df = serials_df.groupBy(_merge_group()).agg(
        count("*").alias("found"),
        *(
            expr(
                f"approx_top_k({role}, {round(10 / share)}, {round(40 / share)}) AS {role}"
            )
            for role in role_columns
        ),
    )
    top_k_df = sketches_df.unpivot("found", list(role_columns), "role", "top").select(
        "role", "found", posexplode_outer("top")
    )
    # Add each sketch's row count only once: from its first item, or from the null row if the sketch is empty.
    counts_df = top_k_df.groupBy("role", col("col.item").alias("serial_number")).agg(
        F.sum("col.count").alias("estimated_rows"),
        expr("sum(IF(pos > 0, 0, found))").alias("total_rows"),
    )
    with_totals_df = counts_df.withColumn(
        "total_rows", F.sum("total_rows").over(Window.partitionBy("role"))
    )
    return with_totals_df.filter(
        f"serial_number IS NOT NULL AND estimated_rows >= {0.75 * share} * total_rows"
    )
