"""Predict a gage's type from its other attributes, to impute missing types and flag mislabeled ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from gageledger.functions.text import blank_to_null
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize

# Gages that match on one of these attribute sets form a peer group. The empty set groups all gages together.
_PEER_GROUPS = (
    ("model_number",),
    ("procedure",),
    ("procedure_number",),
    ("procedure", "procedure_number"),
    ("manufacturer", "graduation"),
    (),
)


def infer_gage_type(gages: DataFrame) -> DataFrame:
    """Predict each gage's type as the most frequent label in its highest-confidence peer group.

    A gage's own label is excluded from the counts, so the result is also a leave-one-out evaluation.
    Excluding one vote can only promote the runner-up, so the top two labels per group are enough.
    """
    group_keys = (
        when(
            expr(" AND ".join(["true", *(f"{name} != ''" for name in columns)])),
            xxhash64(lit(index), *columns),
        )
        for index, columns in enumerate(_PEER_GROUPS)
    )
    members = materialize(
        gages.select(
            col("id").alias("gage_id"),
            blank_to_null("gage_type").alias("given_type"),
            explode(array_compact(array(*group_keys))).alias("group"),
        )
    )
    label_counts = (
        members.filter("given_type IS NOT NULL")
        .groupBy("group", col("given_type").alias("label"))
        .count()
    )
    frequency_window = Window.partitionBy("group").orderBy(desc("count"), desc("label"))
    top_labels = label_counts.withColumn(
        "place", row_number().over(frequency_window)
    ).filter("place <= 2")
    label_stats = top_labels.join(
        label_counts.groupBy("group").agg(F.sum("count").alias("voters")), "group"
    )

    # Add a pseudocount of one to the denominator so that small groups are not overconfident.
    confidence = "(count - INT(label <=> given_type)) / (voters - INT(given_type IS NOT NULL) + 1)"
    candidates = skew_join(
        members, label_stats, ["group"], "left", spread_by=["gage_id"]
    )
    best = F.max(when(col("confidence") > 0, struct("confidence", "label"))).alias(
        "best"
    )
    return (
        candidates.withColumn("confidence", expr(confidence))
        .groupBy("gage_id", "given_type")
        .agg(best)
        .selectExpr(
            "gage_id", "given_type", "best.label AS predicted_type", "best.confidence"
        )
    )
