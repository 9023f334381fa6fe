"""Skew-aware joins for tables where one key, such as a check gage, accounts for many of the rows."""

import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from gageledger.runtime import shuffle_partitions, will_broadcast

HOT_ROWS_SETTING = "spark.gageledger.hotKeyRows"
_DEFAULT_HOT_ROWS = 20_000
_SAMPLES_PER_HOT_KEY = 200
_SALT_BUCKETS_PER_PARTITION = 8


def estimate_salt_buckets(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Column | None:
    """Return an expression for the number of salt buckets for each row's key, or None if no key is hot.

    A key is hot if its row count exceeds both the average per shuffle partition and
    `spark.gageledger.hotKeyRows`, so there are fewer hot keys than partitions. The counts are
    estimates; they affect only partitioning, never results.

    If the keyed rows are expensive to compute, pass their source as `df` and the step that derives
    them as `transform`, which then runs on a sample only.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    hot_key_threshold = max(
        1, int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    key_hash = xxhash64(*keys)
    counts = dict(
        transform(df.sample(fraction=fraction, seed=0))
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(col("count") > hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = counts.pop(None, 0) / num_partitions
    map_entries = [
        f"{key}L, {math.ceil(_SALT_BUCKETS_PER_PARTITION * count / avg_partition_rows)}"
        for key, count in counts.items()
        if count > avg_partition_rows
    ]
    if not map_entries:
        return None
    return coalesce(
        try_element_at(expr(f"map({', '.join(map_entries)})"), key_hash), lit(1)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `left`, whose keys may be skewed, to `right`, which has few rows per key.

    `how` is inner, left, left_semi or left_anti. Unless `right` is small enough to broadcast, rows
    with hot keys are salted by the `spread_by` columns, which should vary within a key, and only
    the `right` rows for those keys are replicated. Detecting hot keys scans the key columns of `left`.
    """
    return make_skew_joiner(left, on, spread_by=spread_by)(right, how)


def make_skew_joiner(
    left: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> Callable[..., DataFrame]:
    """Return a reusable `skew_join` function bound to `left` that detects its hot keys at most once."""
    on = list(on)
    get_salt_buckets = cache(lambda: estimate_salt_buckets(left, on))

    def join(right: DataFrame, how: str = "inner") -> DataFrame:
        salt_buckets = None if will_broadcast(right) else get_salt_buckets()
        if salt_buckets is None:
            return left.join(right, on, how)
        salted, replicated = add_salt_keys(left, right, on, salt_buckets, spread_by)
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    return join


def add_salt_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_buckets: Column,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` join key to both sides of a `skew_join`.

    Each `left` row gets one of its key's salt buckets, and each `right` row is replicated to all of them.
    """
    # Both sides look up the bucket count by key hash, which is type-dependent, so the key types must match.
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    right_cast = right.withColumns(
        {
            key: col(key).try_cast(left_types[key])
            for key in on
            if right_types[key] != left_types[key]
        }
    )
    salted = left.withColumn("_salt", pmod(F.hash(*spread_by), salt_buckets))
    return salted, right_cast.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )


def in_even_shares(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows by key into partitions of the session's advisory size, splitting hot keys as needed.

    A sort-based aggregate then holds one such partition at a time. Run it under `small_shares` for wide rows.
    """
    # Rebalance on a derived column: Spark won't split partitions that a downstream aggregate on the same
    # columns could reuse.
    return (
        df.withColumn("_share", F.hash(*keys))
        .hint("rebalance", "_share")
        .drop("_share")
    )
