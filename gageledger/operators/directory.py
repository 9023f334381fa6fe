"""Numeric lookups that use a size-limited broadcast join to avoid shuffling wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, observe_metrics, will_broadcast

DIRECTORY_BYTES_SETTING = "spark.gageledger.directoryBytes"
_DEFAULT_DIRECTORY_BYTES = 128 * 2**20
_KEYS_PER_PAGE = 64


def lookup_numbers(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join `df` to `lookup_df`, whose non-key columns must be longs. `lookup_df` is read more than once.

    A lookup table that Spark would not broadcast as is gets packed into arrays, at eight bytes per
    key and per value. The join falls back to a shuffle only if that exceeds `spark.gageledger.directoryBytes`
    or two key fingerprints collide. A single long key is its own fingerprint. Other keys are hashed,
    so every non-null key in `df` must exist in `lookup_df`, with the same column types.
    """

    def shuffle_join() -> DataFrame:
        # A sort-merge join would also sort the wide rows.
        return skew_join(df, lookup_df.hint("shuffle_hash"), on, spread_by=spread_by)

    if will_broadcast(lookup_df):
        return df.join(lookup_df, list(on))
    value_cols = [name for name in lookup_df.columns if name not in on]
    entry_count = lookup_df.count()
    max_bytes = int(
        df.sparkSession.conf.get(DIRECTORY_BYTES_SETTING, str(_DEFAULT_DIRECTORY_BYTES))
    )
    if not 0 < 8 * (1 + len(value_cols)) * entry_count <= max_bytes:
        return shuffle_join()

    is_single_long_key = [dtype for name, dtype in lookup_df.dtypes if name in on] == [
        "bigint"
    ]
    fingerprint = col(on[0]) if is_single_long_key else xxhash64(*on)
    page_id = pmod(xxhash64(fingerprint), lit(entry_count // _KEYS_PER_PAGE + 1))
    entry = struct(fingerprint.alias("_key"), *value_cols)
    grouped = (
        lookup_df.dropna(subset=list(on))
        .groupBy(page_id.alias("_page"))
        .agg(collect_list(entry).alias("listed"))
    )
    pages, get_metrics = observe_metrics(
        grouped.select(
            "_page",
            *(col("listed")[name].alias(name) for name in ("_key", *value_cols))
        ),
        clashes=count_if(size(array_distinct("_key")) < size("_key")),
    )
    pages = materialize(pages)
    if get_metrics()["clashes"]:
        return shuffle_join()

    joined = df.dropna(subset=list(on)).join(broadcast(pages), page_id == col("_page"))
    matched = joined.withColumn(
        "_slot", array_position("_key", fingerprint).cast("int") - 1
    ).filter("_slot >= 0")
    return matched.withColumns(
        {name: get(name, col("_slot")) for name in value_cols}
    ).drop("_page", "_key", "_slot")
