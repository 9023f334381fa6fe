"""Distributed prefix doubling: rank suffixes by growing prefixes until they are unique or reach the target length.

Each pass pairs the rank at a position with the rank at a growing offset, sorts the pairs and
reranks them (Manber and Myers, 1993). Suffixes are discarded once their rank is unique (Dementiev et
al., "Better External Memory Suffix Array Construction", 2008). Only rank equality matters here,
so the pairs are sorted within hash partitions, which avoids the sampling that range partitioning needs.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from gageledger.operators.skew import estimate_salt_buckets
from gageledger.runtime import materialize, shuffle_partitions

_PAIR = ("left", "right")
_POSITION = ("piece", "windows", "at")


def find_repeated_ranges(chunks: DataFrame, window: int, seed_bytes: int) -> DataFrame:
    """Return the ranges (doc, start, end) covered by repeated substrings of `window` bytes.

    `chunks` has columns (piece, doc, start, bytes). Initial ranks are 64-bit hashes of prefixes of up to `seed_bytes`.
    """
    lengths = prefix_lengths(window, seed_bytes)
    pairs = _seed_pairs(chunks, lengths)
    salt_buckets = estimate_salt_buckets(
        chunks, _PAIR, lambda sample: _seed_pairs(sample, lengths)
    )
    for pass_index in range(1, len(lengths) - 1):
        pairs = materialize(
            _pair_ranks(_rerank(pairs, salt_buckets), lengths[pass_index:])
        )
        if pairs.isEmpty():
            break
        salt_buckets = estimate_salt_buckets(pairs, _PAIR)
    # Substrings that start less than `window` bytes apart overlap, so they can be merged into one range.
    overlap_groups = _rerank(pairs, salt_buckets).groupBy(
        "piece", floor(col("at") / window)
    )
    ranges = overlap_groups.agg(
        F.min("at").alias("low"), (F.max("at") + window).alias("high")
    )
    return chunks.join(ranges, "piece").selectExpr(
        "doc", "start + low AS start", "start + high AS end"
    )


def prefix_lengths(window: int, seed_bytes: int) -> list[int]:
    """Return the seed and per-pass prefix lengths, e.g. 25, 50, 100, 200. The two halves of an odd length overlap."""
    lengths = [(window + 1) // 2, window]
    while lengths[0] > seed_bytes:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _is_needed(lengths: Sequence[int]) -> Column:
    """Check whether the `lengths[0]`-byte prefix at `at` contributes to the rank of any of its chunk's `windows`."""
    shifts = {0}
    for length, next_length in pairwise(lengths):
        shifts |= {shift + next_length - length for shift in shifts}
    return reduce(
        or_,
        (
            (col("at") - shift).between(0, col("windows") - 1)
            for shift in sorted(shifts)
        ),
    )


def _seed_pairs(chunks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    seed_length = lengths[0]
    pair_length = lengths[1]
    window = lengths[-1]
    positions = chunks.filter(F.length("bytes") >= window).selectExpr(
        "piece",
        "bytes",
        f"length(bytes) - {window - 1} AS windows",
        f"explode(sequence(0, length(bytes) - {pair_length})) AS at",
    )
    return positions.filter(_is_needed(lengths[1:])).selectExpr(
        *_POSITION,
        f"xxhash64(substring(bytes, at + 1, {seed_length})) AS left",
        f"xxhash64(substring(bytes, at + {1 + pair_length - seed_length}, {seed_length})) AS right",
    )


def _rerank(pairs: DataFrame, salt_buckets: Column | None) -> DataFrame:
    """Sort the pairs, drop the unique ones, and set `rank` to the row id of each pair's first occurrence.

    A hot pair is salted across `salt_buckets` tasks. It is known to repeat, so it gets a negative rank from its hash.
    """
    salt_buckets = lit(1) if salt_buckets is None else salt_buckets
    partition_keys = (*_PAIR, "salt")
    pair_window = Window.partitionBy(*partition_keys)
    sorted_pairs = (
        pairs.withColumn("salt", pmod(F.hash("piece", "at"), salt_buckets))
        .repartition(shuffle_partitions(pairs.sparkSession), *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .withColumn("place", monotonically_increasing_id())
    )
    hot_rank = xxhash64(*_PAIR).bitwiseOR(-(2**63))
    rank = when(salt_buckets > 1, hot_rank).when(
        count("*").over(pair_window) > 1, F.min("place").over(pair_window)
    )
    return sorted_pairs.select(*_POSITION, rank.alias("rank")).filter(
        "rank IS NOT NULL"
    )


def _pair_ranks(ranks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Pair the ranks of `lengths[0]`-byte prefixes so that each pair represents a `lengths[1]`-byte prefix."""
    offset = lengths[1] - lengths[0]
    stride_window = Window.partitionBy("piece").orderBy(col("at") % offset, "at")
    right = when(
        lead("at").over(stride_window) == col("at") + offset,
        lead("rank").over(stride_window),
    )
    pairs = ranks.select(*_POSITION, col("rank").alias("left"), right.alias("right"))
    return pairs.filter(col("right").isNotNull() & _is_needed(lengths[1:]))
