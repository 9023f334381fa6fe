"""Exact similarity joins that use blocking keys to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, levenshtein, lit

from gageledger.functions.text import set_fingerprint
from gageledger.operators.ordered import Timeline
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, shuffle_partitions


def join_within_one_edit(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Join rows whose `probe` and `text` strings are within edit distance 1, adding `distance`.

    Each reference string is indexed unchanged (position 0) and once per position with that character
    deleted. A probe looks up its own deletion variants at the same position (substitution) and at
    position 0 (insertion), and its full string at every position (deletion). Only true matches
    share a join key.
    """

    def delete_char_sql(column: str) -> str:
        return f"concat(left({column}, place - 1), substring({column}, place + 1))"

    reference_variants = reference.selectExpr(
        "*", "explode(sequence(0, char_length(text))) AS place"
    ).selectExpr(
        *reference.columns, f"xxhash64(place, {delete_char_sql('text')}) AS variant"
    )
    probe_keys = f"array(xxhash64(place, {delete_char_sql('probe')}), xxhash64(0, {delete_char_sql('probe')}), xxhash64(place, probe))"
    probe_variants = probes.selectExpr(
        "*", "explode(sequence(1, char_length(probe) + 1)) AS place"
    ).selectExpr(*probes.columns, f"explode({probe_keys}) AS variant")
    # Force a sort-merge join: the exploded sides far exceed their size estimates, so neither is safe to broadcast.
    pairs = (
        reference_variants.join(probe_variants.hint("merge"), "variant")
        .drop("variant")
        .distinct()
    )
    return pairs.withColumn("distance", levenshtein("probe", "text")).filter(
        "distance <= 1"
    )


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs `a` < `b` with Jaccard `similarity` of at least `threshold`, and their `shared` item count.

    `members` holds distinct (owner, item) rows. Identical sets are deduplicated first, so
    duplicates need no extra comparisons.
    """
    members = materialize(members)
    fingerprints = materialize(
        members.groupBy("owner").agg(
            count("*").alias("size"), set_fingerprint("item").alias("content")
        )
    )
    canonical_sets = fingerprints.groupBy("size", "content").agg(
        F.min("owner").alias("original")
    )
    canonical_map = materialize(
        skew_join(
            fingerprints, canonical_sets, ["size", "content"], spread_by=["owner"]
        ).drop("content")
    )
    sizes = canonical_map.filter("owner = original").select("owner", "size")
    similar_pairs = _ppjoin(
        skew_join(members, sizes, ["owner"], spread_by=["item"]), threshold
    )
    identical_pairs = canonical_map.filter("owner != original").selectExpr(
        "original AS a", "original AS b", "size AS shared", "1D AS similarity"
    )
    return _expand_duplicate_pairs(
        similar_pairs.unionByName(identical_pairs.distinct()), canonical_map
    )


def _ppjoin(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs among distinct sets using PPJoin (Xiao et al., 2008).

    With items sorted by ascending frequency, two sets that meet the threshold must share an item
    in their prefixes, and a shorter prefix suffices for the smaller set. Frequent items sort last,
    so they generate no candidate pairs.
    """

    def meets_threshold_sql(overlap: str, size: str, other_size: str) -> str:
        return f"{overlap} * {threshold.denominator} >= ({size} + {other_size} - {overlap}) * {threshold.numerator}"

    members = materialize(members)
    frequencies = (
        members.groupBy("item")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_items = materialize(
        skew_join(members, frequencies, ["item"], spread_by=["owner"])
    )
    with_rarity = shared_items.withColumn("rarity", -col("frequency"))
    ranked = (
        Timeline.of(with_rarity, ["owner"], ["rarity", "item"])
        .sum_before("commoner", lit(1))
        .rows()
    )
    # Positional filter: two sets overlap by at most `rest`, the item count from their first shared item onward.
    overlap_bounds = ranked.selectExpr("item", "owner", "size", "commoner + 1 AS rest")
    prefixes = materialize(
        overlap_bounds.filter(meets_threshold_sql("rest", "size", "rest"))
    )
    probe_prefixes = prefixes.toDF("item", "b", "size_b", "rest_b")
    index_prefixes = prefixes.filter(meets_threshold_sql("rest", "size", "size")).toDF(
        "item", "a", "size_a", "rest_a"
    )
    candidates = materialize(
        skew_join(probe_prefixes, index_prefixes, ["item"], spread_by=["b"])
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(meets_threshold_sql("least(rest_a, rest_b)", "size_a", "size_b"))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    items_a = skew_join(
        shared_items.selectExpr("owner AS a", "item"),
        candidates,
        ["a"],
        spread_by=["item"],
    )
    return (
        items_a.join(shared_items.selectExpr("owner AS b", "item"), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(meets_threshold_sql("shared", "size_a", "size_b"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
    )


def _expand_duplicate_pairs(pairs: DataFrame, canonical_map: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to all their duplicates. Every expanded pair belongs in the result."""
    left = canonical_map.selectExpr("original AS a", "owner AS copy_a")
    right = canonical_map.selectExpr("original AS b", "owner AS copy_b")
    left_expanded = skew_join(left, materialize(pairs), ["a"], spread_by=["copy_a"])
    left_expanded = materialize(
        left_expanded.repartition(shuffle_partitions(pairs.sparkSession), "copy_a", "b")
    )
    return (
        skew_join(left_expanded, right, ["b"], spread_by=["copy_a"])
        .filter("a != b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS a",
            "greatest(copy_a, copy_b) AS b",
            "shared",
            "similarity",
        )
    )
