"""Tests comparing the skew-safe and iterative operators with plain Spark or brute-force implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, zeroifnull
from gageledger.operators.graph import (
    connected_components,
    count_dependents,
    find_chain_roots,
)
from gageledger.operators.ordered import Timeline, number_lines, number_rows
from gageledger.operators.similarity import find_similar_sets, join_within_one_edit
from gageledger.operators.skew import estimate_salt_buckets, skew_join
from gageledger.operators.trials import columns_to_fields, trial_matrix


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def skewed(strained_spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and a quarter of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 4 != 0 THEN id % 97 END AS key"
    return strained_spark.range(3000).selectExpr(
        "id", key_expr, "hash(id) % 100 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(strained_spark, skewed, how):
    lookup_df = strained_spark.range(60).selectExpr("INT(id) AS key", "-id AS entry")
    assert collect_sorted(
        skew_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    ) == collect_sorted(skewed.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(strained_spark):
    session = strained_spark.newSession()
    for conf_key in (
        "spark.gageledger.hotKeyRows",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(conf_key, strained_spark.conf.get(conf_key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = skew_join(
        skewed_df, session.range(9000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 4


def test_uniformly_distributed_keys_need_no_salting(strained_spark):
    assert (
        estimate_salt_buckets(
            strained_spark.range(3000).selectExpr("id % 100 AS key"), ["key"]
        )
        is None
    )


def test_rows_are_numbered_in_order_without_gaps(skewed):
    numbered_df, row_count = number_rows(
        skewed.repartitionByRange(11, "value", "id").sortWithinPartitions("value", "id")
    )
    expected = skewed.withColumn(
        "position", row_number().over(Window.orderBy("value", "id"))
    )
    assert row_count == 3000
    assert collect_sorted(numbered_df) == collect_sorted(expected)


@pytest.mark.parametrize("reach", [1, 20, 500])
def test_timeline_matches_plain_windows_across_block_boundaries(skewed, reach):
    def rolling_sum(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-reach, -1))}

    timeline = Timeline.of(skewed, ["key"], ["id"])
    assert timeline.blocks.filter("key = 0").select("_block").distinct().count() > 3
    actual = (
        timeline.look_back(reach, rolling_sum)
        .sum_before("total", col("recent"))
        .max_before("peak", col("value"))
    )

    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(rolling_sum(window)).withColumns(
        {
            "total": zeroifnull(F.sum("recent").over(preceding_window)),
            "peak": F.max("value").over(preceding_window),
        }
    )
    assert collect_sorted(actual.rows()) == collect_sorted(expected)


def test_number_lines_assigns_unique_ordered_positions_despite_duplicates(
    strained_spark,
):
    lines = [
        (file, line) for file in "ba" for line in (-65, -1, 0, 63, 64, 64, 64, 10**12)
    ]
    numbered_df, upper_bound = number_lines(
        strained_spark.createDataFrame(lines, "file string, line long"), "file", "line"
    )
    by_position = {row.position: (row.file, row.line) for row in numbered_df.collect()}
    assert [by_position[position] for position in sorted(by_position)] == sorted(lines)
    assert 1 <= min(by_position) and max(by_position) <= upper_bound < 10_000


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a node-to-parent map: random edges, a 40-edge chain, and a shuffled 13-node cycle with attached trees."""
    rng = random.Random(5)
    parent_by_node = {node: rng.choice([None, *range(60)]) for node in range(60)} | {
        60: 60,
        61: 60,
    }
    parent_by_node |= {node: node + 1 for node in range(100, 140)} | {140: None}
    cycle = rng.sample(range(200, 213), 13)
    parent_by_node |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return parent_by_node | {node: rng.randrange(200, node) for node in range(213, 250)}


def path_from(node: int, parents: dict) -> list[int]:
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


def test_chain_roots_match_brute_force_traversal(spark, parents):
    paths = [path_from(node, parents) for node in parents]
    expected = [
        (p[0], p[-1], len(p) - 1) if parents[p[-1]] is None else (p[0], None, None)
        for p in paths
    ]
    edges = spark.createDataFrame(parents.items(), "node long, parent long")
    assert collect_sorted(find_chain_roots(edges)) == sorted(expected, key=repr)


def test_dependent_counts_match_brute_force_traversal(spark, parents):
    distances = {}
    for node in parents:
        for hops, ancestor in enumerate(path_from(node, parents)[1:], start=1):
            distances.setdefault(ancestor, []).append(hops)
    expected = [
        (node, hops.count(1), len(hops), max(hops)) for node, hops in distances.items()
    ]
    edges = spark.createDataFrame(parents.items(), "node long, parent long")
    assert collect_sorted(count_dependents(edges)) == sorted(expected, key=repr)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(7)
    chain = rng.sample(range(200, 260), 60)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)] + list(
        zip(chain, chain[1:])
    )
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected, key=repr)


def test_fuzzy_join_finds_all_pairs_within_edit_distance_one(spark):
    rng = random.Random(1)
    texts = {"".join(rng.choices("ab🔧", k=rng.randint(1, 5))) for _ in range(150)}

    def generate_edit_variants(text: str) -> set[str]:
        positions = range(len(text) + 1)
        return {
            text[:i] + char + text[i + skip :]
            for i in positions
            for char in ("", *"ab🔧")
            for skip in (0, 1)
        }

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    pairs = join_within_one_edit(df.toDF("probe"), df).select(
        "probe", "text", "distance"
    )
    assert collect_sorted(pairs) == sorted(
        ((a, b, int(a != b)) for a in texts for b in texts & generate_edit_variants(a)),
        key=repr,
    )


def test_similar_sets_match_brute_force_jaccard(strained_spark):
    rng = random.Random(2)
    sets = {
        set_id: {0, *rng.sample(range(12), rng.randint(0, 10))} for set_id in range(60)
    }
    sets |= {set_id: sets[set_id % 2] for set_id in range(60, 80)}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    pairs = [(set_id, item) for set_id, items in sets.items() for item in items]
    members = strained_spark.createDataFrame(pairs, "owner int, item int")
    assert collect_sorted(find_similar_sets(members, Fraction(7, 10))) == sorted(
        expected, key=repr
    )


def test_build_trial_matrix_from_wide_table(spark):
    columns = [
        "id",
        "10_1",
        "9_5_1",
        "9_5_2",
        "0.011_1",
        "0.011_3",
        "c_2",
        "a_4",
        "inspector",
    ]
    wide_df = spark.createDataFrame([(7, 1, 2, 3, 4, 5, 6, 7, "AB")], columns)
    assert [
        tuple(row) for row in trial_matrix(columns_to_fields(wide_df, "id")).collect()
    ] == [
        (7, "0.011", 1, "4", None, "5"),
        (7, "9.5", 2, "2", "3", None),
        (7, "10", 3, "1", None, None),
    ]
