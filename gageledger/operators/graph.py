"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

`links` is a DataFrame with one row per `node` and its `parent`, which is null for a root. Every
parent is itself a node. Each iteration is materialized to truncate lineage, so plans stay small and
losing an executor recomputes at most one iteration. Only the latest iteration is retained.
"""

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullif, struct

from gageledger.operators.ordered import Timeline
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, make_iteration_materializer


def _with_target(df: DataFrame, state: DataFrame, *columns: str) -> DataFrame:
    """Add `target`, a struct of the given columns of the node that each row's `jump` points to."""
    targets = state.select(col("node").alias("jump"), struct(*columns).alias("target"))
    return skew_join(df, targets, ["jump"], "left", spread_by=["node"])


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return each node's root (`top`) and distance to it (`hops`); both are null if its path enters a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. Depths are contiguous,
    so once an iteration resolves no node, all remaining nodes are on a cycle or lead into one.
    """
    checkpoint = make_iteration_materializer(links.sparkSession)
    state = checkpoint(
        links.selectExpr(
            "node",
            "coalesce(parent, node) AS jump",
            "IF(parent IS NULL, 0L, 1L) AS hops",
            "parent IS NULL AS done",
        )
    )
    previous_count = None
    unresolved_count = state.filter("NOT done").count()
    while unresolved_count not in (0, previous_count):
        advanced = _with_target(
            state.filter("NOT done"), state, "jump", "hops", "done"
        ).selectExpr("node", "target.jump", "hops + target.hops AS hops", "target.done")
        state = checkpoint(state.filter("done").unionByName(advanced))
        previous_count = unresolved_count
        unresolved_count = state.filter("NOT done").count()
    return state.selectExpr(
        "node",
        "IF(done, jump, NULL) AS top",
        "CAST(IF(done, hops, NULL) AS INT) AS hops",
    )


def count_dependents(links: DataFrame) -> DataFrame:
    """Return the `direct` and `total` dependent counts and maximum `depth` for each `node` with dependents.

    Counts propagate upward by pointer jumping. This avoids the transitive closure, which would be
    quadratic on a long chain. Leaves are excluded from the iteration: each node is counted at its parent.
    """
    links = materialize(links.withColumn("parent", nullif("parent", "node")))
    child_counts = links.groupBy(col("parent").alias("node")).agg(
        F.count("*").alias("direct")
    )
    checkpoint = make_iteration_materializer(links.sparkSession)
    state = checkpoint(
        links.join(child_counts, "node").selectExpr(
            "*", "parent AS jump", "direct AS total", "1L AS depth"
        )
    )
    previous_count = None
    for iteration in count():
        messages = state.groupBy(col("jump").alias("node")).agg(
            F.sum("total").alias("sent_total"),
            (F.max("depth") + 2**iteration).alias("sent_depth"),
        )
        state = checkpoint(
            _with_target(state, state, "jump")
            .join(messages, "node", "left")
            .selectExpr(
                "node",
                "parent",
                "direct",
                "target.jump",
                "total + coalesce(sent_total, 0) AS total",
                "coalesce(sent_depth, depth) AS depth",
                "sent_total IS NOT NULL AS growing",
            )
        )
        active_count = state.filter("growing").count()
        if active_count in (0, previous_count):
            break
        previous_count = active_count
    # The nodes whose counts never converge are exactly those on cycles.
    tree_nodes = state.filter("NOT growing")
    counts = tree_nodes.select("node", "direct", "total", "depth")
    return (
        counts.unionByName(_count_cycle_dependents(state.filter("growing"), tree_nodes))
        if active_count
        else counts
    )


def _count_cycle_dependents(cycle_nodes: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Count the dependents of each cycle node: the rest of its cycle and all trees attached to the cycle."""
    subtree_stats = tree_nodes.groupBy(col("parent").alias("node")).agg(
        F.sum("total").alias("tree_total"), F.max("depth").alias("tree_depth")
    )
    node_stats = materialize(
        _find_cycle_leaders(cycle_nodes)
        .join(cycle_nodes.select("node", "direct"), "node")
        .join(subtree_stats, "node", "left")
        .selectExpr(
            "node",
            "direct",
            "leader",
            "steps",
            "direct + coalesce(tree_total, 0) AS weight",
            "steps + coalesce(tree_depth + 1, IF(direct > 1, 1, 0)) AS farthest",
        )
    )
    cycle_stats = node_stats.groupBy("leader").agg(
        F.count("*").alias("length"),
        (F.sum("weight") - 1).alias("total"),
        F.max("farthest").alias("overall"),
    )
    # `farthest` is a distance to the leader. Paths from nodes closer to the leader wrap around the cycle.
    joined = skew_join(node_stats, cycle_stats, ["leader"], spread_by=["node"])
    with_running_max = (
        Timeline.of(joined, ["leader"], ["steps"])
        .max_before("nearer", col("farthest"))
        .rows()
    )
    return with_running_max.selectExpr(
        "node", "direct", "total", "greatest(overall, nearer + length) - steps AS depth"
    )


def _find_cycle_leaders(cycle_nodes: DataFrame) -> DataFrame:
    """Return each cycle node's `leader` (the smallest node in its cycle) and the number of `steps` to it."""
    state = cycle_nodes.selectExpr(
        "node", "parent AS jump", "node AS leader", "0L AS steps"
    )
    checkpoint = make_iteration_materializer(cycle_nodes.sparkSession)
    for iteration in count():
        state = checkpoint(
            _with_target(state, state, "jump", "leader", "steps").selectExpr(
                "node",
                "target.jump",
                "least(leader, target.leader) AS leader",
                f"IF(target.leader < leader, target.steps + {2**iteration}, steps) AS steps",
                "target.leader < leader AS improved",
            )
        )
        if state.filter("improved").isEmpty():
            return state.select("node", "leader", "steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected `edges` (a, b) to `root`, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star steps until convergence (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014). The number of edges never grows.
    """
    checkpoint = make_iteration_materializer(edges.sparkSession)
    edges = checkpoint(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        rewired = step(edges.select("node", "root"), lowest)
        edges = checkpoint(
            rewired.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
        if unchanged_steps == 2:
            return edges.select("node", "root")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's lowest neighbour, if lower."""
    joined = skew_join(
        edges,
        lowest.withColumnRenamed("node", "root"),
        ["root"],
        "left",
        spread_by=["node"],
    )
    return joined.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the lowest of those neighbours."""
    return skew_join(edges, lowest, ["node"], spread_by=["root"]).selectExpr(
        "IF(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )
