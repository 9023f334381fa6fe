"""Cluster near-duplicates into connected components. Each task reduces its edges to a forest, and Spark merges them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from gageledger.operators.graph import connected_components
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges (a, b) into a union-find forest in place. `roots[node]` is the smallest node in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to each `node`: the smallest `first_id` in its connected component over `edges` (a, b)."""
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialize(with_roots)
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(with_roots, component_ids, ["root"], spread_by=["node"])
