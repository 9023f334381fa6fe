"""Exact near-deduplication of embeddings by PCA-ordered, tiled comparison.

After rotation onto their principal axes, unit vectors have most of their norm in the leading
dimensions. The dot product of two vectors' prefixes, plus the product of their suffix norms, is an
upper bound on their cosine similarity, so most pairs are pruned after a few dimensions.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from gageledger.llm.clusters import union_components, with_component_ids
from gageledger.operators.ordered import Timeline, number_rows
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, releasing_shuffles, shuffle_partitions

# Prefix lengths at which the upper bound is checked. Pairs that pass the last check are compared in full.
_PRUNING_DIMENSIONS = (0, 8, 16, 32, 64, 128)
_ROWS_PER_STRIP = 256
# Slack added to the bounds so that rounding error in the rotation cannot prune a true match.
_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, *, block_rows: int = 2048
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity (double precision) is at least `threshold`.

    Returns per row: `vec_id`, `n_links` (number of other rows directly linked), `component_id` (the
    smallest id in its connected component) and `kept` (whether the row has that id). Identical vectors
    are deduplicated first. The distinct vectors are sorted along the first principal axis into blocks
    of `block_rows`, and each pair of blocks is compared in a task unless their distance on that axis
    rules out a match. Without such pruning, the work is quadratic in the rows per label, although task
    size stays fixed, so labels should be fine-grained clusters.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are never linked. Rows with null or duplicate ids
    are processed normally, and a component with only null ids has a null `component_id`. Other columns
    are ignored. Empty input yields empty output.
    """
    if not 0 < threshold <= 1 or block_rows < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and block_rows positive"
        )
    keyed_vectors = _with_vector_keys(vectors)
    with releasing_shuffles(vectors.sparkSession):
        grouped_vectors = keyed_vectors.filter("key IS NOT NULL").groupBy(
            "key", "group", "vector"
        )
        distinct_vectors = materialize(
            grouped_vectors.agg(
                count("*").alias("weight"), F.min("vec_id").alias("first_id")
            )
        )
        axes = compute_principal_axes(distinct_vectors)
        nodes = _assign_blocks(distinct_vectors, axes, block_rows)
        tile_links = materialize(_compare_blocks(nodes, axes, threshold))
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_with_counts = nodes.join(link_counts, "node", "left").selectExpr(
            "node", "key", "first_id", "weight - 1 + zeroifnull(links) AS n_links"
        )
        components = with_component_ids(
            nodes_with_counts, tile_links.selectExpr("node AS a", "root AS b")
        )
        clustered = skew_join(
            keyed_vectors.select("vec_id", "key"),
            components,
            ["key"],
            "left",
            spread_by=["vec_id"],
        )
    return clustered.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", expr("vec_id <=> component_id"))


def _with_vector_keys(vectors: DataFrame) -> DataFrame:
    """Add each `vector`'s comparison `group` and a 128-bit hash `key` of both (null for rows that cannot link)."""
    df = vectors.select(
        "vec_id", "label", col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    key = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    return df.withColumns(
        {"group": xxhash64("label", size("vector")), "key": when(is_valid, key)}
    )


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows, zero-padded to at least `dimensions` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_principal_axes(df: DataFrame) -> np.ndarray:
    """Return, as columns, the top eigenvectors of the second-moment matrix of `vector`s of the most common length."""
    dimensions = df.agg(mode(size("vector"), deterministic=True)).first()[0] or 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["vector"], dimensions)
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "moment": total.flat[cells]})

    vectors = df.filter(size("vector") == dimensions).select("vector")
    sums = (
        vectors.mapInArrow(sum_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((dimensions, dimensions))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return (
        np.linalg.eigh(moments)
        .eigenvectors[:, ::-1][:, : _PRUNING_DIMENSIONS[-1]]
        .copy()
    )


def _assign_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, block_rows: int
) -> DataFrame:
    """Assign `node` and `block` numbers, ordered by group and `lead` (the projection onto the first axis)."""
    first_axis = axes[:, 0]

    @arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _normalize_vectors(vectors, len(first_axis))[:, : len(first_axis)]
            @ first_axis
        )

    nodes, _ = number_rows(
        distinct_vectors.withColumn("lead", project("vector")).orderBy(
            "group", "lead", "key"
        ),
        "node",
    )
    return nodes.withColumn("block", expr(f"(node - 1) DIV {block_rows}"))


def _find_candidate_tiles(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs (`first` <= `second`) that may contain a link.

    Blocks are sorted, so a block's candidates extend to the last block that starts within the maximum
    match distance of its end. A single sweep along the axis finds that block, so no task has to
    cross join all of a label's blocks.
    """
    max_distance = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    sort_key = struct("group", "lead")
    blocks = nodes.groupBy("block").agg(
        F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
    )
    start_event = struct("low.group", "low.lead", lit(False).alias("closes"))
    end_event = struct(
        "high.group",
        (col("high.lead") + max_distance).alias("lead"),
        lit(True).alias("closes"),
    )
    events = materialize(blocks.select("block", inline(array(start_event, end_event))))
    swept_events = (
        Timeline.of(events, ["group"], ["lead", "closes", "block"])
        .max_before("last", col("block"))
        .rows()
    )
    return (
        swept_events.filter("closes")
        .repartition(shuffle_partitions(nodes.sparkSession), "block")
        .selectExpr(
            "block AS first",
            "explode(sequence(block, greatest(block, last))) AS second",
        )
    )


def _compare_blocks(nodes: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Return, per tile and linked `node`, the number of rows it `links` to and its union-find `root` in that tile."""

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, key[0].as_py(), key[1].as_py(), axes, threshold)

    tile_blocks = _find_candidate_tiles(nodes, threshold).withColumn(
        "block", explode(array_distinct(array("first", "second")))
    )
    tile_nodes = nodes.select("block", "node", "group", "weight", "vector").join(
        tile_blocks, "block"
    )
    return tile_nodes.groupBy("first", "second").applyInArrow(
        compare, "node long, links long, root long"
    )


def _compare_tile(
    tile: pa.Table,
    first_block: int,
    second_block: int,
    axes: np.ndarray,
    threshold: float,
) -> pa.Table:
    nodes, blocks, groups, weights = (
        tile[name].to_numpy() for name in ("node", "block", "group", "weight")
    )
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks(), len(axes))
    rotated = unit_vectors[:, : len(axes)] @ axes
    suffix_norms = np.sqrt(np.maximum(1 - np.cumsum(rotated**2, axis=1), 0))
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    left = np.flatnonzero(blocks == first_block)
    right = np.flatnonzero(blocks == second_block)
    for start in range(0, len(left), _ROWS_PER_STRIP):
        strip = left[start : start + _ROWS_PER_STRIP]
        candidate_mask = (groups[strip, None] == groups[right]) & (
            nodes[strip, None] < nodes[right]
        )
        rows, columns, candidate_mask = prune_candidate_pairs(
            rotated, suffix_norms, strip, right, candidate_mask, threshold
        )
        match_rows, match_columns = np.nonzero(
            candidate_mask & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
        )
        a, b = rows[match_rows], columns[match_columns]
        np.add.at(link_counts, a, weights[b])
        np.add.at(link_counts, b, weights[a])
        union_components(roots, a, b)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def prune_candidate_pairs(
    rotated: np.ndarray,
    suffix_norms: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune `candidate_mask` to the rows and columns in which a cosine similarity can still reach `threshold`."""
    products = np.zeros(candidate_mask.shape)
    for low, high in pairwise(
        sorted({min(stop, rotated.shape[1]) for stop in _PRUNING_DIMENSIONS})
    ):
        products += rotated[rows, low:high] @ rotated[columns, low:high].T
        residuals = np.outer(
            suffix_norms[rows, high - 1], suffix_norms[columns, high - 1]
        )
        candidate_mask = candidate_mask & (
            products + residuals >= threshold - _TOLERANCE
        )
        active_rows = candidate_mask.any(axis=1)
        active_columns = candidate_mask.any(axis=0)
        active = np.ix_(active_rows, active_columns)
        rows = rows[active_rows]
        columns = columns[active_columns]
        products = products[active]
        candidate_mask = candidate_mask[active]
        if not candidate_mask.size:
            break
    return rows, columns, candidate_mask
