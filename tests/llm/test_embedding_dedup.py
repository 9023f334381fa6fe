"""Test embedding clustering against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from gageledger.llm import queries
from gageledger.llm.embedding_dedup import (
    cluster_embeddings,
    compute_principal_axes,
    prune_candidate_pairs,
)
from tests.llm.components import min_reachable_ids
from tests.llm.corpora import sorted_tuples, table, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for (a, left), (b, right) in combinations(unit_vectors.items(), 2):
        adjacency[a, b] = adjacency[b, a] = (
            rows[a][2] == rows[b][2]
            and len(left) == len(right)
            and left @ right >= threshold
        )
    ids = [row[0] for row in rows]
    clusters = zip(
        ids, adjacency.sum(axis=1).tolist(), min_reachable_ids(ids, adjacency)
    )
    return sorted_tuples(
        (vec_id, degree, component, vec_id == component)
        for vec_id, degree, component in clusters
    )


def make_test_rows(dimensions: int) -> list[tuple]:
    """Build random walks with steps near the similarity threshold, duplicates, and vectors that cannot match."""
    rng, vectors = np.random.default_rng(1), []
    for _ in range(20):
        start = rng.normal(size=dimensions)
        steps = 0.2 * rng.normal(size=(10, dimensions))
        vectors += (start + steps.cumsum(axis=0)).tolist()
    first = vectors[0]
    vectors += [first] * 80 + [
        [value * scale for value in first] for scale in (1e200, 1e-200, -1)
    ]
    vectors += [
        [*first[:-1], last] for last in (None, math.nan, math.inf, -math.inf)
    ] * 2
    vectors += [None, [], [0.0] * dimensions, first[:-1], [*first, 0.0], [1.0]] * 2
    rows = [
        (vec_id, vector, int(vec_id % 50 == 7)) for vec_id, vector in enumerate(vectors)
    ]
    return [
        *rows,
        rows[15],
        (900, first, None),
        (901, first, None),
        (None, first, 0),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("session", "dimensions", "block_rows"),
    [("spark", 200, 2048), ("strained_spark", 24, 40), ("spark", 3, 16)],
)
def test_synthetic_clusters_and_edge_cases_match_brute_force(
    request, session, dimensions, block_rows
):
    rows = make_test_rows(dimensions)
    vectors = with_clashing_columns(
        table(request.getfixturevalue(session), EMBEDDING_SCHEMA, rows)
    )
    assert sorted_tuples(
        cluster_embeddings(vectors, block_rows=block_rows).collect()
    ) == brute_force(rows)


def test_label_spanning_many_blocks_preserves_all_edges(strained_spark):
    vectors = np.random.default_rng(4).normal(size=(240, 3)).tolist()
    rows = [
        (vec_id, vector, max(vec_id % 12, 8)) for vec_id, vector in enumerate(vectors)
    ]
    clusters = cluster_embeddings(
        table(strained_spark, EMBEDDING_SCHEMA, rows), block_rows=2
    )
    assert sorted_tuples(clusters.collect()) == brute_force(rows)


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3)) * [1, 9, 3]
    axes = compute_principal_axes(
        table(spark, "vector array<double>", zip(vectors.tolist()))
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_pruning_keeps_only_the_similar_pair():
    unit_vectors = np.random.default_rng(3).normal(size=(200, 64))
    unit_vectors[150] = unit_vectors[50]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    leading_dims = unit_vectors[:, :32]
    residual_norms = np.sqrt(1 - np.cumsum(leading_dims**2, axis=1))
    rows, columns, _ = prune_candidate_pairs(
        leading_dims,
        residual_norms,
        np.arange(100),
        np.arange(100, 200),
        np.ones((100, 100), bool),
        0.98,
    )
    assert (rows.tolist(), columns.tolist()) == ([50], [150])


def test_empty_input(spark):
    assert cluster_embeddings(table(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dataset):
    embeddings = pq.read_table(
        f"{sample_dataset}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows = [tuple(row.values()) for row in embeddings.to_pylist()]
    assert sorted_tuples(
        queries.embedding_dedup(spark, sample_dataset).collect()
    ) == brute_force(rows)
