"""Test SimHash clustering against brute-force pairwise fingerprint comparison."""

import re

import numpy as np
import pytest
import xxhash

from gageledger.llm import queries
from gageledger.llm.simhash import (
    drop_near_duplicates,
    cluster_by_simhash,
    find_spanning_edges,
)
from tests.llm.components import min_reachable_ids
from tests.llm.corpora import TextGenerator, make_documents_df, sorted_tuples, table


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_reachable_ids(ids, within_hamming_distance(fingerprints, 3)),
        )
    )


def make_test_rows() -> list[tuple]:
    generator = TextGenerator(1)
    base_text = generator.words(400)
    texts = [
        *[base_text] * 30,
        *(generator.retouched(base_text, n % 4) for n in range(60)),
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        "a b c d",
    ]
    return [*enumerate(texts), *generator.odd_rows()]


@pytest.mark.parametrize(
    ("session", "tile_rows"), [("spark", 2048), ("strained_spark", 4)]
)
def test_near_duplicates_and_edge_cases_match_brute_force(request, session, tile_rows):
    clusters = cluster_by_simhash(
        make_documents_df(request.getfixturevalue(session), make_test_rows()),
        tile_rows=tile_rows,
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in clusters
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(make_test_rows()))


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 2048), (1, 2048), (3, 2048), (3, 2), (6, 2048)]
)
def test_spanning_edges_preserve_components_for_random_bit_flips(
    spark, distance, tile_rows
):
    generator = TextGenerator(distance)
    fingerprints = set()
    for _ in range(300):
        fingerprint = generator.getrandbits(64)
        for _ in range(4):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in generator.sample(
                    range(64), distance + generator.randint(0, 1)
                )
            )
    fingerprints = sorted(fingerprints)
    nodes = table(
        spark,
        "node long",
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in find_spanning_edges(nodes, distance, tile_rows).collect():
        adjacency[fingerprints.index(a % 2**64), fingerprints.index(b % 2**64)] = True
    assert min_reachable_ids(
        fingerprints, adjacency | adjacency.T
    ) == min_reachable_ids(
        fingerprints, within_hamming_distance(fingerprints, distance)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = make_documents_df(spark, make_test_rows())
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in brute_force(make_test_rows())
        if doc_id == component
    }
    assert sorted_tuples(
        (row.doc_id, simhash(row.text)) for row in deduped.collect()
    ) == sorted_tuples(representatives)


def test_empty_input(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dataset, sample_documents):
    clusters = brute_force([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in clusters
    ]
    assert sorted_tuples(
        queries.simhash_dedup(spark, sample_dataset).collect()
    ) == sorted_tuples(expected)
