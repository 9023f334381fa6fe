"""Test sequence packing against reference tokenization and an exhaustive search of combinations."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gageledger.llm import queries
from gageledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_fullest_bin,
    pack_chunks,
    plan_bins,
)
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    sorted_tuples,
    table,
    with_clashing_columns,
)

LENGTHS = st.lists(st.integers(1, 30), min_size=1, max_size=9)


def expected_pieces(rows: list[tuple], tokenize, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 2], "<u4")
        bounds = pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        chunks += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(bounds)
        ]
    return chunks


def count_gapless_sequences(packed: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(LENGTHS)
def test_fullest_bin_is_optimal_among_combinations_with_longest_chunk(lengths):
    longest, *others = sorted(lengths, reverse=True)
    sums = (
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    )
    combination = find_fullest_bin(Counter(lengths), 30)
    assert combination <= Counter(lengths)
    assert sum(combination.elements()) == max(total for total in sums if total <= 30)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned = Counter()
    for combination, num_bins in plan_bins(counts, 30):
        assert sum(combination.elements()) <= 30
        assigned.update({length: n * num_bins for length, n in combination.items()})
    assert assigned == counts


def test_plan_uses_fewer_bins_than_greedy_longest_first():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    )


def test_edge_case_rows_round_trip_through_sequences(strained_spark, plain_ids):
    rows = [
        *TextGenerator(1).odd_rows(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
        *[(7, "same")] * 90,
    ]
    packed = pack_chunks(
        with_clashing_columns(
            chunk_documents(make_documents_df(strained_spark, rows), 64)
        ),
        64,
    )
    chunks = packed.collect()
    assert sorted_tuples(chunk[:5] for chunk in chunks) == sorted_tuples(
        expected_pieces(rows, plain_ids, 64)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(chunks, 64)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets and sequence.ids.startswith(
            chunk.ids, 4 * chunk.offset
        )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 1024"):
        pack_chunks(table(spark, "length long", [(length,)]))


def test_empty_input(spark):
    assert pack_chunks(chunk_documents(make_documents_df(spark, []))).collect() == []


def test_query_packs_sample_near_optimally(
    spark, sample_dataset, sample_documents, plain_ids
):
    packed = queries.best_fit_packing(spark, sample_dataset).collect()
    chunks = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], plain_ids, 1024
    )
    assert sorted_tuples(row[:5] for row in packed) == sorted_tuples(
        (*rest, zlib.crc32(ids)) for *rest, ids in chunks
    )
    min_sequences = math.ceil(sum(chunk.length for chunk in packed) / 1024)
    assert count_gapless_sequences(packed, 1024) <= 1.01 * min_sequences
