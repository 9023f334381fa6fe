"""Test suffix-array deduplication against a brute-force count of all substrings of a given length."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gageledger.llm import queries
from gageledger.llm.prefix_doubling import prefix_lengths
from gageledger.llm.repeat_sieve import chunk_texts
from gageledger.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import TextGenerator, make_documents_df, sorted_tuples


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    results = remove_repeats(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, length))


def make_test_rows() -> list[tuple]:
    generator = TextGenerator(1)
    base_text = generator.words(300)
    affix = generator.words(80)
    texts = [
        base_text,
        base_text,
        *(generator.retouched(base_text, 6) for _ in range(5)),
        "a" * 200,
        "b" * 201,
        "xyz" * 150,
        "é" * 300,
    ]
    for length in (199, 200, 201, 260):
        passage = generator.words(80, "abcdefgh")[:length]
        texts += [
            f"{generator.words(20)}<{passage}>{generator.words(20)}",
            f"[{passage}]",
            passage,
        ]
    texts += [
        f"{affix}|{generator.words(9)}|{affix}",
        (full_text := generator.words(45, "klmnop"))[:150],
        full_text[150:],
        full_text,
    ]
    return [*enumerate(texts), *generator.odd_rows()]


@pytest.mark.parametrize("sieves", [(128, 12), ()], ids=["sieved", "doubling alone"])
def test_repeated_substrings_and_edge_cases_match_brute_force(spark, sieves):
    assert_matches_brute_force(spark, make_test_rows(), 200, sieves=sieves)


@pytest.mark.parametrize(
    ("length", "seed_bytes", "sieves"),
    [(13, 1, (4,)), (14, 4, (128, 6, 1)), (2, 25, ())],
)
def test_dense_repeats_over_binary_alphabet(spark, length, seed_bytes, sieves):
    generator = TextGenerator(length)
    rows = [
        (n, "".join(generator.choices("ab", k=generator.randrange(80))))
        for n in range(50)
    ]
    assert_matches_brute_force(
        spark, rows, length, seed_bytes=seed_bytes, sieves=sieves
    )


@pytest.mark.parametrize("sieves", [(24,), ()], ids=["hot anchors", "hot rank pairs"])
def test_splitting_skewed_keys_preserves_result(strained_spark, sieves):
    generator = TextGenerator(2)
    rows = [
        (
            n,
            f"{generator.words(1)}{'=' * generator.randint(25, 70)}{generator.words(1)}",
        )
        for n in range(200)
    ]
    assert_matches_brute_force(strained_spark, rows, 40, seed_bytes=5, sieves=sieves)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_prefix_lengths_double_up_to_threshold():
    assert prefix_lengths(200, 25) == [25, 50, 100, 200]
    assert prefix_lengths(13, 1) == [1, 2, 4, 7, 13]


@given(
    st.lists(st.none() | st.text("ab", max_size=60).map(str.encode), max_size=5),
    st.integers(1, 12),
)
def test_every_window_belongs_to_exactly_one_chunk(texts, stride):
    for text, chunks in zip(
        texts,
        chunk_texts(pa.array(texts, pa.binary()), 20, stride).to_pylist(),
        strict=True,
    ):
        window_starts = [
            chunk["offset"] + shift
            for chunk in chunks
            for shift in range(chunk["length"] - 19)
        ]
        assert window_starts == list(range(len(text or b"") - 19))


def test_query_matches_brute_force_on_sample(spark, sample_dataset, sample_documents):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            [(doc["doc_id"], doc["text"]) for doc in sample_documents], 200
        )
    ]
    assert sorted_tuples(
        queries.suffix_dedup(spark, sample_dataset).collect()
    ) == sorted_tuples(expected)
