"""Test that operators that number or rank rows give the same results when every write task fails once and is retried."""

from gageledger.llm.packing import pack_chunks
from tests.llm.corpora import TextGenerator, sorted_tuples, table
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_suffix_dedup import assert_matches_brute_force


def test_suffix_ranking_tolerates_task_retries(unreliable_spark):
    generator = TextGenerator(1)
    base_text = generator.words(60)
    assert_matches_brute_force(
        unreliable_spark,
        [(n, generator.retouched(base_text, 9)) for n in range(6)],
        40,
        seed_bytes=10,
    )


def test_sequence_packing_tolerates_task_retries(unreliable_spark):
    rows = [(doc_id, 1 + doc_id**2 % 50) for doc_id in range(500)]
    packed = pack_chunks(
        table(unreliable_spark, "doc_id long, length long", rows), 50
    ).collect()
    assert sorted_tuples(chunk[:2] for chunk in packed) == sorted_tuples(rows)
    assert count_gapless_sequences(packed, 50) == 1 + max(
        chunk.sequence_id for chunk in packed
    )
