"""Test the pipeline stages on a synthetic corpus with one case per stage, and on edge-case rows."""

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from gageledger.runtime import materialize
from tests.llm.corpora import TextGenerator, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = TextGenerator(0).words(20)


@pytest.fixture
def dataset(spark, tmp_path) -> str:
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, dataset, plain_ids):
    generator = TextGenerator(1)
    bodies = [generator.words(80) for _ in range(8)]
    footer = generator.words(60)
    texts = dict(enumerate(f"{body}\n{footer}" for body in bodies))
    # Document 11 only becomes a duplicate of document 0 after document 0's footer is removed.
    texts |= {
        10: "404 ... 500",
        11: bodies[0],
        12: f"{generator.words(80)} {BENCHMARK_ITEM}",
    }
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{dataset}/documents.parquet")
    expected = dict(enumerate(bodies)) | {7: texts[7]}
    packed = run(spark, dataset).groupBy("doc_id").sum("length")
    assert dict(packed.collect()) == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in expected.items()
    }


def test_line_dedup_updates_n_chars(spark, dataset):
    rows = [(n, f"é{n}\n{'x' * 40}", None, None, 43) for n in range(5)]
    deduped = dict(STAGES)["line_dedup"](
        spark, table(spark, DOCUMENT_SCHEMA, rows), dataset
    )
    assert [row.n_chars for row in sorted(deduped.collect())] == [2, 2, 2, 2, 43]


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("language_id", 4),
        ("line_dedup", 0),
        ("simhash_dedup", 4),
        ("benchmark_decontamination", 0),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, dataset, name, lost):
    rows = [
        (doc_id, text, doc_id and "xx", None, None)
        for doc_id, text in TextGenerator(2).odd_rows()
    ]
    filtered_df = materialize(
        dict(STAGES)[name](
            spark, with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows)), dataset
        )
    )
    assert (
        filtered_df.columns == list(DOCUMENT_COLUMNS)
        and filtered_df.dtypes == table(spark, DOCUMENT_SCHEMA, []).dtypes
    )
    assert (
        set(map(tuple, filtered_df.collect())) <= set(rows)
        and filtered_df.count() == len(rows) - lost
    )


def test_final_stage_handles_edge_cases(spark, dataset):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in TextGenerator(2).odd_rows()
    ]
    packed = STAGES[-1][1](
        spark, with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows)), dataset
    )
    assert packed.filter("piece = 0").count() == len(rows)


def test_empty_input(spark, dataset):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{dataset}/documents.parquet")
    assert run(spark, dataset).collect() == []
