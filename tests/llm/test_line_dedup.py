"""Test line deduplication against a brute-force count of all lines."""

import re
from collections import defaultdict

import duckdb
import pytest

from gageledger.llm import queries
from gageledger.llm.columns import ASCII_SPACE
from gageledger.llm.line_dedup import dedup_lines, drop_frequent_lines, hash_lines
from gageledger.llm.line_index import LineIndex
from tests.comparing import assert_same_table
from tests.llm.corpora import TextGenerator, make_documents_df, sorted_tuples

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows: list[tuple], min_docs: int = 5) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(ASCII_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    retained_doc_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_doc_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted_tuples(results)


def make_test_rows() -> list[tuple]:
    generator = TextGenerator(1)
    footer = "This footer is long enough to count as boilerplate"
    shared_lines = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        *(generator.words(10) for _ in range(40)),
    ]
    footer_variants = [footer, footer.upper(), f" \t{footer}\r", f"\u00a0{footer}"]
    rows = [
        (
            n,
            "\n".join(
                [
                    *generator.choices(shared_lines, k=4),
                    *generator.choices(footer_variants, k=2),
                ]
            ),
        )
        for n in range(60)
    ]
    return [
        *rows,
        rows[0],
        (None, footer),
        (60, footer),
        (61, f"{footer}\n{footer}\n"),
        *generator.odd_rows(),
    ]


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("strained_spark", 4)])
def test_duplicate_lines_and_edge_cases_match_brute_force(request, session, batches):
    docs = make_documents_df(request.getfixturevalue(session), make_test_rows())
    deduped = dedup_lines(docs, batches=batches)
    assert deduped.columns == [*docs.columns, "n_dropped"]
    assert sorted_tuples(deduped.select(*RESULT_COLUMNS).collect()) == brute_force(
        make_test_rows()
    )


def test_document_text_is_not_rehashed_per_line(spark):
    text = "\n".join(f"{number:040}" for number in range(200_000))
    lines = hash_lines(make_documents_df(spark, [(1, text)]).repartition(1))
    assert lines.filter("doc.text_hash != 0").count() == 200_000
    post_explode_plan, _ = (
        lines._jdf.queryExecution().optimizedPlan().toString().split("Generate")
    )
    assert "xxhash64" not in post_explode_plan


def test_index_supports_reopen_compaction_and_idempotent_replay(spark, tmp_path):
    rows = make_test_rows()[:60]
    index_dir = str(tmp_path / "an index's folder")
    levels = []
    for batch in range(5):
        lines = hash_lines(make_documents_df(spark, rows[batch::5]))
        LineIndex(spark, index_dir, fan_in=2).add(lines, batch)
        index = LineIndex(spark, index_dir, fan_in=2)
        index.add(lines, batch)
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    docs = make_documents_df(spark, rows)
    deduped = drop_frequent_lines(docs, hash_lines(docs), index)
    assert sorted_tuples(deduped.select(*RESULT_COLUMNS).collect()) == brute_force(rows)
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="stops counting at 5"):
        LineIndex(spark, index_dir, min_docs=6)


def test_batch_skips_lines_already_resolved_by_existing_runs(spark, tmp_path):
    old_line, new_line = "o" * 40, "n" * 40
    index = LineIndex(spark, str(tmp_path), min_docs=1)
    index.add(hash_lines(make_documents_df(spark, [(2, old_line)])), 0)
    index.add(hash_lines(make_documents_df(spark, [(1, f"{old_line}\n{new_line}")])), 1)
    assert spark.read.parquet(str(tmp_path / "runs" / index.runs[1].name)).count() == 1


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dataset):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dataset}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(queries.line_dedup(spark, sample_dataset).toArrow(), expected)
