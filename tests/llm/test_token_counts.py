"""Test per-word encoding and incremental token counts against full-text encoding."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from gageledger.llm.token_counts import count_tokens, with_edits
from gageledger.llm.tokenizing import WORD_START, Encoder, broadcast_tokenizer
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    sorted_tuples,
    table,
    with_clashing_columns,
)

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000'sté日😀1.«",
    " ",
    " ",
    "  ",
    "'ll",
    "the",
    " and",
    "<|endoftext|>",
]
EDITED_DOCUMENT_SCHEMA = "doc_id long, text string, changes array<struct<start: long, length: long, replacement: string>>"
EDIT_LOG_SCHEMA = "doc_id long, seq long, start long, length long, replacement string"


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode_words(pa.array(["skipped", *texts], pa.string())[1:])
    ids, bounds = encoded.ids()
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(plain_ids, texts)
    )
    assert len(encoded.entries) == sum(
        1 + len(WORD_START.findall(text, 1)) for text in texts if text
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_counts_after_random_edits_match_full_reencoding(spark, plain_ids):
    generator = TextGenerator(1)
    rows = []
    expected = []
    for doc_id in range(400):
        original = text = "".join(
            generator.choices(TEXT_FRAGMENTS, k=generator.choice([0, 5, 200, 900]))
        )
        edits = []
        for _ in range(generator.randrange(30)):
            start = generator.randint(0, len(text))
            length = generator.choice([0, 0, 1, 2, 150])
            replacement = "".join(
                generator.choices(TEXT_FRAGMENTS, k=generator.choice([0, 1, 1, 2, 250]))
            )
            text = text[:start] + replacement + text[start + length :]
            edits.append((start, length, replacement))
        rows.append((doc_id, original, edits))
        expected.append((doc_id, text, len(plain_ids(original)), len(plain_ids(text))))
    counts_df = count_tokens(
        table(spark, EDITED_DOCUMENT_SCHEMA, rows), edits="changes"
    ).drop("token_tree", "reencoded_chars")
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(expected)


def test_invalid_edits_are_clamped_or_skipped(spark):
    cases = {
        "abc": [None, (None, 1, "x"), (1, -5, None)],
        "xc": [(-2, 4, "x")],
        "abcx": [(99, 99, "x")],
        "axbc": [(1, None, "x")],
        "": [(0, 2**62, None)],
    }
    docs = with_clashing_columns(
        table(
            spark,
            EDITED_DOCUMENT_SCHEMA,
            [(1, "abc", edits) for edits in cases.values()],
        )
    )
    assert [row.text for row in count_tokens(docs, edits="changes").collect()] == list(
        cases
    )


def test_stored_trees_limit_reencoding_to_edited_regions(spark, plain_ids, tmp_path):
    rows = TextGenerator(2).odd_rows()
    count_tokens(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "counted")
    )
    second_edit = (9004, 2, 100_001, 1, "")
    first_edit = (9004, 1, 100_000, 0, " a new part")
    edit_log = table(
        spark,
        EDIT_LOG_SCHEMA,
        [
            second_edit,
            first_edit,
            first_edit,
            (None, 1, 0, 0, "x"),
            (404, 1, 0, 0, "x"),
        ],
    )
    docs_with_edits = with_edits(
        spark.read.parquet(str(tmp_path / "counted")), edit_log
    )
    results = count_tokens(docs_with_edits, edits="edits", trees="token_tree").collect()
    expected = [
        (n, f"{text[:100_000]}  new part{text[100_000:]}" if n == 9004 else text or "")
        for n, text in rows
    ]
    assert sorted_tuples((row.doc_id, row.text) for row in results) == sorted_tuples(
        expected
    )
    assert all(row.n_tokens == len(plain_ids(row.text)) for row in results)
    assert 0 < sum(row.reencoded_chars for row in results) < 600


def test_partition_exceeding_dictionary_capacity_with_some_stored_trees(
    spark, plain_ids
):
    generator = TextGenerator(3)
    sentences = [f" {generator.words(100)}" for _ in range(40)]
    docs = make_documents_df(
        spark, enumerate(sentence * 200 for sentence in sentences)
    ).coalesce(1)
    partial_trees_df = count_tokens(docs).withColumn(
        "token_tree", expr("IF(doc_id % 3 = 0, token_tree, NULL)")
    )
    counts = (
        count_tokens(partial_trees_df, trees="token_tree").select("n_tokens").collect()
    )
    assert counts == [(200 * len(plain_ids(sentence)),) for sentence in sentences]


def test_stale_token_tree_raises(spark):
    stale_df = count_tokens(make_documents_df(spark, [(1, "one text")])).withColumn(
        "text", lit("another text")
    )
    with pytest.raises(PythonException, match="belongs to another text"):
        count_tokens(stale_df, trees="token_tree").collect()


def test_empty_input(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
