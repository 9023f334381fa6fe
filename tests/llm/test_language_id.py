"""Test language identification for held-out accuracy and agreement with exact kernel ridge regression."""

import zlib

import numpy as np
import pytest

from gageledger.llm import queries
from gageledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    sorted_tuples,
    table,
    with_clashing_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδε日本"}


def make_examples_df(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id long, text string, lang string", rows)
    )


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    generator = TextGenerator(1)
    languages = list(ALPHABETS) * rows_per_language
    return [
        (n, generator.words(30, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(40)
    invalid_rows = [(None, None, "dd"), (500, "123", "dd"), (501, "abc", None)]
    return fit_language_model(
        make_examples_df(spark, [*rows, *rows[:9], *invalid_rows]),
        examples_per_language=15,
        landmarks=18,
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
        left, right = (
            [
                {
                    f" {text} "[i : i + n]
                    for n in (1, 2, 3, 4)
                    for i in range(len(text) + 3 - n)
                }
                for text in texts
            ]
            for texts in (left_texts, right_texts)
        )
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
        )

    rows = make_labelled_rows(6)
    generator = TextGenerator(2)
    train_texts = [text for _, text, _ in rows]
    test_texts = [generator.words(8, "abcdefghijklαβ") for _ in range(20)]
    targets = np.array([[lang == label for label in ALPHABETS] for _, _, lang in rows])
    outputs = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(rows)), targets
    )
    predictions = identify_languages(
        make_documents_df(spark, enumerate(test_texts)),
        fit_language_model(make_examples_df(spark, rows)),
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        list(ALPHABETS)[index] for index in outputs.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        outputs.max(axis=1) / outputs.clip(0).sum(axis=1), abs=1e-4
    )


def test_handles_edge_cases(spark, model):
    rows = [*TextGenerator(3).odd_rows(), (1, "12 + 34 = 46 😀"), (2, "ЖЖЖ")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == list(ALPHABETS)
    assert sorted_tuples(
        (row.doc_id, row.text) for row in predictions
    ) == sorted_tuples(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_scores_end_of_long_text_and_drops_low_confidence_texts(spark, model):
    generator = TextGenerator(4)
    padded_text = "1 " * 400_000 + generator.words(30, ALPHABETS["cc"])
    mixed_text = " ".join(
        generator.words(30, alphabet) for alphabet in ALPHABETS.values()
    )
    docs = make_documents_df(spark, [(1, padded_text), (2, mixed_text), (3, None)])
    assert identify_languages(docs, model).first().lang_pred == "cc"
    assert (
        filter_by_language_score(docs, model, min_score=0.6).collect()
        == docs.limit(1).collect()
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(make_examples_df(spark, []))
    docs = make_documents_df(spark, [(1, "abc"), (2, "")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(make_examples_df(spark, make_labelled_rows(1)), landmarks=2)


def test_held_out_accuracy_on_sample(spark, sample_dataset, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    predictions = queries.language_id(spark, sample_dataset).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
