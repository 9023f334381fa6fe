"""Test decontamination on injected synthetic questions and against a substring search for whole benchmark items."""

import pyarrow.parquet as pq
import pytest

from gageledger.llm import queries
from gageledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    sorted_tuples,
    table,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{} carries {} {} of rice and {} carries {} {} of beans, so how much more does {} carry than {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "kg", "Ann", 5, "kg", "Tom", "Ann"
)
RIDE_TEMPLATE = "{} rides home at {} {} and wonders when {} will be there."
ESSAY = TextGenerator(1).words(40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, ESSAY),
    (3, "Name the longest river of Freedonia."),
    (4, "What is 12 + 34 * 5 - 6 / 7 + 8 - 9?"),
    (5, None),
    (6, ""),
    (7, "Yes sir"),
    (None, "an item without any id"),
    (8, RIDE_TEMPLATE.format("Jean Luc Moreau", "twenty-five", "km/h", "Jean")),
    (9, "What is the capital of Freedonia?"),
]
# Text -> expected matches, as (item_id, coverage, reparameterised).
CASES = {
    ORIGINAL_QUESTION: [(1, 1.0, False)],
    ORIGINAL_QUESTION.lower(): [(1, 1.0, False)],
    ORIGINAL_QUESTION.upper().replace(" ", "\n  "): [(1, 1.0, False)],
    QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "pounds", "Raj", "seven", "pounds", "Zoë", "Raj"
    ): [(1, 1.0, True)],
    QUESTION_TEMPLATE.format("Zoë", 3, "pounds", "Raj", 3, "liters", "Kim", "Lee"): [],
    QUESTION_TEMPLATE.format("Zoë", 9, "kg", "Raj", 4, "kg", "Raj", "Zoë"): [],
    QUESTION_TEMPLATE.format(
        "Mary Lou", "twenty-one", "kg", "Raj Rao", "twenty-two", "kg", "Mary", "Raj"
    ): [(1, 1.0, True)],
    QUESTION_TEMPLATE.format(
        "Mary Lou", "3 million", "kg", "Raj Rao", 4, "kg", "Raj Rao", "Mary Lou"
    ): [],
    f"Question {ORIGINAL_QUESTION} Answer": [(1, 1.0, False)],
    RIDE_TEMPLATE.format("Jean Luc Moreau", "twenty-five", "km/h", "Jean"): [
        (8, 1.0, False)
    ],
    RIDE_TEMPLATE.format("Kim", 9, "mph", "Kim"): [(8, 1.0, True)],
    ORIGINAL_QUESTION.replace("carries", "sells").replace("carry", "sell"): [],
    ESSAY.upper(): [(2, 1.0, False)],
    ESSAY.title(): [(2, 1.0, False)],
    ORIGINAL_QUESTION.title(): [(1, 1.0, False)],
    "What is the Capital of Freedonia?": [(9, 1.0, False)],
    "What Is The Meaning Of Life?": [],
    " ".join(ESSAY.split()[5:18]): [(2, 13 / 40, False)],
    " ".join(ESSAY.split()[5:17]): [],
    f"{ESSAY} {ORIGINAL_QUESTION} {ESSAY}": [(1, 1.0, False), (2, 1.0, False)],
    "Name the longest river of Sylvania.": [(3, 1.0, True)],
    "What is 12 + 34 * 5 - 6 / 7 + 8 - 9?": [(4, 1.0, False)],
    "What is 1 2 3 4 5 6 7?": [],
    "Yes sir": [],
    "an item without any id": [(None, 1.0, False)],
}


def make_test_rows() -> list[tuple]:
    generator = TextGenerator(2)
    case_rows = [
        (n, f"{generator.words(30)}\n{text}\n{generator.words(30)}")
        for n, text in enumerate(CASES)
    ]
    return [
        *case_rows,
        case_rows[0],
        (None, ESSAY),
        (100, f"{generator.words(30_000)} {ESSAY}"),
        *generator.odd_rows(),
    ]


def expected_matches() -> list[list]:
    return [
        *CASES.values(),
        CASES[ORIGINAL_QUESTION],
        *[[(2, 1.0, False)]] * 2,
        *[[]] * len(TextGenerator().odd_rows()),
    ]


@pytest.mark.parametrize(
    ("session", "broadcast_bytes"), [("spark", 2**27), ("strained_spark", 0)]
)
def test_finds_injected_items_and_handles_edge_cases(request, session, broadcast_bytes):
    spark = request.getfixturevalue(session)
    benchmark = with_clashing_columns(
        table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )
    results = find_contamination(
        make_documents_df(spark, make_test_rows()),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    ).collect()
    expected = [
        (doc_id, bool(matches), matches)
        for (doc_id, _), matches in zip(make_test_rows(), expected_matches())
    ]
    actual = [
        (row.doc_id, row.contaminated, list(map(tuple, row.matches))) for row in results
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_finds_passage_at_every_offset_and_at_both_ends(spark):
    generator = TextGenerator(3)
    passage = " ".join(ESSAY.split()[5:18])
    texts = [
        f"{generator.words(before)} {passage} {generator.words(after)}"
        for before in range(9)
        for after in range(5)
    ]
    benchmark = table(spark, "item_id long, text string", [(2, ESSAY)])
    results = find_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark
    ).collect()
    assert [list(map(tuple, row.matches)) for row in results] == [
        [(2, 13 / 40, False)]
    ] * len(texts)


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [
        row for row, matches in zip(make_test_rows(), expected_matches()) if not matches
    ]
    filtered_df = drop_contaminated(
        make_documents_df(spark, make_test_rows()),
        table(spark, "item_id long, text string", BENCHMARK_ITEMS),
    )
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(
        make_documents_df(spark, clean_rows).collect()
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_input_has_no_matches(spark, rows, items):
    results = find_contamination(
        make_documents_df(spark, rows), table(spark, "item_id long, text string", items)
    ).collect()
    assert [row.contaminated for row in results] == [False] * len(rows)


def test_query_finds_benchmark_items_in_sample(spark, sample_dataset, sample_documents):
    items = pq.read_table(f"{sample_dataset}/benchmark.parquet").to_pylist()
    results = {
        row.doc_id: row
        for row in queries.benchmark_decontamination(spark, sample_dataset).collect()
    }
    assert len(results) == len(sample_documents) and any(
        row.contaminated for row in results.values()
    )
    for doc in sample_documents:
        row, words = results[doc["doc_id"]], set(doc["text"].split())
        exact_match_ids = {
            item["item_id"] for item in items if item["text"] in doc["text"]
        }
        near_match_ids = {
            item["item_id"]
            for item in items
            if len(set(item["text"].split()) - words) <= 3
        }
        assert exact_match_ids <= set(
            row.item_ids
        ) <= near_match_ids and row.contaminated == bool(row.item_ids)
