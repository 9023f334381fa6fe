"""Tests that compare the column functions with hand-computed values and Python's built-in parsers."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array, col, struct

from gageledger.functions.cells import cell_value, has_key_value, json_token
from gageledger.functions.dates import (
    parse_payload_date,
    parse_sheet_date,
    parse_short_year_date,
)
from gageledger.functions.readings import reading, reading_or_zero
from gageledger.functions.text import (
    exceeds_length,
    fingerprint,
    is_failed,
    trim_whitespace,
)
from gageledger.functions.trials import nominal_sort_key


def evaluate(spark, expression: Column, texts, kind: str | None = "text") -> dict:
    df = spark.createDataFrame(
        [(kind, text) for text in texts], "kind string, text string"
    )
    return dict(df.select("text", expression).collect())


def test_trim_whitespace_matches_python_strip(spark):
    texts = [f"{chr(code)}a b{chr(code)}" for code in range(0x3010)]
    assert evaluate(spark, trim_whitespace("text"), texts) == {
        text: text.strip() for text in texts
    }


def test_exceeds_length_counts_code_points_after_trimming(spark):
    expected = {
        None: False,
        "abc": False,
        "abcd": True,
        "🔧🔧🔧": False,
        "  abc ": False,
        "abc\u200b": True,
    }
    assert evaluate(spark, exceeds_length("text", 3), expected) == expected


def test_is_failed_ignores_only_ascii_case(spark):
    expected = {
        "FAILED": True,
        "fAiLeD": True,
        "faıled": False,
        "FAILED\n": False,
        " FAILED": False,
        None: False,
    }
    assert evaluate(spark, is_failed("text"), expected) == expected


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)],
        "x string, y string",
    )
    assert df.select(fingerprint("x", "y")).distinct().count() == 5


def test_readings_match_exact_decimal_arithmetic(spark):
    def parse_decimal(text: str) -> Decimal | None:
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
        ):
            return None
        value = Decimal(text.strip())
        in_range = value.copy_abs() < Decimal("99999.999995")
        return value.quantize(Decimal("0.00001"), ROUND_HALF_UP) if in_range else None

    rng = random.Random(0)
    texts = {
        "".join(rng.choices("0000594..eE+- d", k=rng.randint(0, 9)))
        for _ in range(5000)
    }
    texts |= {
        "0.000035",
        "-0.000035",
        "0.0000349999999999999999999",
        "99999.999995",
        "0e50",
        "1e-999999999",
    }
    texts |= {
        "1e999999999",
        "35000000e-12",
        "nan",
        "Infinity",
        "1f",
        "0x1p3",
        "1_0",
        "１",
        "\x011",
        "0" * 60 + "1",
    }
    assert evaluate(spark, reading(col("text")), texts) == {
        text: parse_decimal(text) for text in texts
    }


def test_only_blank_payload_readings_default_to_zero(spark):
    expected = {"": 0, " \t": 0, "1": 1, "x": None, None: None}
    assert evaluate(spark, reading_or_zero(col("text")), expected) == expected


def test_date_parsers_match_strptime(spark):
    def parse_date(text: str, *formats: str) -> date | None:
        for fmt in formats:
            try:
                return datetime.strptime(text.strip(), fmt).date()
            except ValueError:
                pass
        return None

    parts = [
        "0",
        "00",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "68",
        "69",
        "001",
        "0000",
        "0001",
        "1582",
        "1900",
        "2024",
    ]
    texts = [
        f" {a}{sep}{b}{sep}{c}\n"
        for a in parts
        for b in parts
        for c in parts
        for sep in "/-"
    ]
    texts += ["1/2-2026", "2026-01-02 10:00:00", "46183", ""]
    parsers = array(
        parse_sheet_date("text", col("kind")),
        parse_short_year_date("text"),
        parse_payload_date("text"),
    )
    assert evaluate(spark, parsers, texts) == {
        text: [
            parse_date(text, "%m/%d/%Y", "%Y-%m-%d", "%m-%d-%Y"),
            parse_date(text, "%m/%d/%y"),
            parse_date(text, "%m/%d/%Y"),
        ]
        for text in texts
    }


def test_datetime_cell_is_truncated_to_date(spark):
    expected = {
        "2026-03-04 23:59:59.999000": date(2026, 3, 4),
        "3/4/2026": None,
        "2026-02-30 00:00:00": None,
    }
    assert (
        evaluate(spark, parse_sheet_date("text", col("kind")), expected, "datetime")
        == expected
    )


def test_has_key_value_rejects_numeric_zero_but_accepts_string_zero(spark):
    has_key = has_key_value(col("text"), col("kind"))
    assert evaluate(spark, has_key, ["0", "-0.0", "10"], "float") == {
        "0": False,
        "-0.0": False,
        "10": True,
    }
    assert evaluate(spark, has_key, ["False", "True"], "bool") == {
        "False": False,
        "True": True,
    }
    assert evaluate(spark, has_key, ["0", " ", "", None], None) == {
        "0": True,
        " ": True,
        "": False,
        None: False,
    }


def test_json_serialization_preserves_cell_types(spark):
    cell = struct("kind", "text")
    assert evaluate(spark, json_token(cell), ["5e-05", "2.0"], "float") == {
        "5e-05": "5e-05",
        "2.0": "2.0",
    }
    assert evaluate(spark, json_token(cell), ["True"], "bool") == {"True": "true"}
    texts = {' ["a"] ': r'"[\"a\"]"', " ": "null", "1": '"1"'}
    assert evaluate(spark, json_token(cell), texts) == texts
    timestamps = {"2026-06-10 00:00:00": "2026-06-10T00:00:00"}
    assert evaluate(spark, cell_value(cell), timestamps, "datetime") == timestamps


def test_nominals_sort_by_exact_value_and_then_by_label(spark):
    long_decimal = "1." + "0" * 50
    expected = [
        "-10",
        "-4.55",
        "-4.5",
        "-4",
        "-.5",
        "-0",
        ".05",
        "+.5",
        f"{long_decimal}1",
        f"{long_decimal}2",
        "9.5",
        "010",
    ]
    expected += ["", "B", "a"]
    df = spark.createDataFrame([(text,) for text in sorted(expected)], "text string")
    assert [
        row.text for row in df.orderBy(nominal_sort_key(col("text"))).collect()
    ] == expected
