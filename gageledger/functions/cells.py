"""Column expressions for sheet cells, each with a `kind` (text, int, float, bool or datetime) and a `text` value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    regexp_replace,
    to_json,
    when,
)

from gageledger.functions.text import blank_to_null

_ZERO = r"\A[+-]?(?:0+\.?0*|\.0+)(?:[eE][+-]?\d+)?\z"
_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def has_key_value(text: Column, kind: Column) -> Column:
    """Return True unless the cell is null, '', numeric zero or boolean False. Never returns null.

    The string "0" and whitespace-only strings count as keys.
    """
    return (
        when(text.isNull() | (text == ""), False)
        .when(kind.isin("int", "float"), ~text.rlike(_ZERO))
        .when(kind == "bool", text != "False")
        .otherwise(True)
    )


def numeric_text(cell: Column) -> Column:
    """Return the cell's text for numeric parsing, mapping booleans to 1 or 0."""
    text = cell["text"]
    return when(
        cell["kind"] == "bool", when(text == "True", "1").otherwise("0")
    ).otherwise(text)


def cell_value(cell: Column) -> Column:
    """Return the cell's trimmed text, or null if blank. Datetimes are formatted as ISO 8601."""
    text = blank_to_null(cell["text"])
    iso_datetime = regexp_replace(text, r"\A(\d{4}-\d\d-\d\d) ", "$1T")
    return when(cell["kind"] == "datetime", iso_datetime).otherwise(text)


def json_string(text: Column) -> Column:
    """Encode text as a JSON string, or as the token `null` for null input."""
    return btrim(to_json(array(text)), lit("[]"))


def json_token(cell: Column) -> Column:
    """Serialize a cell as a JSON value of the matching type. Numbers keep their original digits."""
    kind, text = cell["kind"], cell["text"]
    return (
        when(kind.isin("int", "float") & text.rlike(_JSON_NUMBER), text)
        .when((kind == "bool") & text.isin("True", "False"), lower(text))
        .otherwise(json_string(cell_value(cell)))
    )
