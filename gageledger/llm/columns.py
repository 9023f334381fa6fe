"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

ASCII_SPACE = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def document_key() -> Column:
    """Build the non-null join key `doc`. Its text hash distinguishes texts with a null or duplicate `doc_id`."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("doc")


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to `findings`, which has one row per `doc` key.

    The document columns are nested in the `row` struct to avoid column name collisions.
    """
    return docs.select(struct("*").alias("row"), document_key()).join(
        findings, "doc", how
    )


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `join_findings` back into document columns, adding or replacing `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return joined.select(row.alias("row")).select("row.*")
