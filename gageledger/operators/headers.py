"""Transforms for sheets with a header row. Inputs have the columns `src_file`, `src_row` and `cells`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    col,
    exists,
    expr,
    get,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)

from gageledger.functions.cells import cell_value
from gageledger.functions.text import blank_to_null, is_filled
from gageledger.operators.skew import skew_join
from gageledger.runtime import repartition_small_input
from gageledger.schemas import INPUT_ORDER


def extract_file_headers(df: DataFrame) -> DataFrame:
    """Parse row 1 of each file, if present, into `header`, an array of (name, place, uses).

    Names are trimmed and unnamed columns are dropped. A duplicate name resolves to its rightmost
    column. `place` is the zero-based column index and `uses` is the number of occurrences.
    """

    def parse_header(names: Column) -> Column:
        size = array_size(names)
        return transform(
            array_distinct(array_compact(names)),
            lambda name: struct(
                name.alias("name"),
                (size - array_position(reverse(names), name))
                .cast("int")
                .alias("place"),
                (size - array_size(array_remove(names, name))).alias("uses"),
            ),
        )

    # Bind the names to a lambda argument so they are trimmed once, even if Catalyst inlines this into a filter.
    header = transform(array(transform("cells.text", blank_to_null)), parse_header)[0]
    return df.filter("src_row = 1").select("src_file", header.alias("header"))


def non_blank_rows(df: DataFrame) -> DataFrame:
    """Return the data rows with at least one non-blank cell, including cells in unnamed columns."""
    return df.filter((col("src_row") > 1) & exists("cells.text", is_filled))


def non_blank_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-blank data cell, with its column index (`place`) and raw `text`."""
    cells = df.filter("src_row > 1").select(
        *INPUT_ORDER, posexplode("cells.text").alias("place", "text")
    )
    return cells.filter(is_filled("text"))


def join_headers(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Join non-blank data rows to `headers` by file, dropping files with no named columns."""
    non_empty_headers = headers.filter(array_size("header") > 0)
    return skew_join(
        repartition_small_input(non_blank_rows(df), *INPUT_ORDER),
        non_empty_headers,
        ["src_file"],
        spread_by=["src_row"],
    )


def record_fields(df: DataFrame) -> DataFrame:
    """Return one row per record with `fields`, an array of (name, cell) in header order."""
    fields = expr(
        "transform(header, h -> struct(h.name AS name, get(cells, h.place) AS cell)) AS fields"
    )
    return join_headers(df, extract_file_headers(df)).select(*INPUT_ORDER, fields)


def select_by_header(
    df: DataFrame, columns: Sequence[str], defaults: Mapping[str, str]
) -> DataFrame:
    """Select `columns` from each record by header name, with their cell kinds in `kinds`.

    A column missing from a file takes its default, or null if it has none; an empty cell is always
    null. Names are resolved to column indexes once per file, so each row only indexes into its cells.
    """
    quoted_names = ", ".join(f"'{name}'" for name in columns)
    headers = extract_file_headers(df).selectExpr(
        "*",
        f"transform(array({quoted_names}), name -> get(filter(header, h -> h.name = name), 0).place) AS places",
    )
    selected = join_headers(df, headers).withColumn(
        "picked", expr("transform(places, p -> get(cells, p))")
    )
    values = {name: get("values", index) for index, name in enumerate(columns)}
    for name in defaults.keys() & values.keys():
        is_missing = get("places", columns.index(name)).isNull()
        values[name] = when(is_missing, defaults[name]).otherwise(values[name])
    kinds = struct(
        *(expr(f"picked[{index}].kind AS {name}") for index, name in enumerate(columns))
    )
    return selected.withColumn("values", transform("picked", cell_value)).select(
        *INPUT_ORDER,
        *(value.alias(name) for name, value in values.items()),
        kinds.alias("kinds"),
    )
