"""Row-level checks that enforce database constraints before data is written."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from gageledger.operators.skew import skew_join

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_violation(rules: Rules) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def all_violations(rules: Rules) -> Column:
    """Return the comma-separated names of all violated rules, or '' if there are none."""
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown to avoid recomputing expensive columns.

    Catalyst pushes a plain `where` below the projection by inlining the column expressions, once
    per reference. Exploding each row into zero or one rows keeps the predicate above the projection.
    """
    return df.withColumn("_keep", explode(when(condition, array(lit(True))))).drop(
        "_keep"
    )


def count_rows(df: DataFrame, **conditions: Column) -> dict[str, int]:
    """Count the rows that meet each condition, in one pass."""
    return (
        df.agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .first()
        .asDict()
    )


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, flag_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Flag rows that match a key in `keys_df`, which must be distinct. Keys containing a null never match."""
    joined = skew_join(
        df,
        keys_df.withColumn(flag_col, lit(True)),
        keys_df.columns,
        "left",
        spread_by=spread_by,
    )
    return joined.withColumn(flag_col, isnotnull(flag_col))


def flag_existing_keys(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    spread_by: Sequence[str]
) -> DataFrame:
    """Flag rows whose key exists in `reference_df`, for foreign key and uniqueness checks.

    The reference table is first semi-joined to the keys in `df`, so a small batch does not shuffle it.
    """
    existing_keys = (
        reference_df.select(*keys)
        .distinct()
        .join(df.select(*keys).distinct(), list(keys), "left_semi")
    )
    return flag_matching_keys(df, existing_keys, flag_col, spread_by=spread_by)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in existing_cols}
    )
