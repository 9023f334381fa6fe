"""Reshape the suffixed columns of test records into a nominal-by-trial matrix.

Each record is one row whose `trial_fields` column is an array of (name, text). Every step operates
on that array, so building the matrix needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gageledger.functions.trials import (
    TRIALS,
    nominal_sort_key,
    trial_nominal,
    trial_number,
)

TRIAL_COLUMNS = tuple(f"trial_{trial}" for trial in TRIALS)


def columns_to_fields(df: DataFrame, id_column: str) -> DataFrame:
    """Convert a wide table into test records by packing its non-id columns into `trial_fields`."""

    def build_field(name: str) -> Column:
        text = col(f"`{name.replace('`', '``')}`").cast("string")
        return struct(lit(name).alias("name"), text.alias("text"))

    fields = array(*(build_field(name) for name in df.columns if name != id_column))
    return df.select(col(id_column).alias("record_id"), fields.alias("trial_fields"))


def extract_trials(records: DataFrame) -> DataFrame:
    """Add `trials`, an array of (nominal, trial, place, text) sorted and deduplicated by nominal and trial.

    For duplicates, `text` comes from the last field and `place` from the first.
    """
    parsed = transform(
        "trial_fields",
        lambda field, index: struct(
            trial_nominal(field["name"]).alias("nominal"),
            trial_number(field["name"]).alias("trial"),
            index.alias("place"),
            field["text"].alias("text"),
        ),
    )

    def get_group_boundaries(offset: int) -> Column:
        def is_boundary(field: Column, index: Column) -> Column:
            neighbour = get("trials", index + offset)
            is_same_key = field["trial"].eqNullSafe(neighbour["trial"]) & (
                field["nominal"] == neighbour["nominal"]
            )
            return ~is_same_key

        return F.filter("trials", is_boundary)

    sorted_trials = sort_array(
        F.filter(parsed, lambda field: field["trial"].isNotNull())
    )
    deduplicated = zip_with(
        get_group_boundaries(-1),
        get_group_boundaries(1),
        lambda first, last: first.withField("text", last["text"]),
    )
    return records.withColumn("trials", sorted_trials).withColumn(
        "trials", deduplicated
    )


def align_trials(records: DataFrame) -> DataFrame:
    """Add `lines`, an array with one (place, nominal, trial_1, trial_2, trial_3) per nominal that has a trial 1."""

    def build_line(first: Column, index: Column) -> Column:
        def get_trial_text(trial: int) -> Column:
            candidates = (get("trials", index + offset) for offset in range(trial))
            return coalesce(
                *(
                    when(
                        (field["trial"] == trial)
                        & (field["nominal"] == first["nominal"]),
                        field["text"],
                    )
                    for field in candidates
                )
            )

        texts = (
            get_trial_text(trial).alias(name)
            for trial, name in zip(TRIALS, TRIAL_COLUMNS)
        )
        return when(
            first["trial"] == 1,
            struct(
                first["place"].alias("place"), first["nominal"].alias("nominal"), *texts
            ),
        )

    return extract_trials(records).withColumn(
        "lines", array_compact(transform("trials", build_line))
    )


def trial_lines(records: DataFrame) -> DataFrame:
    """Return one row per record and nominal with its three trials, in no particular order."""
    return _explode_lines(align_trials(records), col("lines")).select(
        "record_id", "nominal", *TRIAL_COLUMNS
    )


def trial_matrix(records: DataFrame) -> DataFrame:
    """Return the `trial_lines` rows with a sort `position`: numbers by value (ties by `place`), then labels."""
    keyed_lines = transform(
        "lines",
        lambda line: struct(nominal_sort_key(line["nominal"]), line.alias("line")),
    )
    matrix = _explode_lines(align_trials(records), sort_array(keyed_lines)["line"])
    return matrix.selectExpr(
        "record_id", "nominal", "index + 1 AS position", *TRIAL_COLUMNS
    )


def _explode_lines(records: DataFrame, lines: Column) -> DataFrame:
    # Use an outer explode: Catalyst adds a size filter to an inner one, which would compute the array twice.
    exploded = records.select(
        "record_id", posexplode_outer(lines).alias("index", "line")
    )
    return exploded.filter("index IS NOT NULL").select("record_id", "index", "line.*")
