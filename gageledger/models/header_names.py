"""Schema matching: identify and repair unknown sheet headers, using correctly named columns as training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gageledger.functions.text import blank_to_null, trim_whitespace
from gageledger.operators.checks import flag_matching_keys
from gageledger.operators.headers import extract_file_headers, non_blank_cells
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize
from gageledger.schemas import SNAPSHOT_COLUMNS

# Weight of each feature type: cell values, their shapes, and the header's character trigrams.
_EVIDENCE_WEIGHTS = {"value": 0.3, "shape": 0.4, "spelling": 0.3}


def _text_shape(text: Column) -> Column:
    """Replace each uppercase letter with "A", each digit with "9" and each run of lowercase letters with "a"."""
    for pattern, symbol in ((r"\p{Lu}", "A"), (r"\p{Ll}+", "a"), (r"\d", "9")):
        text = regexp_replace(text, pattern, symbol)
    return text


def _count_header_features(rows: DataFrame, header_names: DataFrame) -> DataFrame:
    """Count the occurrences of each feature (`clue`) per header `name` and feature type (`evidence`)."""
    cells = skew_join(
        non_blank_cells(rows),
        header_names,
        ["src_file", "place"],
        spread_by=["src_row"],
    )
    value_counts = materialize(
        cells.groupBy("name", trim_whitespace("text").alias("text")).count()
    )
    repeated_values = (
        value_counts.groupBy("text")
        .agg(F.sum("count").alias("uses"))
        .filter("uses > 1")
        .drop("uses")
    )
    # A value that occurs once matches nothing, but uniqueness itself distinguishes gage serials from master serials.
    cell_features = (
        flag_matching_keys(value_counts, repeated_values, "recurs", spread_by=["name"])
        .withColumn("shape", _text_shape(col("text")))
        .withColumn(
            "value",
            expr("IF(recurs, concat('is ', text), concat('unique like ', shape))"),
        )
        .unpivot(["name", "count"], ["value", "shape"], "evidence", "clue")
    )
    normalized_name = regexp_replace(
        concat(lit(" "), lower("name"), lit(" ")), r"[^\p{L}\d]+", " "
    )
    trigrams = explode(regexp_extract_all(normalized_name, lit("(?=(...))")))
    name_features = (
        header_names.select("name")
        .distinct()
        .select("name", lit(1), lit("spelling"), trigrams)
    )
    return (
        cell_features.union(name_features)
        .groupBy("name", "evidence", xxhash64("evidence", "clue").alias("clue"))
        .agg(F.sum("count").alias("count"))
    )


def match_unknown_headers(rows: DataFrame) -> DataFrame:
    """Return the most likely `target` column and the `runner_up` for each header not in the snapshot schema.

    Each feature votes for the known columns in proportion to how often it occurs in them.
    `confidence` is the target's weighted vote share across all of the header's features, from 0 to 1.
    """
    header_names = materialize(
        extract_file_headers(rows).select("src_file", inline("header"))
    )
    features = materialize(_count_header_features(rows, header_names))
    is_known = col("name").isin(*SNAPSHOT_COLUMNS)
    # The collected list is bounded: a feature has at most one entry per snapshot column.
    feature_targets = (
        features.filter(is_known)
        .groupBy("clue")
        .agg(
            collect_list(
                struct(col("name").alias("target"), col("count").alias("support"))
            ).alias("targets"),
            F.sum("count").alias("all_support"),
        )
    )
    unknown_features = features.filter(~is_known)
    votes = (
        skew_join(unknown_features, feature_targets, ["clue"], spread_by=["name"])
        .select("*", inline("targets"))
        .groupBy("name", "evidence", "target")
        .agg(expr("sum(count * (support / all_support)) AS votes"))
    )
    feature_totals = unknown_features.groupBy("name", "evidence").agg(
        F.sum("count").alias("clues")
    )
    weight = coalesce(
        *(
            when(col("evidence") == kind, value)
            for kind, value in _EVIDENCE_WEIGHTS.items()
        )
    )
    rankings = (
        votes.join(feature_totals, ["name", "evidence"])
        .groupBy("name", "target")
        .agg(
            F.round(F.sum(weight * col("votes") / col("clues")), 6).alias("confidence")
        )
        .groupBy("name")
        .agg(
            sort_array(collect_list(struct("confidence", "target")), asc=False).alias(
                "ranking"
            )
        )
    )
    file_counts = (
        header_names.filter(~is_known).groupBy("name").agg(count("*").alias("files"))
    )
    return file_counts.join(rankings, "name", "left").selectExpr(
        "name AS header",
        "files",
        "get(ranking, 0).target AS target",
        "get(ranking, 0).confidence AS confidence",
        "get(ranking, 1).target AS runner_up",
    )


def repair_headers(
    rows: DataFrame, matches: DataFrame, min_confidence: float = 0.3
) -> DataFrame:
    """Rename each confidently matched header in `rows`, unless its file already has the target column.

    If several headers in a file match the same target, only the highest-confidence one is renamed.
    """
    accepted = matches.selectExpr("header AS name", "target", "confidence").filter(
        f"confidence >= {min_confidence}"
    )
    header_names = extract_file_headers(rows).selectExpr(
        "src_file", "header.name AS names", "explode(header.name) AS name"
    )
    renames = (
        skew_join(header_names, accepted, ["name"], spread_by=["src_file"])
        .filter("NOT array_contains(names, target)")
        .groupBy("src_file", "target")
        .agg(max_by("name", struct("confidence", "name")).alias("name"))
        .groupBy("src_file")
        .agg(map_from_entries(collect_list(struct("name", "target"))).alias("renames"))
    )
    renamed_cells = transform(
        "cells",
        lambda cell: cell.withField(
            "text",
            coalesce(
                try_element_at("renames", blank_to_null(cell["text"])), cell["text"]
            ),
        ),
    )
    header_rows = (
        rows.filter("src_row = 1")
        .join(renames, "src_file", "left")
        .withColumn("cells", renamed_cells)
    )
    return rows.filter("src_row != 1").unionByName(header_rows.drop("renames"))
