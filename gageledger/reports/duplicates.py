"""Duplicate detection for the input: identical files, near-duplicate files and mistyped serial numbers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, lit

from gageledger.functions.text import ascii_upper, fingerprint, set_fingerprint
from gageledger.operators.ordered import Timeline
from gageledger.operators.sheets import is_found, filter_valid_for_store
from gageledger.operators.similarity import find_similar_sets, join_within_one_edit
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize
from gageledger.schemas import INPUT_ORDER, SHEET_LAYOUT, TEXT_LIMITS


def duplicate_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file row for row, ignoring absolute row numbers."""
    row_hashes = materialize(
        sheet_rows.select(*INPUT_ORDER, fingerprint(*SHEET_LAYOUT).alias("digest"))
    )
    ranked = (
        Timeline.of(row_hashes, ["src_file"], ["src_row"])
        .sum_before("rank", lit(1))
        .rows()
    )
    file_hashes = materialize(
        ranked.groupBy("src_file").agg(
            set_fingerprint("rank", "digest").alias("content"),
            count("*").alias("row_count"),
        )
    )
    groups = file_hashes.groupBy("content").agg(
        F.min("src_file").alias("original_file"), count("*").alias("group_size")
    )
    return (
        skew_join(
            file_hashes,
            groups.filter("group_size > 1"),
            ["content"],
            spread_by=["src_file"],
        )
        .filter("src_file != original_file")
        .select("src_file", "original_file", "row_count", "group_size")
    )


def near_duplicate_sheets(
    sheet_rows: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find file pairs whose distinct data rows have a Jaccard similarity of at least `threshold`."""
    row_hashes = sheet_rows.filter(is_found()).select(
        col("src_file").alias("owner"), fingerprint(*SHEET_LAYOUT).alias("item")
    )
    return find_similar_sets(row_hashes.distinct(), threshold).toDF(
        "file_a", "file_b", "shared_rows", "similarity"
    )


def mistyped_serials(sheet_rows: DataFrame, gages: DataFrame) -> DataFrame:
    """Find new serial numbers within edit distance 1 of a stored one, ignoring ASCII case."""
    incoming = (
        filter_valid_for_store(sheet_rows)
        .groupBy("serial_number")
        .agg(count("*").alias("row_count"))
    )
    new_serials = (
        incoming.join(gages, "serial_number", "left_anti")
        .filter("serial_number != ''")
        .select(
            col("serial_number").alias("new_serial"),
            "row_count",
            ascii_upper("serial_number").alias("probe"),
        )
    )
    # Valid serial numbers fit the length limit, so anything longer than limit + 1 is more than one edit away.
    stored_serials = gages.filter(
        char_length("serial_number").between(1, TEXT_LIMITS["serial_number"] + 1)
    ).select(
        col("id").alias("gage_id"),
        col("serial_number").alias("stored_serial"),
        ascii_upper("serial_number").alias("text"),
    )
    return join_within_one_edit(new_serials, stored_serials).select(
        "new_serial", "gage_id", "stored_serial", "distance", "row_count"
    )
