"""Extract recurring failure causes from free-text calibration notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from gageledger.functions.text import is_failed
from gageledger.operators.ordered import last_per_key
from gageledger.operators.skew import skew_join
from gageledger.reports.summary import with_gages
from gageledger.runtime import materialize

# A word is a failure keyword if its failure rate is at least _MIN_Z_SCORE standard errors above the
# baseline for all notes, and closes at least _MIN_GAIN of the gap between that baseline and 100%.
_MIN_Z_SCORE = 2.0
_MIN_GAIN = 1 / 3


def group_failure_notes(gages: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Count failed calibrations per gage type and `cause`, without a predefined list of causes.

    Words for parts or routine work occur just as often in passed calibrations; words that describe
    a fault do not. A note's cause is its failure keyword with the highest z-score, and a cause's
    `keywords` are the most frequent keyword sequence in its notes. Failures with no note, or with
    no failure keyword in it, are counted under a null cause.
    """
    words = array_distinct(
        regexp_extract_all(lower(coalesce("notes", lit(""))), lit(r"\p{L}{2,}"), 0)
    )
    note_stats = materialize(
        with_gages(calibrations, gages)
        .groupBy("gage_type", words.alias("words"))
        .agg(count("*").alias("uses"), count_if(is_failed("status")).alias("failures"))
        .withColumn("wording", monotonically_increasing_id())
    )
    note_words = note_stats.select(
        "wording", "uses", "failures", posexplode("words").alias("place", "word")
    )
    baseline_rate = (
        note_stats.filter(array_size("words") > 0)
        .selectExpr("sum(failures) / sum(uses)")
        .first()[0]
    )
    failure_keywords = _find_failure_keywords(note_words, baseline_rate or 0.0)

    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    causes = (
        skew_join(
            note_words.filter("failures > 0"),
            failure_keywords,
            ["word"],
            spread_by=["wording"],
        )
        .groupBy("wording")
        .agg(
            max_by("word", struct("strength", char_length("word"), "word")).alias(
                "cause"
            ),
            array_join(ordered_words, " ").alias("keywords"),
        )
    )
    labeled_failures = materialize(
        note_stats.filter("failures > 0").drop("words").join(causes, "wording", "left")
    )
    keyword_counts = labeled_failures.groupBy("cause", "keywords").agg(
        F.sum("failures").alias("uses")
    )
    top_keywords = last_per_key(keyword_counts, ["cause"], ["uses", "keywords"]).drop(
        "uses"
    )
    failure_counts = labeled_failures.groupBy("gage_type", "cause").agg(
        F.sum("failures").alias("failures")
    )
    return failure_counts.join(top_keywords, "cause", "left").select(
        "gage_type", "cause", "keywords", "failures"
    )


def _find_failure_keywords(note_words: DataFrame, baseline_rate: float) -> DataFrame:
    """Return the words associated with failure, with their z-score as `strength`."""
    excess_rate = F.sum("failures") / F.sum("uses") - baseline_rate
    z_score = try_divide(
        excess_rate, sqrt(baseline_rate * (1 - baseline_rate) / F.sum("uses"))
    )
    return (
        note_words.groupBy("word")
        .agg(excess_rate.alias("excess"), z_score.alias("strength"))
        .filter(
            (col("strength") >= _MIN_Z_SCORE)
            & (col("excess") >= _MIN_GAIN * (1 - baseline_rate))
        )
    )
