"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

See Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    zip_with,
)

from gageledger.llm.columns import document_key, let, text_or_empty
from gageledger.llm.prefix_doubling import find_repeated_ranges
from gageledger.llm.repeat_sieve import GRAM_BYTES, prefilter_repeats
from gageledger.runtime import materialize, releasing_shuffles


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    seed_bytes: int = 25,
    sieves: Sequence[int] = (128, 12)
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs at another position.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (start, end;
    zero-based UTF-8 byte offsets, end exclusive) and the `kept` bytes, which may begin or end inside
    a character. All occurrences are removed. They may overlap or fall within the same document, but
    never cross a document boundary.

    Suffixes are ranked by prefix doubling, starting from prefixes of `seed_bytes`. Before that, one
    prefilter pass per entry in `sieves` drops unique text and deduplicates identical segments. Both
    settings only affect performance. Substrings are compared by 64-bit hashes of their parts.

    Null text is treated as empty. Texts shorter than `min_bytes` are unchanged; there is no maximum
    length. Each row is a separate document, even with a null or duplicate `doc_id`, so duplicate
    rows lose all their text. Other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 2 or seed_bytes < 1:
        raise ValueError("min_bytes must be at least 2 and seed_bytes at least 1")
    texts = docs.select(
        document_key(),
        lit(0).alias("start"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    window_sizes = [
        window_size for window_size in sieves if window_size + GRAM_BYTES <= min_bytes
    ]
    with releasing_shuffles(docs.sparkSession):
        segments = (
            texts
            if window_sizes
            else materialize(texts.withColumn("piece", monotonically_increasing_id()))
        )
        ranges = []
        for window_size in window_sizes:
            duplicate_ranges, segments = prefilter_repeats(
                segments, min_bytes, window_size
            )
            ranges.append(duplicate_ranges)
        ranges.append(
            materialize(find_repeated_ranges(segments, min_bytes, seed_bytes))
        )
        spans = materialize(_merged(reduce(DataFrame.unionByName, ranges)))
    return (
        texts.join(spans, "doc", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc.doc_id",
            length("bytes").cast("long").alias("n_bytes"),
            "spans",
            _kept_bytes().alias("kept"),
        )
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent ranges of each `doc` into maximal `spans`.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    return (
        ranges.groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("ranges"))
        .selectExpr(
            "doc",
            "sort_array(ranges.start) AS starts",
            "sort_array(ranges.end) AS ends",
        )
        .selectExpr(
            "doc",
            "filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true)) AS start",
            "filter(ends, (at, i) -> coalesce(get(starts, i + 1) > at, true)) AS end",
        )
        .select("doc", arrays_zip("start", "end").alias("spans"))
    )


def _kept_bytes() -> Column:
    def remove_spans(data: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(data))
        # array_join only accepts strings, but neither the casts nor the join validate or alter the bytes.
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(col("bytes"), remove_spans)
