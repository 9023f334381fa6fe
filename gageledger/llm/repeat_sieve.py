"""An exact prefilter that lets prefix doubling skip text that is trivially unique or an exact duplicate.

A window is a substring of the minimum repeat length. Each window selects one of its first
`minimizer_span` positions based only on content (a minimizer), and the substring starting there is
its anchor. Equal windows therefore have equal anchors. Consecutive windows with the same minimizer
position form a chunk, so a text yields about two chunks per `minimizer_span` bytes instead of one row per byte.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
)

from gageledger.llm.batches import flatten_text_bytes
from gageledger.operators.skew import estimate_salt_buckets
from gageledger.runtime import materialize

GRAM_BYTES = 8
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(2**32 - 1)


def prefilter_repeats(
    texts: DataFrame, window: int, minimizer_span: int
) -> tuple[DataFrame, DataFrame]:
    """Split `texts` (doc, start, bytes) into duplicate ranges (doc, start, end) and candidate chunks for ranking.

    A chunk with a unique anchor has no repeated window and appears in neither output. Chunks that
    occur more than once are duplicates in full. If an anchor has a chunk in neither category, each
    distinct chunk of that anchor becomes one candidate, with the columns of `texts` and a unique `piece` id.
    """
    salt_buckets = estimate_salt_buckets(
        texts, ["anchor"], lambda df: _build_chunks(df, window, minimizer_span)
    )
    salt_buckets = lit(1) if salt_buckets is None else salt_buckets
    anchor_window = Window.partitionBy("anchor", "salt")
    prev_digest, next_digest = (
        shift("digest").over(anchor_window.orderBy("digest")) for shift in (lag, lead)
    )
    is_first = ~prev_digest.eqNullSafe(col("digest"))
    # A hot anchor's salt buckets are processed independently, so each emits all its distinct chunks as candidates.
    is_hot_key = salt_buckets > 1
    classified = materialize(
        _build_chunks(texts, window, minimizer_span)
        .withColumn("salt", pmod(F.hash("doc", "start", "offset"), salt_buckets))
        .withColumns(
            {
                "first": is_first,
                "copied": ~is_first | next_digest.eqNullSafe(col("digest")),
                "shared": is_hot_key
                | prev_digest.isNotNull()
                | next_digest.isNotNull(),
            }
        )
        .filter("shared")
        .withColumn(
            "remains",
            col("first") & (is_hot_key | ~F.min("copied").over(anchor_window)),
        )
        .select("doc", "start", "offset", "length", "copied", "remains")
    )
    duplicates = classified.filter("copied").selectExpr(
        "doc", "start + offset AS start", "start + offset + length AS end"
    )
    slices = (
        classified.filter("remains")
        .groupBy("doc", "start")
        .agg(expr("collect_set((offset, length)) AS cuts"))
    )
    candidates = (
        texts.join(slices, ["doc", "start"])
        .select("doc", "start", "bytes", inline("cuts"))
        .selectExpr(
            "doc",
            "start + offset AS start",
            "substring(bytes, offset + 1, length) AS bytes",
        )
    )
    return duplicates, materialize(
        candidates.withColumn("piece", monotonically_increasing_id())
    )


def _build_chunks(texts: DataFrame, window: int, minimizer_span: int) -> DataFrame:
    """Return one row per chunk with its `offset` and `length` in the text, its `anchor` hash and content `digest`."""

    @arrow_udf("array<struct<offset: int, length: int, chosen: int>>")
    def chunk_texts_udf(values: pa.Array) -> pa.Array:
        return chunk_texts(values, window, minimizer_span)

    return texts.select(
        "doc", "start", "bytes", inline(chunk_texts_udf("bytes"))
    ).selectExpr(
        "doc",
        "start",
        "offset",
        "length",
        f"xxhash64(substring(bytes, chosen + 1, {window - minimizer_span + 1})) AS anchor",
        "xxhash64(substring(bytes, offset + 1, length)) AS digest",
    )


def chunk_texts(texts: pa.Array, window: int, minimizer_span: int) -> pa.Array:
    """Split each text into chunks, returning their `offset`, `length` and minimizer position (`chosen`)."""
    data, bounds = flatten_text_bytes(texts)
    starts, anchors = _find_minimizer_changes(
        data, bounds, len(data) - window + 1, minimizer_span
    )
    rows = np.searchsorted(bounds, starts, side="right") - 1
    # Exclude windows that extend past the end of their text.
    stops = np.minimum(np.append(starts, len(data))[1:], bounds[rows + 1] - window + 1)
    is_valid = starts < stops
    fields = {
        "offset": starts - bounds[rows],
        "length": stops - starts + window - 1,
        "chosen": anchors - bounds[rows],
    }
    chunks = pa.StructArray.from_arrays(
        [values[is_valid].astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[is_valid], np.arange(len(bounds))).astype(np.int32), chunks
    )


def _find_minimizer_changes(
    data: np.ndarray, bounds: np.ndarray, n_windows: int, minimizer_span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where a text starts or the minimizer changes, and their minimizer positions."""
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    prev_position = -1
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, n_windows)
        positions = batch_start + _minimizers(
            data[batch_start : batch_end + minimizer_span + GRAM_BYTES - 2],
            minimizer_span,
        )
        is_chunk_start = np.diff(positions, prepend=prev_position) != 0
        is_chunk_start[
            bounds[slice(*np.searchsorted(bounds, [batch_start, batch_end]))]
            - batch_start
        ] = True
        starts.append(batch_start + np.flatnonzero(is_chunk_start))
        minimizers.append(positions[is_chunk_start])
        prev_position = positions[-1]
    return np.concatenate(starts), np.concatenate(minimizers)


def _minimizers(data: np.ndarray, minimizer_span: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of `minimizer_span` 8-byte grams."""
    grams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u8", data, strides=1)
    min_keys = grams * _HASH_MULTIPLIER & ~_POSITION_BITS | np.arange(
        len(grams), dtype=np.uint64
    )
    current_span = 1
    while current_span < minimizer_span:
        step = min(current_span, minimizer_span - current_span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_span += step
    return (min_keys & _POSITION_BITS).astype(np.int64)
