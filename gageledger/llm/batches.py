"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = 2**21


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 2 MB for the rest of the session, unless the limit is already lower.

    By default, an entire input split of texts becomes one batch. It is held in several off-heap copies
    across the JVM and the Python worker, and both retain that memory for later tasks.
    """
    if (
        not 0
        < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        <= _ARROW_BATCH_BYTES
    ):
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
        )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the last item's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. Each slice, excluding its last item, totals less than `target_size`."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )
