"""Best-fit packing of tokenized documents into training sequences, by minimum bin slack.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Bins are filled one at a time with the fullest combination of the remaining
lengths (Gupta and Ho, 1999; Fleszar and Hindi, 2002). This needs only a histogram of chunk
lengths, so one small plan covers the whole corpus, and Spark assigns the chunks to its slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from gageledger.llm.batches import sizes_to_offsets
from gageledger.llm.tokenizing import Encoder, dictionary_batches, broadcast_tokenizer
from gageledger.runtime import materialize, shuffle_partitions

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Only a document's first chunk can be shorter than `capacity`. Returns one row per chunk:
    `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `ids`, encoded as little-endian unsigned 32-bit integers.

    Null or empty text yields one chunk containing only `end_id`, and text length is unlimited. Each
    row is a separate document, even with a null or duplicate id. Other columns are ignored. Empty
    input yields empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        for batch in dictionary_batches(batches):
            ids, bounds = encoder.encode_words(batch["text"]).ids()
            yield _build_chunks(
                batch["doc_id"],
                np.insert(ids, bounds[1:], end_id),
                np.diff(bounds) + 1,
                capacity,
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_chunks(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_indices = np.arange(len(rows)) - sizes_to_offsets(chunk_counts)[rows]
    ends = sizes[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * _ID_TYPE.itemsize),
        pa.py_buffer(np.asarray(ids, _ID_TYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
                pa.binary()
            ),
        }
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence. Sequences have no gaps.

    Only `length` is read, and it must be between 1 and `capacity`. Chunks of equal length, including
    duplicate rows, are assigned in input order. Existing `sequence_id` and `offset` columns are
    overwritten and all others are preserved.
    """
    spark = chunks.sparkSession
    shard = spark_partition_id() % shuffle_partitions(spark)
    ranking_cols = {
        "shard": shard,
        "order": monotonically_increasing_id(),
        "length": col("row.length"),
    }
    sharded = materialize(
        chunks.select(struct("*").alias("row")).withColumns(ranking_cols)
    )
    shard_counts = materialize(sharded.groupBy("length", "shard").count())
    counts = dict(shard_counts.groupBy("length").sum("count").take(capacity + 1))
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    # Rank chunks of each length per shard to avoid skew, since most chunks may have the same length.
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("order")) - 1
    )
    # The shard counts grow with the input. A sort-merge join shares the window's shuffle and avoids broadcasting them.
    ranked = sharded.join(
        shard_counts.withColumn("earlier", shard_offset).hint("merge"),
        ["length", "shard"],
    )
    ranked = ranked.withColumn("rank", col("earlier") + local_rank)

    # The number of slots is bounded by the capacity, regardless of the number of chunks.
    slots = np.array(list(_iter_slots(plan_bins(counts, capacity))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    plan = broadcast(spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T)))))
    assigned = ranked.join(
        plan, expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    )
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the `offsets` where attention should reset."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list((offset, ids))) AS pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (ids, more) -> ids || more) AS ids",
        "pieces.offset AS offsets",
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Build a packing plan of (length combination, bin count) pairs from the chunk `counts` by length.

    Removing chunks never makes a fuller bin possible, so each combination is reused while enough chunks remain.
    """
    remaining, plan = Counter(counts), []
    while remaining:
        combination = find_fullest_bin(remaining, capacity)
        n_bins = min(remaining[length] // n for length, n in combination.items())
        remaining -= {length: n * n_bins for length, n in combination.items()}
        plan.append((combination, n_bins))
    return plan


def find_fullest_bin(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the minimum-slack length combination that includes the longest chunk, saving short chunks for later bins.

    Solves subset sum with a bitset: bit s of `sums` is set if some subset of the chunks seen so far sums to s.
    """
    longest = max(counts)
    slack = capacity - longest
    sums, mask, steps = 1, (2 << slack) - 1, []
    for length in sorted(
        (length for length in counts if length <= slack), reverse=True
    ):
        for _ in range(counts[length] - (length == longest)):
            next_sums = (sums | sums << length) & mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
        if sums >> slack:
            break
    combination = Counter([longest])
    target_sum = sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> target_sum & 1:
            combination[length] += 1
            target_sum -= length
    return combination


def _iter_slots(plan: list[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` tuple per combination and length, mapping chunk ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan:
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n * n_bins, n, sequence_id, offset
            next_rank[length] += n * n_bins
            offset += n * length
        sequence_id += n_bins
