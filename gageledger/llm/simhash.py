"""SimHash near-deduplication, with pigeonring filtering of candidate pairs.

Each fingerprint is split into a ring of d + 1 segments. If two fingerprints have a Hamming distance
of at most d, there is a starting segment from which the first k segments differ in at most
k * d / (d + 1) bits, for every k (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded
Similarity Search", 2018). The first segment of that chain therefore matches exactly and the second
differs in at most one bit. Both go into the shuffle key, and tasks check the longer chains, up to
the full ring. The filter has no false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from gageledger.llm.batches import slice_by_size
from gageledger.llm.clusters import union_components, with_component_ids
from gageledger.llm.columns import (
    ASCII_SPACE,
    ascii_lower,
    document_key,
    join_findings,
    let,
    text_or_empty,
    unpack_documents,
)
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, releasing_shuffles

_BITS = 64
# A chain's second segment is split into this many parts. Each key masks out one, which may hold the differing bit.
_KEYS_PER_CHAIN = 4
_HASHES_PER_BATCH = 2**17


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns one row per input row: `doc_id`, its 64-bit `fingerprint`, and `component_id`, the
    smallest id in its connected component. Fingerprints are connected if their Hamming distance is
    at most `max_distance`. They are deduplicated before the search, and buckets larger than
    `tile_rows` are compared in tiles of about that size.

    Null or empty text has fingerprint zero and is clustered like any other; text length is not
    limited. Each row is fingerprinted from its own text, even with a null or duplicate id. A cluster
    with only null ids has a null `component_id`. Other columns are ignored, and empty input gives
    an empty result.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return clustered.select(
        "doc.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest id, with all its columns.

    Null ids sort last. Ties are broken by the hash of the text, then by the hash of the row.
    """
    min_doc = min_by("doc", struct(col("doc.doc_id").isNull(), "doc")).alias("doc")
    canonical = (
        _assign_components(docs, shingle_words, max_distance, tile_rows)
        .groupBy("root")
        .agg(min_doc)
        .select("doc")
    )
    row_num = row_number().over(
        Window.partitionBy("doc").orderBy(xxhash64(to_json("row")))
    )
    return unpack_documents(
        join_findings(docs, materialize(canonical), "left_semi")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash `fingerprint` of each `doc`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + k) for k in range(shingle_words)))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": _majority_bits(batch["hashes"])}
            )

    words = regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"[^{ASCII_SPACE}]+"), 0
    )
    hashed = docs.select(document_key(), let(words, hash_shingles).alias("hashes"))
    return hashed.mapInArrow(
        fingerprint_batches, hashed.schema[:1].add("fingerprint", "long")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    sizes = hashes.value_lengths().to_numpy()
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    majority = np.zeros((len(hashes), 8), np.uint8)
    for rows in slice_by_size(sizes + 256, _HASHES_PER_BATCH):
        hash_bytes = hashes[rows].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.arange(len(sizes[rows])) * 256
        bins = np.repeat(bin_offsets, sizes[rows])
        for byte_idx in range(8):
            histograms = np.bincount(
                bins + hash_bytes[:, byte_idx], minlength=256 * len(bin_offsets)
            ).reshape(-1, 256)
            majority[rows, byte_idx] = np.packbits(
                2 * (histograms @ byte_to_bits) > sizes[rows, None]
            )
    return pa.array(majority.view(np.int64).ravel())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < _BITS or tile_rows < 2:
        raise ValueError(
            "shingle_words must be at least 1, max_distance from 0 to 63, and tile_rows at least 2"
        )
    with releasing_shuffles(docs.sparkSession):
        fingerprints = materialize(
            compute_fingerprints(docs, shingle_words).withColumnRenamed(
                "fingerprint", "node"
            )
        )
        nodes = materialize(
            fingerprints.groupBy("node").agg(F.min("doc.doc_id").alias("first_id"))
        )
        # Materialize the edges: a retried task may pick a different spanning forest, and a shuffle must not mix the two.
        edges = materialize(find_spanning_edges(nodes, max_distance, tile_rows))
        return skew_join(
            fingerprints, with_component_ids(nodes, edges), ["node"], spread_by=["doc"]
        )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (a, b) that span the similarity graph of the distinct fingerprints in `node`."""
    segments = _split_bits(range(_BITS), max_distance + 1)
    rings = [segments[start:] + segments[:start] for start in range(len(segments))]
    bucket_keys = (
        struct(
            lit(start).alias("start"),
            lit(part).alias("part"),
            col("node").bitwiseAND(mask).alias("bits"),
        )
        for start, ring in enumerate(rings)
        for part, mask in enumerate(_key_masks(ring))
    )
    bucketed = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    tiles = (
        _assign_tiles(bucketed, tile_rows)
        .groupBy("bucket", "tile")
        .agg(collect_list("node").alias("nodes"))
    )
    chain_masks = np.array(
        [list(accumulate(map(_bitmask, ring))) for ring in rings], np.uint64
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, chain_masks, max_distance)
            for batch in batches
        )

    return (
        tiles.filter(size("nodes") > 1)
        .select("bucket.start", "nodes")
        .mapInArrow(build_edges, "a long, b long")
    )


def _split_bits(bits: range, num_parts: int) -> list[range]:
    return [
        bits[low:high]
        for low, high in pairwise(
            len(bits) * k // num_parts for k in range(num_parts + 1)
        )
    ]


def _bitmask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


def _key_masks(ring: list[range]) -> list[int]:
    """Return signed bitmasks, each covering the ring's first segment and all but one part of its second."""
    first, second = ring[0], ring[1 % len(ring)]
    masks = [
        _bitmask(first) | _bitmask(second) & ~_bitmask(part)
        for part in _split_bits(second, _KEYS_PER_CHAIN)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Add a `tile` column. Oversized buckets are hashed into half-tile blocks, and each pair of blocks forms a tile."""
    oversized_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    num_blocks = coalesce(ceil(2 * col("count") / tile_rows), lit(2))
    return (
        skew_join(bucketed, oversized_buckets, ["bucket"], "left", spread_by=["node"])
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter("block != other")
        .select(
            "bucket",
            "node",
            (least("block", "other") * num_blocks + greatest("block", "other")).alias(
                "tile"
            ),
        )
    )


def _build_spanning_forest(
    tiles: pa.RecordBatch, chain_masks: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the matching fingerprints in a batch of tiles.

    Each pass compares every fingerprint with the one `offset` positions later in its tile, vectorized across tiles.
    """
    sizes = tiles["nodes"].value_lengths().to_numpy()
    fingerprints = tiles["nodes"].flatten().to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    ring_starts = np.repeat(tiles["start"].to_numpy(), sizes)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        candidates = active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        for length in range(2, len(chain_masks) + 1):
            diff = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            ) & chain_masks[ring_starts[candidates], length - 1]
            candidates = candidates[
                np.bitwise_count(diff) <= length * max_distance // len(chain_masks)
            ]
        union_components(
            roots, node_indices[candidates], node_indices[candidates + offset]
        )
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots][has_parent]})
