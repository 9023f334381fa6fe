"""A Bloom filter implemented as a broadcast join, used to drop unmatched rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    expr,
    shiftrightunsigned,
)

# Conservative size estimate for a hash table row of two longs.
_BYTES_PER_BLOCK = 64
# Each key sets three bits in one 64-bit block. Its lowest 18 bits select the bits, and the rest select the block.
_BITS_OF_KEY = " | ".join(
    f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
)
_BLOCK_SHIFT = 18


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the rows of `probe_df` whose `key` (a 64-bit hash) is in `build_df`, plus some false positives.

    Null keys never pass. The filter uses at most `broadcast_bytes` (but at least one block) regardless
    of the number of keys. The false positive rate is about 0.1% at 32 bytes per build-side key.
    """
    n_blocks = max(1, broadcast_bytes // _BYTES_PER_BLOCK)
    block = shiftrightunsigned("key", _BLOCK_SHIFT) % n_blocks
    bitmask = expr(_BITS_OF_KEY)
    bloom_filter = build_df.groupBy(block.alias("block")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (block == bloom_filter["block"]) & (
        bitwise_not(bloom_filter["bits"]).bitwiseAND(bitmask) == 0
    )
    return probe_df.join(broadcast(bloom_filter), might_contain, "left_semi")
