"""Incremental token counting: update counts after edits without re-encoding whole documents.

Each document stores a segment tree in a column. Its leaves are short runs of whole pre-tokens, and
every node holds the character and token counts of its subtree. An edit locates the affected leaves
by character count, re-encodes only those, and propagates the changes up to the root.
"""

from collections.abc import Iterator
from itertools import pairwise, zip_longest
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gageledger.llm.columns import text_or_empty
from gageledger.llm.tokenizing import (
    WORD_START,
    Encoder,
    dictionary_batches,
    broadcast_tokenizer,
)

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
_COUNTS_SCHEMA = f"doc_id long, text string, token_tree {_TREE_TYPE}, tokens_before long, n_tokens long, reencoded_chars long"
_WORDS_PER_LEAF = 16
# A word starts at whitespace followed by a visible character, so a leaf boundary depends on two characters.
_CONTEXT_CHARS = 2


def count_tokens(
    docs: DataFrame,
    *,
    edits: str | None = None,
    trees: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each `text` after applying the edits in the column named by `edits`.

    Returns one row per input row: `doc_id`, the edited `text`, its `token_tree`, the token counts
    before and after the edits (`tokens_before`, `n_tokens`) and the number of `reencoded_chars`.
    Persist the result and pass its tree column name as `trees` on the next run, so that only rows
    without a tree are encoded in full. A tree must match its text; a length mismatch raises an error.

    Edits are an array of (start, length, replacement), in code points with zero-based offsets. They
    are applied sequentially, each to the result of the previous one. Ranges are clipped to the text.
    A null edit or start is a no-op, a null length is 0, and a null replacement or text is treated
    as empty. Text length is not limited. Each row is counted independently, even with a null or
    duplicate id. Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_COUNTS_SCHEMA))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        for batch in dictionary_batches(batches):
            rows = zip(
                batch.select(["doc_id", "text", "edits"]).to_pylist(),
                _load_or_build_trees(batch, encoder),
            )
            yield pa.RecordBatch.from_pylist(
                [_apply_edits(row, tree, encoder) for row, tree in rows], schema
            )

    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        (col(trees) if trees else lit(None)).cast(_TREE_TYPE).alias("tree"),
        (col(edits) if edits else lit(None)).cast(_EDITS_TYPE).alias("edits"),
    ).mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add or replace the `edits` column from a log of `doc_id`, `seq`, `start`, `length` and `replacement`.

    Edits are ordered by `seq`, nulls first, then by their values. Identical log rows are
    deduplicated, and edits with a null or unknown id are ignored.
    """
    entry = struct("seq", struct("start", "length", "replacement").alias("edit"))
    edits = sort_array(collect_set(entry))["edit"].alias("edits")
    return docs.drop("edits").join(
        edit_log.where("doc_id IS NOT NULL").groupBy("doc_id").agg(edits),
        "doc_id",
        "left",
    )


class SegmentTree(NamedTuple):
    """Character and token sums in heap layout.

    The root is node 1, node n has children 2n and 2n + 1, and the leaves fill the second half of each list.
    """

    chars: list[int]
    tokens: list[int]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position` (or the nearest leaf) and its start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace_leaves(
        self, leaves: range, chars: list[int], tokens: list[int]
    ) -> None:
        """Overwrite the counts in `leaves`, zeroing unused leaves. Rebuild the tree if the new values do not fit."""
        for sums, values in zip(self, (chars, tokens)):
            if len(values) > len(leaves):
                spliced = (
                    sums[len(sums) // 2 : leaves.start] + values + sums[leaves.stop :]
                )
                sums[:] = _heap_sums([value for value in spliced if value])
                continue
            for node, value in zip_longest(leaves, values, fillvalue=0):
                delta = value - sums[node]
                while node and delta:
                    sums[node] += delta
                    node //= 2


def _heap_sums(leaves: list[int]) -> list[int]:
    sums = level = leaves + [0] * (
        2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]


def _load_or_build_trees(
    batch: pa.RecordBatch, encoder: Encoder
) -> Iterator[SegmentTree]:
    """Yield each row's stored tree, building a new one if it is missing."""
    encoded = encoder.encode_words(batch["text"].filter(batch["tree"].is_null()))
    word_sizes = (encoded.word_chars(), encoded.word_tokens())
    text_ranges = pairwise(encoded.text_bounds.tolist())
    for stored in batch["tree"].to_pylist():
        if stored:
            yield SegmentTree(**stored)
        else:
            low, high = next(text_ranges)
            leaf_starts = np.arange(0, high - low, _WORDS_PER_LEAF)
            yield SegmentTree(
                *(
                    _heap_sums(np.add.reduceat(sizes[low:high], leaf_starts).tolist())
                    for sizes in word_sizes
                )
            )


def _apply_edits(row: dict, tree: SegmentTree, encoder: Encoder) -> dict:
    text, tokens_before, reencoded_chars = row["text"], tree.tokens[1], 0
    if tree.chars[1] != len(text):
        raise ValueError(
            f"The token tree of document {row['doc_id']} belongs to another text"
        )
    for edit in row["edits"] or ():
        if edit is None or edit["start"] is None:
            continue
        requested_range = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
        start, end = (min(max(position, 0), len(text)) for position in requested_range)
        (first_leaf, region_start), (last_leaf, region_end) = tree.locate(
            start - _CONTEXT_CHARS
        ), tree.locate(end)
        region_end += tree.chars[last_leaf]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        leaves = range(first_leaf, last_leaf + 1)
        segments = _split_region(region, len(leaves))
        tree.replace_leaves(
            leaves, list(map(len, segments)), list(map(len, encoder.encode(segments)))
        )
        text = text[:region_start] + region + text[region_end:]
        reencoded_chars += len(region)
    counts = {
        "tokens_before": tokens_before,
        "n_tokens": tree.tokens[1],
        "reencoded_chars": reencoded_chars,
    }
    return {
        "doc_id": row["doc_id"],
        "text": text,
        "token_tree": tree._asdict(),
    } | counts


def _split_region(region: str, num_leaves: int) -> list[str]:
    """Split the region's words across `num_leaves` leaves, or more if they would reach twice the target size."""
    starts = [0, *(match.start() for match in WORD_START.finditer(region, 1))]
    leaf_size = -(-len(starts) // num_leaves)
    boundaries = [
        *starts[:: leaf_size if leaf_size < 2 * _WORDS_PER_LEAF else _WORDS_PER_LEAF],
        len(region),
    ]
    return [region[low:high] for low, high in pairwise(boundaries) if low < high]
