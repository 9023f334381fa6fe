"""Batched byte-level BPE tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer never merges across the boundary before an ASCII whitespace character
that is followed by a visible one. The spans between those boundaries, called words here, consist
of whole pre-tokens, so a text's token ids are the concatenation of its words' ids.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gageledger.llm.batches import sizes_to_offsets, flatten_text_bytes, slice_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The same word boundary rule for strings and for UTF-8 bytes. To be safe, characters that share
# a lead byte with any whitespace character are not treated as visible.
WORD_START = re.compile(r"[\t-\r ](?=[^\x00-\x20\x80-\xbf\u1000-\u3fff])")
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_IS_VISIBLE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_BYTES_PER_DICTIONARY = 2**21
# Each task caches the token ids of the first words it sees, which include the frequent ones.
_MEMORY_BYTES = 2**24
_WORDS_PER_RUN = 32
_RUNS_PER_CALL = 128


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Defaults to byte_bpe_50k.json in $TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    source = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = source.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            f"{source} is not a plain byte-level tokenizer, so its words cannot be encoded apart"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


@dataclass(frozen=True)
class EncodedTexts:
    """The dictionary-encoded words of a batch of texts.

    `text_bounds` holds the text offsets in words, and `entries` maps each word to its index in
    `dictionary` and `dictionary_ids`.
    """

    text_bounds: np.ndarray
    entries: np.ndarray
    dictionary: pa.Array
    dictionary_ids: pa.Array

    def word_chars(self) -> np.ndarray:
        return pc.utf8_length(self.dictionary).to_numpy().astype(np.int32)[self.entries]

    def word_tokens(self) -> np.ndarray:
        return (
            self.dictionary_ids.value_lengths()
            .to_numpy()
            .astype(np.int32)[self.entries]
        )

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids_per_word = self.dictionary_ids.take(self.entries)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[self.text_bounds],
        )


class Encoder:
    """Per-task tokenizer. Adds no special tokens, and encodes special token strings in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int32)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_words(self, texts: pa.Array) -> EncodedTexts:
        """Split the texts into words and encode each distinct word. Null text is treated as empty."""
        data, offsets = flatten_text_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = _IS_SPACE[data[:-1]] & _IS_VISIBLE[data[1:]]
        # Ignore the lookahead from a text's last byte, since the next byte belongs to another text.
        is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = _to_string_array(data, starts).dictionary_encode()
        ids = self._recall_or_encode(words.dictionary)
        return EncodedTexts(
            np.searchsorted(starts, offsets),
            words.indices.to_numpy(),
            words.dictionary,
            ids,
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        # Build the hash table on `words`, the smaller side, and probe it with the cached words.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_in_runs(uncached_words)])
        if self._known_words.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs to reduce overhead, then split the ids per word by byte offset.

        The first word of a text may not match `WORD_START`, in which case it must start a new run.
        """
        data, offsets = flatten_text_bytes(words)
        starts = offsets[:-1]
        continues_run = (
            (np.diff(offsets) > 1)
            & _IS_SPACE[data[starts]]
            & _IS_VISIBLE[data.take(starts + 1, mode="clip")]
        )
        continues_run[::_WORDS_PER_RUN] = False
        runs = _to_string_array(
            data, offsets[np.append(~continues_run, True)]
        ).to_pylist()
        encoded = chain.from_iterable(
            self.encode(batch) for batch in batched(runs, _RUNS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("The tokenizer's vocabulary does not cover every byte")
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets).astype(np.int32), ids
        )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def dictionary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size so that each slice suits the byte budget of one word dictionary."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
            _BYTES_PER_DICTIONARY,
        ):
            yield batch[rows]
