"""Format chat turns as training texts with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gageledger.llm.chat_grammar import BEGIN, Turn, parse, render, unescape
from gageledger.llm.columns import text_or_empty
from gageledger.operators.ordered import Timeline

_FORMATTED_SCHEMA = "conv_id long, part int, text string, loss_spans array<struct<start: int, end: int>>, n_escaped int"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_CHARS_PER_BATCH = 2**22
# Fixed per-row overhead, so that rows without text still count towards the batch size.
_CHARS_PER_ROW = 256


def format_conversations(
    turns: DataFrame, *, part_turns: int = 1024, gather: bool = False
) -> DataFrame:
    """Render each conversation's rows (conv_id, turn, role, text) with the `chat_grammar` template.

    Returns `conv_id`, `part`, `text`, `loss_spans` (zero-based, end-exclusive code point offsets of the
    assistant's texts) and `n_escaped` (the number of escaped turns). Conversations are split into parts
    of up to `part_turns` turns so they need not fit in memory; concatenating the parts gives the full text.
    Very large conversations are rendered across tasks; `gather` repartitions and sorts their parts
    for `digest_conversations`.

    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, and texts may be of any length. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    coalesced_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *coalesced_columns,
    )
    numbered = Timeline.of(rows, ["conv_id"], rows.columns[1:]).sum_before(
        "place", lit(1)
    )
    part_index = expr(f"INT(place DIV {part_turns})")

    def render_parts(parts: DataFrame) -> DataFrame:
        return _map_groups(
            parts.sortWithinPartitions("conv_id", "place"),
            ["conv_id", "part"],
            _format_conversation,
            _FORMATTED_SCHEMA,
        )

    # Row numbering has already co-located the turns of each non-skewed conversation.
    formatted = render_parts(numbered.ordinary.withColumn("part", part_index))
    if numbered.blocks is None:
        return formatted
    skewed = render_parts(
        numbered.blocks.withColumn("part", part_index).repartition("conv_id", "part")
    )
    return formatted.union(
        skewed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        if gather
        else skewed
    )


def _format_conversation(rows: Iterator[dict]) -> dict:
    rows = list(rows)
    text, parsed_turns, n_escaped = render(
        [Turn(row["role"], row["text"]) for row in rows],
        "" if rows[0]["part"] else BEGIN,
    )
    loss_spans = [
        (parsed.start, parsed.end)
        for parsed in parsed_turns
        if parsed.turn.role == "assistant"
    ]
    return {"text": text, "loss_spans": loss_spans, "n_escaped": n_escaped}


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums of their turns and loss spans.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and `formatted_chars`.
    A conversation's parts must be contiguous and in order within one partition, because digests are
    computed sequentially. Any other layout raises an error, as does text that violates the grammar.
    """
    return _map_groups(
        formatted.select("conv_id", "part", "text", "loss_spans"),
        ["conv_id"],
        _digest_conversation,
        _DIGEST_SCHEMA,
    )


def _digest_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part_index, part in enumerate(parts):
        parsed_turns = parse(part["text"])
        if parsed_turns is None or part["part"] != part_index:
            raise ValueError(
                f"Part {part['part']} of conversation {part['conv_id']} is malformed or out of order"
            )
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(
                f"{parsed.turn.role}\n{parsed.turn.text}\n" for parsed in parsed_turns
            ).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(parsed_turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[dict]], dict],
    schema_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal `keys` through `func`, which returns one row's non-key columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = []
        buffered_chars = 0
        for key, group in groupby(
            input_rows, lambda row: {name: row[name] for name in keys}
        ):
            output_rows.append(key | func(group))
            buffered_chars += len(output_rows[-1].get("text", "")) + _CHARS_PER_ROW
            if buffered_chars >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                output_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(process_partition, schema_ddl)
