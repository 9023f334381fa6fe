"""Line deduplication: drop the long lines that many documents share, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    zeroifnull,
)

from gageledger.llm.columns import (
    ASCII_SPACE,
    ascii_lower,
    document_key,
    join_findings,
    let,
    text_or_empty,
    unpack_documents,
)
from gageledger.llm.line_index import LineIndex
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, releasing_shuffles, new_scratch_path


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents, keeping them only in the one with the largest `doc_id`.

    Returns `docs` with the deduplicated `text`, the original line count `n_lines` and `n_dropped`.
    Existing columns with those names are overwritten and all others are preserved. Lines are split
    on line feeds and normalized as described in `hash_lines`. The corpus is loaded into a new
    `LineIndex` in `batches` id ranges; the batch count does not affect the result. To reuse an index
    across incremental loads, call `LineIndex.add` and `drop_frequent_lines`.

    Null or empty text counts as one empty line and is unchanged, and text length is unlimited. Rows
    sharing a `doc_id` count as one document, but all are returned. Rows with a null id do not count
    toward `min_docs`, but their frequent lines are still dropped. Empty input yields empty output.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark):
        lines = materialize(hash_lines(docs, min_chars))
        index = LineIndex(spark, new_scratch_path(spark), min_docs)
        # Index the largest ids first, so a frequent line's `keeper` is known early and later batches can skip the line.
        bounds = (
            lines.approxQuantile(
                "doc_id", [k / batches for k in range(1, batches)], 0.01
            )
            if batches > 1
            else []
        )
        batch_col = sum(
            ((col("doc_id") < bound).cast("int") for bound in bounds), lit(0)
        )
        for batch in range(len(bounds) + 1):
            index.add(lines.filter(batch_col == batch), batch)
        return drop_frequent_lines(docs, lines, index)


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return `doc`, `doc_id`, `line` and `line_hash` for each normalized line of at least `min_chars` code points.

    Normalization trims leading and trailing ASCII whitespace and lowercases A-Z.
    """
    # Compute the document key first: in the same select as posexplode, it would rehash the full text for every line.
    keyed = docs.select(document_key(), "text")
    lines = keyed.select("doc", posexplode(split("text", "\n")).alias("line", "text"))
    trimmed = btrim("text", lit(ASCII_SPACE))
    return lines.filter(length(trimmed) >= min_chars).select(
        "doc", "doc.doc_id", "line", unhex(md5(ascii_lower(trimmed))).alias("line_hash")
    )


def drop_frequent_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Deduplicate `docs` against `index`, given their `hash_lines` output as `lines`. Output matches `dedup_lines`."""
    frequent = skew_join(
        lines,
        materialize(index.frequent_lines()),
        ["line_hash"],
        spread_by=["doc", "line"],
    )
    lines_to_drop = (
        frequent.filter("NOT doc_id <=> keeper")
        .groupBy("doc")
        .agg(collect_set("line").alias("dropped"))
    )
    text = text_or_empty("row.text")
    dropped = col("dropped")

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    return unpack_documents(
        join_findings(docs, materialize(lines_to_drop), "left"),
        text=when(dropped.isNull(), col("row.text")).otherwise(
            let(split(text, "\n"), rebuild_text)
        ),
        n_lines=size(split(text, "\n")).cast("long"),
        n_dropped=zeroifnull(array_size(dropped)).cast("long"),
    )
