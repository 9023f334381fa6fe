"""Queries that run the corpus operators on the tables in a dataset folder, returning digests instead of full text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from gageledger.llm.decontamination import find_contamination
from gageledger.llm.embedding_dedup import cluster_embeddings
from gageledger.llm.language_id import fit_language_model, identify_languages
from gageledger.llm.license_templates import UNKNOWN
from gageledger.llm.licenses import fit_license_model, scan_licenses
from gageledger.llm.line_dedup import dedup_lines
from gageledger.llm.packing import chunk_documents, pack_chunks
from gageledger.llm.simhash import cluster_by_simhash
from gageledger.llm.suffix_dedup import remove_repeats
from gageledger.runtime import repartition_small_input

# DuckDB equivalent of `line_dedup`.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN frequent USING (key)
GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the documents table, repartitioning as needed so that even a single small file uses all cores."""
    return repartition_small_input(
        read_corpus_table(spark, dataset, "documents"), "doc_id"
    )


def suffix_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more; return per-document counts and the remaining text's digest."""
    return remove_repeats(read_documents(spark, dataset), min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's top confirmed license family, all confirmed families, and finding counts by status."""
    docs = read_documents(spark, dataset)
    return (
        scan_licenses(docs, fit_license_model(docs))
        .withColumn(
            "confirmed", expr("filter(license_findings, found -> found.confirmed)")
        )
        .withColumn(
            "best",
            expr(
                "array_max(transform(confirmed, f -> (f.probability, f.similarity, f.family)))"
            ),
        )
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS license",
            "best.probability",
            "best.similarity",
            "array_join(array_sort(array_distinct(confirmed.family)), ',') AS licenses",
            "size(confirmed) AS n_confirmed",
            "size(license_findings) - size(confirmed) AS n_unconfirmed",
        )
    )


def benchmark_decontamination(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag and list the benchmark items in each document, whether verbatim or with changed numbers, names and units."""
    docs = read_documents(spark, dataset)
    benchmark = read_corpus_table(spark, dataset, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "coalesce(array_max(matches.coverage), 0) AS coverage",
        "array_contains(matches.reparameterised, true) AS reparameterised",
    )


def line_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Drop boilerplate lines shared by five or more documents; return line counts and the remaining text's digest."""
    deduped = dedup_lines(read_documents(spark, dataset), min_chars=40, min_docs=5)
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def simhash_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    clusters = cluster_by_simhash(
        read_documents(spark, dataset), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_plan(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = chunk_documents(docs, capacity, end_id=2)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def best_fit_packing(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the plan for packing the dataset's documents into sequences of at most 1024 tokens."""
    return packing_plan(read_documents(spark, dataset))


def embedding_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98), its cluster, and whether it is retained."""
    return cluster_embeddings(
        read_corpus_table(spark, dataset, "embeddings"), threshold=0.98
    )


def language_id(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, dataset).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
