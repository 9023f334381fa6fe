"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All but the last return only the `documents` columns.
Texts may be of any length, rows with null or duplicate ids are evaluated on their own text, and empty
input produces empty output. Stages that run Python code lower the session's Arrow batch size limit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gageledger.llm.batches import limit_arrow_batches
from gageledger.llm.decontamination import drop_contaminated
from gageledger.llm.language_id import fit_language_model, filter_by_language_score
from gageledger.llm.line_dedup import dedup_lines
from gageledger.llm.queries import packing_plan, read_corpus_table, read_documents
from gageledger.llm.simhash import drop_near_duplicates
from gageledger.runtime import releasing_shuffles, new_scratch_path, scratch_space

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on `docs` and drop texts that are null, have no letters or lack a confident prediction.

    A null `lang` only excludes a row from training. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batches(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars` on changed rows. Keeps all rows, even with null or empty text."""
    deduped = dedup_lines(docs.select(*DOCUMENT_COLUMNS), min_chars=40, min_docs=5)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null and empty texts form one cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the dataset's `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1024 tokens. A null or empty text contributes only its EOS token."""
    limit_arrow_batches(spark)
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_space(spark), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
