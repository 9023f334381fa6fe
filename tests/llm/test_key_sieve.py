import pytest
from pyspark.sql.functions import lit, xxhash64

from gageledger.llm.key_sieve import apply_bloom_filter


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_others"), [(0, 99_000), (32_000, 300), (2**27, 0)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, broadcast_bytes, most_others
):
    df = spark.range(100_000).withColumns(
        {"key": xxhash64("id"), "block": lit("mine"), "bits": lit(0)}
    )
    filtered = apply_bloom_filter(df, df.filter("id < 1000"), broadcast_bytes).toArrow()
    ids = sorted(filtered["id"].to_pylist())
    assert filtered.column_names == df.columns
    assert ids[:1000] == list(range(1000)) and len(ids) - 1000 <= most_others


def test_keeps_duplicate_rows_and_drops_null_keys(spark):
    df = spark.sql("SELECT explode(array(-7L, -7L, NULL)) AS key")
    assert [row.key for row in apply_bloom_filter(df, df, 1024).collect()] == [-7, -7]
    assert apply_bloom_filter(df, df.limit(0), 1024).isEmpty()
