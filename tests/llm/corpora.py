"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "doc",
    "node",
    "key",
    "start",
    "count",
    "rank",
    "line",
    "piece",
    "bytes",
    "tokens",
    "matches",
    "score",
    "n_lines",
    "offset",
    "part",
    "vector",
    "group",
    "features",
    "tree",
    "a.b",
)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns that collide with internal column names."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


class TextGenerator(random.Random):
    """Random generator for synthetic text."""

    def words(self, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß") -> str:
        return " ".join(
            "".join(self.choices(alphabet, k=self.randint(3, 8))) for _ in range(count)
        )

    def retouched(self, text: str, num_replacements: int = 1) -> str:
        words = text.split(" ")
        for _ in range(num_replacements):
            words[self.randrange(len(words))] = self.words(1)
        return " ".join(words)

    def odd_rows(self) -> list[tuple]:
        """Return edge cases: null, empty, blank, non-Latin and very long texts; null and duplicate ids; a duplicate row."""
        duplicate_row = (9006, self.words(60))
        return [
            (9000, None),
            (9001, ""),
            (9002, " \n\t\n"),
            (9003, "日本語のテキスト 😀\u00a0\u2003x\r\n\0"),
            (9004, self.words(30_000)),
            (9005, self.words(50)),
            (9005, self.words(50)),
            duplicate_row,
            duplicate_row,
            (None, self.words(50)),
            (None, self.words(50)),
            (None, None),
            (-(2**63), "x"),
            (2**63 - 1, "Y z"),
        ]
