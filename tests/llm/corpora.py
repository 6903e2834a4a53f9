"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = [
    "key",
    "doc",
    "row",
    "hash",
    "digest",
    "count",
    "size",
    "kept",
    "slot",
    "tag",
    "whole",
    "_salt",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    common_line = "A line of more than forty characters, É included."
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\v\f\r", None),
        (4, generate_text(rng, 60_000), "b"),
        (5, duplicate_text, "b"),
        (5, duplicate_text, "b"),
        (5, duplicate_text, "c"),
        (None, duplicate_text, "c"),
        (None, None, None),
        (6, f"{common_line}\n{common_line}\n\nshort", "é"),
        (6, f"other text under the same id\n {common_line.upper()}\r", "Z"),
        (None, common_line, "Z"),
        *[
            (doc_id, f"{generate_text(rng, 9)}\n{common_line}\n", "a")
            for doc_id in range(7, 12)
        ],
        (-3, "x" * 20_000, "a"),
        (12, "no\xa0break\u2003wide\x1c\x85 😀 İß\x00", "😀"),
    ]


def make_corpus_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(rows)).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_documents(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
