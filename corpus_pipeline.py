"""Pipeline from raw documents to token IDs: quality filtering, exact and near dedup, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve the input columns. See the operator docstrings for how nulls, empty texts and
duplicate rows are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.corpus import sanitize_text
from rollcall.llm.exact_dedup import drop_exact_duplicates
from rollcall.llm.near_dedup import drop_near_duplicates
from rollcall.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Keep all rows if there are no labels."""
    return jobs.build_quality_model(spark, sf_dir).keep_good(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to reach each source's target share. Recompute ``n_chars`` if present."""
    mixed_df = jobs.build_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and a flag for whether decoding round-trips."""
    round_trip = jobs.load_bpe_codec().round_trip()
    token_columns = {
        "token_ids": round_trip["token_ids"],
        "n_tokens": F.size(round_trip["token_ids"]).cast("long"),
    }
    return docs.withColumns(
        {**token_columns, "decodes_back": round_trip["decoded"] == sanitize_text()}
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
