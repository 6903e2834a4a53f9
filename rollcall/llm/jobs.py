"""Jobs that run the operators with production settings on the tables in a data directory.

Each job takes a SparkSession and a directory containing ``documents.parquet`` and, where needed,
``labels.parquet`` or ``embeddings.parquet``. Jobs output hashes instead of texts and token lists so
that runs can be compared cheaply; the underlying operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import BytePairCodec
from rollcall.llm.corpus import sanitize_text, resolve_tokenizer_path
from rollcall.llm.exact_dedup import find_exact_duplicates
from rollcall.llm.language_model import score_documents
from rollcall.llm.line_dedup import drop_common_lines
from rollcall.llm.mixing import DataMixture
from rollcall.llm.near_dedup import find_near_duplicates
from rollcall.llm.neighbours import VectorIndex
from rollcall.llm.quality import QualityModel, train_quality_model
from rollcall.llm.sharding import assign_shards
from rollcall.llm.token_counts import count_tokens

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and the hash of the remaining text."""
    cleaned_df = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    encoded_df = _read_texts(spark, data_dir).withColumn(
        "coded", load_bpe_codec(tokenizer_dir).round_trip()
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("coded.token_ids").cast("array<string>"), ","), 256
        ).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels for a third of the documents are held out for testing."""
    scored_df = build_quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 256
) -> DataFrame:
    """Return each document's shard assignment and text size in bytes."""
    sharded_df = assign_shards(_read_texts(spark, data_dir), num_shards)
    return sharded_df.select(
        "doc_id", "shard", F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id of the document kept."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out a tenth of the documents."""
    return score_documents(_read_texts(spark, data_dir), held_out=_in_fold(0, of=10))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under the highest-scoring segmentation into vocabulary pieces."""
    return count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    ).drop("text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return train_quality_model(_read_texts(spark, data_dir), labels)


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Build a training mix with a budget of 1.5 times the corpus size and at most two epochs per source."""
    return DataMixture(docs, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)


def load_bpe_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
