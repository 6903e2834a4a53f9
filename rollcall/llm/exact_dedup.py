"""Exact deduplication by tree aggregation of sorted digest runs, using only built-in Spark functions.

Each input partition writes one run, sorted by a short digest of the text. Each round merges ``fan_in``
adjacent runs, as in a binomial tree of that radix, until a single run remains. A merge keeps one entry
per text: the highest-priority row so far and the number of copies. To guard against digest collisions,
entries at every level are merged only if their full SHA-256 and length also match.

Each merge is a sort-based aggregation partitioned by digest, so even the root run is distributed
across tasks. A run holds each text once, regardless of how many duplicates it has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    WHITESPACE_PATTERN,
    apply_dedup_decisions,
    with_doc_key,
    dedup_priority,
    sanitize_text,
)
from rollcall.workspace import materialize_with_metric

_FINGERPRINT_COLUMNS = ["digest", "sha256", "bytes"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore_pattern: str = WHITESPACE_PATTERN,
    fan_in: int = 8,
    digest_bits: int = 60,
) -> DataFrame:
    """Group rows whose texts are identical after removing all matches of ``ignore_pattern``.

    Each group keeps the row with the most code points in its original text, breaking ties by smallest
    id. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the hash of the
    normalized text) for every input row.

    Null text is treated as empty, and long texts are compared in full. Null ids sort last. Identical
    rows each count towards ``group_size``, and exactly one row per group is ``kept``. Other columns
    only break ties between equal ids. Empty input produces empty output.
    """
    return _mark_duplicates(docs, ignore_pattern, fan_in, digest_bits).drop("key")


def drop_exact_duplicates(
    docs: DataFrame, *, ignore_pattern: str = WHITESPACE_PATTERN, fan_in: int = 8
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return apply_dedup_decisions(docs, _mark_duplicates(docs, ignore_pattern, fan_in))


def _mark_duplicates(
    docs: DataFrame, ignore_pattern: str, fan_in: int, digest_bits: int = 60
) -> DataFrame:
    if fan_in < 2 or not 0 < digest_bits <= 60:
        raise ValueError("fan_in must be at least 2, and digest_bits from 1 to 60")
    leaf_runs, max_run_id = materialize_with_metric(
        _fingerprint_partitions(docs, ignore_pattern, digest_bits),
        "digest-runs",
        F.max("run"),
    )
    priority = dedup_priority((-F.col("code_points")).alias("shortness"))
    merged_runs = _merge(
        leaf_runs.select(
            "run",
            *_FINGERPRINT_COLUMNS,
            priority.alias("best"),
            F.lit(1).alias("copies"),
        ),
        fan_in,
    )
    while max_run_id := max_run_id // fan_in:
        merged_runs = _merge(merged_runs, fan_in)

    # Look up each group once per leaf run, so that a heavily duplicated text does not skew the join.
    duplicate_groups = merged_runs.filter("copies > 1").drop("run")
    groups_by_run = (
        leaf_runs.select("run", *_FINGERPRINT_COLUMNS)
        .distinct()
        .join(duplicate_groups, _FINGERPRINT_COLUMNS)
    )
    is_unique = F.isnull("copies")
    return leaf_runs.join(groups_by_run, ["run", *_FINGERPRINT_COLUMNS], "left").select(
        "key",
        "key.doc_id",
        F.when(is_unique, F.col("key.doc_id"))
        .otherwise(F.col("best.key.doc_id"))
        .alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def _fingerprint_partitions(
    docs: DataFrame, ignore_pattern: str, digest_bits: int
) -> DataFrame:
    text = sanitize_text("doc.text")
    normalized_text = (
        F.regexp_replace(text, ignore_pattern, "") if ignore_pattern else text
    )
    df = with_doc_key(docs).select(
        "key", F.length(text).alias("code_points"), normalized_text.alias("rest")
    )
    df = df.select(
        "key",
        "code_points",
        F.sha2("rest", 256).alias("hex"),
        F.octet_length("rest").alias("bytes"),
    )
    return df.select(
        F.spark_partition_id().alias("run"),
        F.shiftright(
            F.conv(F.substring("hex", 1, 15), 16, 10).cast("long"), 60 - digest_bits
        ).alias("digest"),
        F.unhex("hex").alias("sha256"),
        "bytes",
        "code_points",
        "key",
        F.monotonically_increasing_id().alias("row"),
    ).sortWithinPartitions(*_FINGERPRINT_COLUMNS)


def _merge(runs: DataFrame, fan_in: int) -> DataFrame:
    """Run one level of the tree aggregation, merging every ``fan_in`` adjacent runs."""
    parent_run = F.floor(F.col("run") / fan_in).alias("run")
    return runs.groupBy(parent_run, *_FINGERPRINT_COLUMNS).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )
