"""Topic analysis: key partitioning, duplicate messages, retention sizing and log compaction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.dates import HOUR, time_bucket, utc_date
from rollcall.functions.ids import key_checksum
from rollcall.operators.arrivals import total_value_bytes
from rollcall.operators.dedup import latest_by
from rollcall.operators.profiles import filter_keyed_messages
from rollcall.operators.records import with_parsed_record
from rollcall.operators.sequences import Sequences
from rollcall.schemas import MESSAGE_ORDER
from rollcall.workspace import materialize


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span partitions. The main partition has the most messages, with ties going to the lowest ID."""
    key_partition_counts = (
        filter_keyed_messages(messages).groupBy("user_key", "msg_partition").count()
    )
    return (
        key_partition_counts.groupBy("user_key")
        .agg(
            F.count("*").alias("partition_count"),
            F.min_by("msg_partition", F.struct(-F.col("count"), "msg_partition")).alias(
                "main_partition"
            ),
            F.sum("count").alias("message_count"),
            (F.sum("count") - F.max("count")).alias("stray_count"),
        )
        .filter(F.col("partition_count") > 1)
    )


def simulate_partition_load(
    messages: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Simulate partitioning keyed messages by key checksum for each candidate partition count.

    ``imbalance`` is the ratio of the largest partition's load to the mean load. Each task pre-aggregates
    its message counts per partition, so keys are never shuffled.
    """
    partition_count = F.col("partition_count")
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .select(key_checksum().alias("checksum"))
        .withColumn("partition_count", F.explode(F.lit(sorted(set(partition_counts)))))
        .groupBy(partition_count, F.col("checksum") % partition_count)
        .count()
        .groupBy(partition_count)
        .agg(
            (partition_count - F.count("*")).alias("empty_partitions"),
            F.max("count").alias("max_messages"),
            (F.max("count") * partition_count / F.sum("count")).alias("imbalance"),
        )
    )


def count_daily_message_kinds(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per day and kind, classifying each message against its key's previous one.

    A value that is not a JSON object is classified as ``junk`` and skipped when finding the previous
    message. Other values are compared by SHA-256 digest to avoid shuffling the payloads.
    """
    digest = F.col("digest")
    previous = F.col("before")
    duplicate_kind = F.when(
        previous["msg_timestamp"] == F.col("msg_timestamp"), "retry"
    ).otherwise("resend")
    kind = (
        F.when(F.col("is_junk"), "junk")
        .when(F.col("msg_key").isNull(), "no_key")
        .when(
            previous.isNotNull() & previous["digest"].eqNullSafe(digest), duplicate_kind
        )
        .when(digest.isNull(), "deletion")
        .when(previous["digest"].isNull(), "sign_up")
        .otherwise("change")
    )
    message_digests = with_parsed_record(messages, StructType()).select(
        "msg_key",
        *MESSAGE_ORDER,
        (F.isnotnull("msg_value") & ~F.col("is_object")).alias("is_junk"),
        F.unhex(F.sha2("msg_value", 256)).alias("digest"),
        F.length("msg_value").alias("size"),
    )
    message_digests = materialize(message_digests, "sends")
    return (
        Sequences.sampled(message_digests, ["msg_key", "is_junk"], MESSAGE_ORDER)
        .with_previous(message_digests, "before", F.struct("digest", "msg_timestamp"))
        .groupBy(
            utc_date("msg_timestamp").alias("message_date"), kind.alias("message_kind")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.coalesce("size", F.lit(0))).alias("value_bytes"),
        )
    )


def compute_peak_retention(
    messages: DataFrame, retention_hours: Sequence[int]
) -> DataFrame:
    """Compute peak message count and value bytes per retention period and partition, over rolling hourly buckets."""
    hourly_totals = messages.groupBy(
        "msg_partition", time_bucket("msg_timestamp", HOUR).alias("hour")
    ).agg(F.count("*").alias("message_count"), total_value_bytes())

    def sum_retained(hours: int) -> Column:
        retention_window = (
            Window.partitionBy("msg_partition")
            .orderBy("hour")
            .rangeBetween(1 - hours, 0)
        )
        sums = [
            F.sum(name).over(retention_window).alias(name)
            for name in ("message_count", "value_bytes")
        ]
        return F.struct(F.lit(hours).alias("retention_hours"), *sums)

    return (
        hourly_totals.select(
            "msg_partition", F.array(*map(sum_retained, retention_hours)).alias("held")
        )
        .select("msg_partition", F.inline("held"))
        .groupBy("retention_hours", "msg_partition")
        .agg(
            F.max("message_count").alias("peak_messages"),
            F.max("value_bytes").alias("peak_bytes"),
        )
    )


def compact_messages(messages: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Keep the latest message per key and partition, plus all messages with a null key.

    Tombstones within ``tombstone_retention`` of the log's latest timestamp are retained, so that
    lagging consumers still see the deletion.
    """
    max_timestamp = messages.agg(F.max("msg_timestamp")).scalar()
    is_expired = F.col("msg_value").isNull() & (
        F.col("msg_timestamp") < max_timestamp - tombstone_retention
    )
    has_key = F.col("msg_key").isNotNull()
    latest_messages = latest_by(
        messages.filter(has_key), ["msg_key", "msg_partition"], ["msg_offset"]
    )
    return latest_messages.filter(~is_expired).unionByName(messages.filter(~has_key))


def compare_partition_sizes(
    messages: DataFrame, retained_messages: DataFrame
) -> DataFrame:
    """Compare message count and value bytes per partition between the full log and ``retained_messages``."""
    original_sizes = messages.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"), total_value_bytes()
    )
    retained_sizes = retained_messages.groupBy("msg_partition").agg(
        F.count("*").alias("kept_count"),
        F.count_if(F.col("msg_value").isNull()).alias("kept_deletions"),
        total_value_bytes().alias("kept_bytes"),
    )
    return original_sizes.join(retained_sizes, "msg_partition", "left").fillna(0)
