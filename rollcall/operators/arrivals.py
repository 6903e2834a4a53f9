"""Message arrival metrics: hourly and daily volume, and lateness within a partition."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
    utc_date,
    floor_div_duration,
)
from rollcall.operators.sequences import Sequences
from rollcall.schemas import MESSAGE_ORDER

HOURS_PER_DAY = 24


def total_value_bytes() -> Column:
    """Sum the sizes of a group's message values, counting tombstones as zero bytes."""
    return F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes")


def hourly_counts(messages_df: DataFrame) -> DataFrame:
    """Count messages per epoch ``hour``, zero-filling gaps between the first and last hour."""
    hours_df = messages_df.select(time_bucket("msg_timestamp", HOUR).alias("hour"))
    # Explode into days first to keep the arrays small even if a bad timestamp is centuries off.
    day_end = F.least(F.col("day_start") + HOURS_PER_DAY - 1, F.col("last"))
    hour_spine_df = (
        hours_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "day_start", F.explode(F.sequence("first", "last", F.lit(HOURS_PER_DAY)))
        )
        .select(F.explode(F.sequence("day_start", day_end)).alias("hour"))
    )
    return hour_spine_df.join(hours_df.groupBy("hour").count(), "hour", "left").select(
        "hour",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("message_count"),
    )


def detect_volume_anomalies(
    messages_df: DataFrame, outage_factor: float = 10, burst_factor: float = 2.5
) -> DataFrame:
    """Classify each hour as normal, outage or burst relative to the median count for that hour of day."""
    count = F.col("message_count")
    median_count = F.col("typical_count")
    status = (
        F.when(median_count == 0, "normal")
        .when(count * outage_factor < median_count, "outage")
        .when(count > median_count * burst_factor, "burst")
        .otherwise("normal")
    )
    hour_of_day_window = Window.partitionBy(F.pmod("hour", F.lit(HOURS_PER_DAY)))
    return (
        hourly_counts(messages_df)
        .select(
            "hour_start",
            count,
            F.percentile(count, 0.5).over(hour_of_day_window).alias("typical_count"),
        )
        .withColumn("verdict", status)
    )


def daily_manifest(archive_df: DataFrame) -> DataFrame:
    """Summarize an archive's message count, value bytes and offset range per day and partition."""
    return archive_df.groupBy("message_date", "msg_partition").agg(
        F.count("*").alias("message_count"),
        total_value_bytes(),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def high_watermarks(messages_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the maximum offset and maximum timestamp, grouped by partition and any ``group_cols``."""
    return messages_df.groupBy("msg_partition", *group_cols).agg(
        F.max("msg_offset").alias("msg_offset"),
        F.max("msg_timestamp").alias("msg_timestamp"),
    )


def block_watermarks(messages_df: DataFrame) -> DataFrame:
    """Return the ``high_watermarks`` of each offset block, the only state that later blocks need from it."""
    return high_watermarks(
        messages_df, _partition_sequences(messages_df).stretch.alias("block")
    ).drop("block")


def with_high_watermark(
    messages_df: DataFrame,
    prior_watermarks_df: DataFrame | None = None,
    block_watermarks_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``high_mark``: the maximum timestamp at any earlier offset in the message's partition.

    ``prior_watermarks_df`` holds the ``high_watermarks`` of preceding messages. Passing ``block_watermarks_df``,
    the ``block_watermarks`` of both inputs combined, avoids a second scan of the messages.
    """
    df = messages_df.withColumn("_is_message", F.lit(True))
    if prior_watermarks_df is not None:
        df = df.unionByName(prior_watermarks_df, allowMissingColumns=True)
    watermarked_df = _partition_sequences(df).with_running(
        df, "high_mark", F.col("msg_timestamp"), F.max, block_watermarks_df
    )
    return watermarked_df.filter("_is_message").select(
        *messages_df.columns, "high_mark"
    )


def with_lateness(
    messages_df: DataFrame,
    tolerance: timedelta,
    prior_watermarks_df: DataFrame | None = None,
    block_watermarks_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``late_seconds``: how far a message lags its high watermark, or null if within the tolerance."""
    lag_micros = micros_between("msg_timestamp", "high_mark")
    late_seconds = F.when(
        lag_micros > to_micros(tolerance),
        floor_div_duration(lag_micros, timedelta(seconds=1)),
    )
    return with_high_watermark(
        messages_df, prior_watermarks_df, block_watermarks_df
    ).select(*messages_df.columns, late_seconds.alias("late_seconds"))


def daily_lateness(
    messages_df: DataFrame, tolerances_minutes: Sequence[int]
) -> DataFrame:
    """Count late messages per day and tolerance, using the same definition as ``with_lateness``."""
    tolerance = F.col("tolerance_minutes")
    is_late = micros_between("msg_timestamp", "high_mark") > tolerance.cast(
        "long"
    ) * to_micros(timedelta(minutes=1))
    return (
        with_high_watermark(messages_df.select(*MESSAGE_ORDER))
        .withColumn(
            "tolerance_minutes", F.explode(F.lit(sorted(set(tolerances_minutes))))
        )
        .groupBy(utc_date("msg_timestamp").alias("message_date"), tolerance)
        .agg(
            F.count("*").alias("message_count"), F.count_if(is_late).alias("late_count")
        )
        .withColumn("late_share", F.col("late_count") / F.col("message_count"))
    )


def _partition_sequences(messages_df: DataFrame) -> Sequences:
    return Sequences.in_blocks(messages_df, ["msg_partition"], ["msg_offset"])
