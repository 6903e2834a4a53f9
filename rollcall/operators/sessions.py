"""Sessionization: group each user's messages into sessions separated by an inactivity gap.

Sessions are stored per day, so new messages only update the rows for their own days. A session that
spans midnight is stored in parts, which ``merge_daily_sessions`` merges.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import DAY, to_micros, micros_between, time_bucket
from rollcall.operators.profiles import filter_keyed_messages

USER_DAY_KEYS = ["user_key", "day"]
_SPAN_COLUMNS = ["first_seen", "last_seen", "message_count"]


def build_partial_sessions(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's messages to one row per ``day`` and time bucket of width ``gap``.

    Messages in the same bucket always share a session. Even for a hot key, the output row count is
    bounded by the number of buckets rather than by message volume.
    """
    buckets = [
        time_bucket("msg_timestamp", DAY).alias("day"),
        time_bucket("msg_timestamp", gap).alias("slot"),
    ]
    return (
        filter_keyed_messages(messages)
        .groupBy("user_key", *buckets)
        .agg(
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
            F.count("*").alias("message_count"),
        )
        .drop("slot")
    )


def build_daily_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions into one row per user and day, with a sorted ``sessions`` array."""
    sessions = _merge_spans(partial_sessions, USER_DAY_KEYS, gap)
    return sessions.groupBy(*USER_DAY_KEYS).agg(
        F.array_sort(F.collect_list(F.struct(*_SPAN_COLUMNS))).alias("sessions")
    )


def to_partial_sessions(daily_sessions: DataFrame) -> DataFrame:
    """Explode the output of ``build_daily_sessions`` into the schema of ``build_partial_sessions``."""
    return daily_sessions.select(*USER_DAY_KEYS, F.inline("sessions"))


def merge_daily_sessions(daily_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge the output of ``build_daily_sessions`` across days into one row per session."""
    return _merge_spans(to_partial_sessions(daily_sessions), ["user_key"], gap)


def _merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        micros_between(previous_end, "first_seen") > to_micros(gap), F.lit(True)
    )
    return (
        spans.withColumn("start", F.when(is_session_start, F.col("first_seen")))
        .withColumn("start", F.max("start").over(window))
        .groupBy(*keys, F.col("start").alias("first_seen"))
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("message_count").alias("message_count"),
        )
    )
