"""Delivery checks: whether fetched users reached the message log, and with what latency.

Both joins use the message key plus a time bucket as the join key, so a fetch is only compared with
messages close to it in time. Keys that are skewed even within one bucket are also salted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import micros_between, time_bucket, floor_div_duration
from rollcall.operators.skew import salted_join
from rollcall.schemas import MESSAGE_ORDER, POSITION_COLUMNS
from rollcall.workspace import materialize

_JOIN_KEYS = ["msg_key", "slot"]
_FETCH_COLUMNS = ["response_id", "result_index", "fetched_at"]


def find_undelivered(
    fetched: DataFrame, messages: DataFrame, max_delay: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return fetched users that have a key but no non-null message within ``max_delay`` after the fetch.

    Buckets are ``max_delay`` long, so the delivery window spans the end of one and the start of the next.
    Checking the last message of the first bucket and the first of the second avoids a many-to-many join.
    """
    bucket = time_bucket("msg_timestamp", max_delay)
    message_time = F.col("msg_timestamp")
    message_bounds = (
        _filter_published(messages)
        .select(
            "msg_key",
            message_time,
            F.posexplode(F.array(bucket, bucket - 1)).alias("slots_ahead", "slot"),
        )
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.max(F.when(F.col("slots_ahead") == 0, message_time)).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("slots_ahead") == 1, message_time)).alias(
                "first_in_next"
            ),
        )
    )
    fetch_time = F.col("fetched_at")
    is_delivered = (F.col("last_in_slot") >= fetch_time) | (
        F.col("first_in_next") <= fetch_time + max_delay
    )
    bucketed = fetched.filter(F.col("msg_key").isNotNull()).withColumn(
        "slot", time_bucket(fetch_time, max_delay)
    )
    joined = salted_join(
        materialize(bucketed, "fetched-users"), message_bounds, _JOIN_KEYS, "left"
    )
    return joined.filter(~is_delivered.eqNullSafe(True)).select(*fetched.columns)


def build_delivery_events(
    fetched: DataFrame, messages: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Union fetches and messages into batch or streaming events with a key and time bucket but no payload.

    Each fetch is emitted for both buckets that its delivery window overlaps.
    """
    bucket = time_bucket("fetched_at", max_delay)
    fetches = fetched.select(
        "msg_key", F.explode(F.array(bucket, bucket + 1)).alias("slot"), *_FETCH_COLUMNS
    )
    published = _filter_published(messages).select(
        "msg_key", time_bucket("msg_timestamp", max_delay).alias("slot"), *MESSAGE_ORDER
    )
    return fetches.filter(F.col("msg_key").isNotNull()).unionByName(
        published, allowMissingColumns=True
    )


def match_new_deliveries(
    new_events: DataFrame, previous_events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each fetch to its user's messages in the delivery window, unless both are in ``previous_events``.

    Both inputs come from ``build_delivery_events`` and should be cached. Repeated fetches are deduplicated.
    """
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        previous_events.withColumn("is_new", F.lit(False))
    )
    fetch_time = F.col("fetched_at")
    message_time = F.col("msg_timestamp")
    fetches = (
        events.filter(fetch_time.isNotNull())
        .groupBy(*_JOIN_KEYS, *_FETCH_COLUMNS)
        .agg(F.every("is_new").alias("new_fetch"))
    )
    published = events.filter(message_time.isNotNull()).drop(*_FETCH_COLUMNS)
    delay_ms = floor_div_duration(
        micros_between(fetch_time, message_time), timedelta(milliseconds=1)
    )
    return (
        salted_join(published, fetches, _JOIN_KEYS)
        .filter(
            (F.col("is_new") | F.col("new_fetch"))
            & message_time.between(fetch_time, fetch_time + max_delay)
        )
        .select(
            "response_id", "result_index", *POSITION_COLUMNS, delay_ms.alias("delay_ms")
        )
    )


def _filter_published(messages: DataFrame) -> DataFrame:
    return messages.filter(
        F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
    )
