"""Running aggregates by country, city, hour and partition. Each task combines its rows before the shuffle.

``max_lateness`` is a watermark such as ``"3 days"``. With it, state for older windows is freed and
later messages are dropped. Without it no message is lost and state grows with the number of windows.
"""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.functions.dates import (
    HOUR,
    to_micros,
    time_bucket_start,
    time_bucket,
    floor_div_duration,
)
from rollcall.operators.arrivals import (
    high_watermarks,
    total_value_bytes,
    with_high_watermark,
)
from rollcall.operators.records import parse_records
from rollcall.operators.sketches import estimate_distinct_users
from rollcall.operators.summary import (
    add_up,
    to_signed_totals,
    summarize,
    with_country_and_age,
)
from rollcall.schemas import MESSAGE_ORDER, prune_user_schema
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch, Store
from rollcall.sinks.totals import merge_totals
from rollcall.streaming.runtime import each_batch
from rollcall.workspace import cached

logger = logging.getLogger(__name__)

_HOUR_COUNTRY_KEYS = ("hour", "country")


def keep_totals(messages: DataFrame, target: FolderTable) -> DataStreamWriter:
    """Add each batch to stored totals per country.

    The table is the job's only state, so it can begin with totals for messages that have left the log.
    """
    return each_batch(
        to_signed_totals(with_country_and_age(messages)), partial(merge_totals, target)
    )


def keep_city_summary(messages: DataFrame, target: Store) -> DataStreamWriter:
    """Upsert count and mean age of the cities that each batch touched."""
    records = parse_records(
        messages, prune_user_schema("location.city", "location.country", "dob.age")
    )
    cities = summarize(records, "location.country", "location.city", age="dob.age")
    return _upsert_changes(cities, target, ["country", "city"])


def keep_hourly_summary(
    messages: DataFrame, target: Store, max_lateness: str | None = None
) -> DataStreamWriter:
    """Upsert count and mean age per hour and country. A late message corrects its own hour."""
    rows = with_country_and_age(_with_optional_watermark(messages, max_lateness))
    hours = _with_window_start(
        summarize(rows, F.window("msg_timestamp", "1 hour"), "country")
    )
    return _upsert_changes(hours, target, ["window_start", "country"])


def append_closed_hours(
    messages: DataFrame,
    target: Store,
    open_hours: FolderTable,
    lateness_minutes: float = 120,
) -> DataStreamWriter:
    """Append each hour's count and mean age per country once, when all partitions have closed the hour.

    A partition closes an hour with its first message that is ``lateness_minutes`` past the hour's end,
    and its later messages for that hour are dropped. Unlike a watermark, this does not depend on where
    batches end, as long as they continue each partition in offset order. A silent partition keeps
    hours open, and one that first appears after an hour was appended cannot add to it.

    ``open_hours`` is written last. It holds each partition's high mark and the totals still to come.
    """

    def first_open(mark: str) -> Column:
        return floor_div_duration(
            F.unix_micros(mark) - to_micros(timedelta(minutes=lateness_minutes)), HOUR
        )

    def close(arrived: DataFrame, batch: Batch) -> None:
        if open_hours.holds(batch):
            return
        with cached(arrived):
            state = (
                open_hours.read() if open_hours.exists() else _empty_open_hours(arrived)
            )
            earlier = state.filter(F.isnotnull("msg_partition")).select(*MESSAGE_ORDER)
            appended_before = state.agg(F.max("closed_before")).scalar()
            limit = F.greatest(first_open("high_mark"), appended_before)
            # Dropped messages are counted under a null hour.
            hour = F.when(limit.isNull() | (F.col("hour") >= limit), F.col("hour"))
            added = to_signed_totals(
                with_high_watermark(arrived, earlier).withColumn("hour", hour),
                keys=_HOUR_COUNTRY_KEYS,
            )
            totals = add_up(
                added.union(state.filter(F.isnotnull("hour")).select(*added.columns)),
                _HOUR_COUNTRY_KEYS,
            )

            marks = high_watermarks(arrived.select(*MESSAGE_ORDER).union(earlier))
            slowest = marks.agg(F.min("msg_timestamp").alias("mark"))
            (reached,) = slowest.select(
                F.greatest(first_open("mark"), appended_before)
            ).first()
            closed_before = F.lit(reached).cast("long")
            with cached(totals):
                if (
                    dropped := totals.filter(F.isnull("hour"))
                    .agg(F.sum("user_count"))
                    .first()[0]
                ):
                    logger.warning(
                        "Batch %d dropped %d messages whose hour had closed",
                        batch.number,
                        dropped,
                    )
                closed = totals.filter(F.col("hour") < closed_before)
                window_start = time_bucket_start(F.col("hour"), HOUR).alias(
                    "window_start"
                )
                target.append(
                    closed.select(window_start, "country", "user_count", "avg_age"),
                    batch,
                )
                state = totals.filter(F.col("hour") >= closed_before).unionByName(
                    marks, allowMissingColumns=True
                )
                open_hours.replace(
                    state.withColumn("closed_before", closed_before), batch
                )

    rows = with_country_and_age(messages).select(*MESSAGE_ORDER, "country", "age")
    return each_batch(
        rows.withColumn("hour", time_bucket("msg_timestamp", HOUR)), close
    )


def keep_throughput(
    messages: DataFrame,
    target: Store,
    length: str = "15 minutes",
    every: str = "5 minutes",
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Upsert each partition's messages, deletions and bytes in sliding windows."""
    windows = (
        _with_optional_watermark(messages, max_lateness)
        .groupBy(F.window("msg_timestamp", length, every), "msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("msg_value").isNull()).alias("tombstone_count"),
            total_value_bytes(),
        )
    )
    return _upsert_changes(
        _with_window_start(windows), target, ["window_start", "msg_partition"]
    )


def keep_distinct_users(messages: DataFrame, target: Store) -> DataStreamWriter:
    """Replace the target with estimated users per country. State is one sketch for each country."""
    return each_batch(estimate_distinct_users(messages), target.replace, "complete")


def _upsert_changes(
    aggregate: DataFrame, target: Store, keys: list[str]
) -> DataStreamWriter:
    return each_batch(
        aggregate,
        lambda changed, batch: target.upsert(changed, batch, keys=keys),
        "update",
    )


def _empty_open_hours(arrived: DataFrame) -> DataFrame:
    numbers = dict.fromkeys(
        ["user_count", "age_count", "age_sum", "closed_before"],
        F.lit(None).cast("long"),
    )
    return arrived.limit(0).withColumns(numbers)


def _with_optional_watermark(
    messages: DataFrame, max_lateness: str | None
) -> DataFrame:
    return (
        messages.withWatermark("msg_timestamp", max_lateness)
        if max_lateness
        else messages
    )


def _with_window_start(windows: DataFrame) -> DataFrame:
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )
