"""Streaming jobs that maintain per-user state.

Each batch is pre-aggregated by user to reduce skew from hot keys, then compared with the
stored state for only those users.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.operators.dedup import latest_by
from rollcall.operators.profiles import (
    field_changes,
    latest_events,
    population_deltas,
    profile_events,
)
from rollcall.operators.sequences import Sequences
from rollcall.operators.sessions import (
    USER_DAY_KEYS,
    to_partial_sessions,
    build_daily_sessions,
    build_partial_sessions,
    merge_daily_sessions,
)
from rollcall.operators.skew import prefilter_by_keys
from rollcall.schemas import DELETED_COLUMN, MESSAGE_ORDER
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch, Store
from rollcall.sinks.totals import merge_totals
from rollcall.streaming.memory import BATCH_COLUMN, DailyMemory, KeyedMemory
from rollcall.streaming.runtime import each_batch
from rollcall.workspace import cached

PROFILE_FIELDS = (
    "email",
    "name.first",
    "name.last",
    "location.city",
    "location.country",
    "dob.age",
)
WATCHED_FIELDS = ("name.last", "location.city", "location.country", "dob.age", "phone")


def keep_current_users(
    messages: DataFrame, target: FolderTable, fields: Sequence[str] = PROFILE_FIELDS
) -> DataStreamWriter:
    """Upsert each user's latest profile into a keyed table.

    Deletes are retained as hidden tombstones with no profile data, so an older, late-arriving
    message cannot restore a deleted user.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.upsert(
            latest_events(batch_df, fields),
            batch,
            keys=["user_key"],
            order=MESSAGE_ORDER,
        )

    return each_batch(messages, process_batch)


def keep_population(
    messages: DataFrame, target: FolderTable, users: KeyedMemory
) -> DataStreamWriter:
    """Maintain per-country totals of current users by adding each new profile and retracting the previous one."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            latest_events(batch_df, ["location.country", "dob.age"])
        ) as updates_df:
            state_df = users.recall(updates_df, batch, ["user_key"], MESSAGE_ORDER)
            merge_totals(target, population_deltas(updates_df, state_df), batch)
            users.remember(updates_df, batch, ["user_key"], MESSAGE_ORDER)

    return each_batch(messages, process_batch)


def feed_changes(
    messages: DataFrame,
    target: Store,
    last_seen: KeyedMemory,
    fields: Sequence[str] = WATCHED_FIELDS,
) -> DataStreamWriter:
    """Append a change record when a tracked field differs from the user's previous profile in the partition.

    Batches must arrive in offset order within each partition.
    """
    key_columns = ["user_key", "msg_partition"]
    order_columns = ["msg_offset"]

    def process_batch(profiles_df: DataFrame, batch: Batch) -> None:
        with cached(profiles_df):
            history_df = profiles_df.unionByName(
                last_seen.recall(profiles_df, batch, key_columns, order_columns)
            )
            target.append(
                field_changes(
                    history_df,
                    fields,
                    Sequences.sampled(profiles_df, key_columns, order_columns),
                ),
                batch,
            )
            last_seen.remember(
                latest_by(profiles_df, key_columns, order_columns),
                batch,
                key_columns,
                order_columns,
            )

    return each_batch(
        profile_events(messages, fields)
        .filter(~F.col(DELETED_COLUMN))
        .drop(DELETED_COLUMN),
        process_batch,
    )


def keep_sessions(
    messages: DataFrame, target: DailyMemory, gap_minutes: float = 30
) -> DataStreamWriter:
    """Maintain sessions per user and day. A late message may extend a session or merge two sessions."""
    gap = timedelta(minutes=gap_minutes)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            build_daily_sessions(build_partial_sessions(batch_df, gap), gap)
        ) as updates_df:
            state_df = prefilter_by_keys(
                target.recall(updates_df, batch), updates_df.select(*USER_DAY_KEYS)
            )
            combined_df = updates_df.unionByName(
                latest_by(state_df, USER_DAY_KEYS, [BATCH_COLUMN]).drop(BATCH_COLUMN)
            )
            target.remember(
                build_daily_sessions(to_partial_sessions(combined_df), gap), batch
            )

    return each_batch(messages.select("msg_key", "msg_timestamp"), process_batch)


def read_sessions(target: DailyMemory, gap_minutes: float = 30) -> DataFrame:
    """Return one row per stored session. ``gap_minutes`` must match the value passed to ``keep_sessions``."""
    return merge_daily_sessions(
        latest_by(target.read(), USER_DAY_KEYS, [BATCH_COLUMN]),
        timedelta(minutes=gap_minutes),
    )
