"""Streaming tables: running aggregates, current users, sessions and routed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import DETAIL
from rollcall.streaming import aggregates, matching, routing, users
from rollcall.streaming.memory import DailyMemory, KeyedMemory
from rollcall.streaming.replay import Replay
from rollcall.streaming.tuning import SMALL_STATE_PARTITIONS


def city_summary_upsert_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the count and mean age per country and city, upserting only the cities that changed.

    Unlike the country summary, this table has too many rows to overwrite after every batch.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("city-summary")
        replay.run(aggregates.keep_city_summary(replay.stream(), table))
    return table.read()


def hourly_country_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the count and mean age per hour and country, updating past hours for late messages.

    Late messages are never dropped, so an hourly row is never final; see also ``closed_hours_stream``.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("hourly-summary")
        replay.run(aggregates.keep_hourly_summary(replay.stream(), table))
    return table.read()


def closed_hours_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lateness_minutes: float = 120,
    batches: int = 3,
) -> DataFrame:
    """Append each country's hourly window once, when it closes, so rows are final and state stays small.

    A partition closes a window at its first message that is ``lateness_minutes`` past the window end,
    and drops subsequent messages for that window. A window is appended once all partitions have closed
    it, so the log's last windows are still open when the run ends. The result does not depend on the
    number of ``batches``.
    """
    with Replay(spark, data_dir, target, batches) as replay:
        table = replay.table("closed-hours")
        open_hours = replay.table("open-hours")
        messages = replay.messages_in_order(in_step=True)
        replay.run(
            aggregates.append_closed_hours(
                messages, table, open_hours, lateness_minutes
            )
        )
    return table.read()


def sliding_throughput_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain message, tombstone and byte counts per partition over sliding windows.

    Windows are 15 minutes long and slide every 5 minutes, so each message is counted in three.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("throughput")
        replay.run(aggregates.keep_throughput(replay.stream(), table))
    return table.read()


def approx_distinct_users_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain an approximate distinct user count per country using fixed-size state.

    The estimate has a standard error below one percent. The accompanying message count is exact.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("distinct-users")
        replay.run(
            aggregates.keep_distinct_users(replay.stream(), table),
            max_partitions=SMALL_STATE_PARTITIONS,
        )
    return table.read()


def current_users_upsert_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each user's current profile, applying upserts and deletes in message order.

    Malformed messages and stale, out-of-order messages are ignored. Returns one row per user who
    has not been deleted, with the timestamp of their latest profile.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("current-users")
        replay.run(users.keep_current_users(replay.stream(), table))
    return (
        table.read()
        .withColumnRenamed("msg_timestamp", "updated_at")
        .drop("msg_partition", "msg_offset")
    )


def live_population_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the current user count and mean age per country as users sign up, move or are deleted.

    Each user is counted once, in the country of their latest profile. A country with no remaining
    users is removed from the table.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("population")
        user_state = KeyedMemory(spark, replay.folder("residents"))
        replay.run(users.keep_population(replay.stream(), table, user_state))
    return table.read().select(
        "country", F.col("user_count").alias("people_count"), "avg_age"
    )


def profile_change_feed_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert the stream of full profiles into a field-level change feed, with old and new values as strings.

    Tracks surname, city, country, age and phone. Each profile is compared with the user's previous
    profile in the same partition, skipping any malformed messages and tombstones in between.
    """
    with Replay(spark, data_dir, target) as replay:
        change_feed = replay.table("changes")
        profile_state = KeyedMemory(spark, replay.folder("last-profiles"))
        replay.run(
            users.feed_changes(replay.messages_in_order(), change_feed, profile_state)
        )
    return change_feed.read()


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    gap_minutes: float = 30,
) -> DataFrame:
    """Sessionize each user's activity, ending a session after an inactivity gap longer than ``gap_minutes``.

    Returns every session, including open ones, with its first and last timestamps and message count.
    """
    with Replay(spark, data_dir, target) as replay:
        session_state = DailyMemory(spark, replay.folder("sessions"))
        replay.run(users.keep_sessions(replay.stream(), session_state, gap_minutes))
    return users.read_sessions(session_state, gap_minutes)


def message_quarantine_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Accept messages that are valid for the summary, and return the quarantined ones with rejection reasons.

    The reason is the first match among null_value, not_object, no_country, no_age and
    age_out_of_range. The quarantine retains the original bytes, so messages can be repaired later.
    """
    with Replay(spark, data_dir, target) as replay:
        accepted = replay.table("accepted")
        quarantine = replay.table("quarantine")
        replay.run(routing.quarantine_faulty(replay.stream(), accepted, quarantine))
    value_bytes = F.length("msg_value").alias("value_bytes")
    return quarantine.read().select(
        "msg_partition", "msg_offset", "reason", value_bytes
    )


def late_message_routing_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tolerance_minutes: float = 60,
) -> DataFrame:
    """Route late messages to a side table for later correction, and return them.

    A message is late if an earlier offset in its partition has a timestamp more than ``tolerance_minutes``
    ahead of its own. Unlike a watermark, this does not depend on batch boundaries.
    """
    with Replay(spark, data_dir, target) as replay:
        on_time, late, high_water_marks = (
            replay.table(name) for name in ("on-time", "late", "high-marks")
        )
        replay.run(
            routing.divert_late(
                replay.messages_in_order(),
                on_time,
                late,
                high_water_marks,
                tolerance_minutes,
            )
        )
    return late.read().select(
        "msg_partition", "msg_offset", "msg_timestamp", "late_seconds"
    )


def retry_dedup_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate producer retries and maintain the country summary over the remaining messages.

    A duplicate has the same key, value and timestamp, and may arrive in any partition, any number of
    batches later.
    """
    with Replay(spark, data_dir, target) as replay:
        deduplicated = replay.table("cleaned-log")
        totals = replay.table("send-totals")
        dedup_state = DailyMemory(spark, replay.folder("send-digests"))
        replay.run(
            routing.drop_retries(replay.stream(), deduplicated, totals, dedup_state)
        )
    return totals.read().select("country", "user_count", "avg_age")


def known_user_lookup_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Label each message as from a new or known user by looking up its email in the detail table.

    Email matching ignores case and surrounding spaces. The status is one of no_email, new,
    known_same_country or known_other_country.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("marked-messages")
        replay.run(
            matching.mark_known_users(
                replay.stream(), DETAIL.read(spark, data_dir), table
            )
        )
    return table.read()
