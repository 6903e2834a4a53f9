"""User profile state and history derived from the log. A user is identified by a non-null message key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_date
from rollcall.functions.text import decode_utf8
from rollcall.operators.dedup import latest_by
from rollcall.operators.records import with_parsed_record
from rollcall.operators.sequences import Sequences
from rollcall.operators.summary import to_signed_totals
from rollcall.schemas import (
    DELETED_COLUMN,
    MESSAGE_ORDER,
    to_flat_column_name,
    prune_user_schema,
)


def filter_keyed_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null key and add the decoded key as ``user_key``."""
    return messages.filter(F.col("msg_key").isNotNull()).withColumn(
        "user_key", decode_utf8("msg_key")
    )


def profile_events(messages: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return profile updates and tombstones with the given fields flattened, dropping malformed messages."""
    is_tombstone = F.col("msg_value").isNull()
    flat_columns = [F.col(path).alias(to_flat_column_name(path)) for path in paths]
    return (
        with_parsed_record(filter_keyed_messages(messages), prune_user_schema(*paths))
        .filter(is_tombstone | F.col("is_object"))
        .select(
            "user_key",
            *MESSAGE_ORDER,
            is_tombstone.alias(DELETED_COLUMN),
            *flat_columns,
        )
    )


def latest_events(messages: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the latest profile update or tombstone for each user."""
    return latest_by(profile_events(messages, paths), ["user_key"], MESSAGE_ORDER)


def deleted_users(messages: DataFrame) -> DataFrame:
    """Return the users whose latest message is a tombstone."""
    events = filter_keyed_messages(messages).select(
        "user_key", *MESSAGE_ORDER, F.col("msg_value").isNull().alias(DELETED_COLUMN)
    )
    return (
        latest_by(events, ["user_key"], MESSAGE_ORDER)
        .filter(DELETED_COLUMN)
        .select("user_key")
    )


def population_deltas(
    incoming_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Compute deltas to the country totals from a batch's ``latest_events`` and the same users' stored events.

    An event newer than the stored one retracts the old profile and adds the new one. A
    tombstone has no profile to add or retract.
    """
    event = F.struct(
        F.struct(*MESSAGE_ORDER).alias("order"),
        DELETED_COLUMN,
        F.col("location_country").alias("country"),
        F.col("dob_age").alias("age"),
    )
    new, old = F.col("new"), F.col("old")
    signed_profiles = (
        incoming_events.select("user_key", event.alias("new"))
        .join(stored_events.select("user_key", event.alias("old")), "user_key", "left")
        .filter(old.isNull() | (new["order"] > old["order"]))
        .select(
            F.inline(
                F.array(
                    new.withField("sign", F.lit(1)), old.withField("sign", F.lit(-1))
                )
            )
        )
        .filter(~F.col(DELETED_COLUMN))
    )
    return to_signed_totals(signed_profiles, F.col("sign"))


def location_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country and city, with numbered versions.

    A location change or a tombstone closes a version. The current version has a null ``valid_to``.
    """
    users = Sequences.sampled(
        filter_keyed_messages(messages), ["user_key"], MESSAGE_ORDER
    )
    events = profile_events(messages, ["location.country", "location.city"]).select(
        "user_key",
        *MESSAGE_ORDER,
        F.when(
            ~F.col(DELETED_COLUMN), F.struct("location_country", "location_city")
        ).alias("place"),
    )
    events = users.computed_once(events, "places")

    # A tombstone has no location, so it closes a version without opening one.
    location = F.col("place")
    previous_location = F.col("before")
    event_time = F.col("msg_timestamp")
    has_changed = ~location.eqNullSafe(previous_location)
    flagged_events = users.with_previous(events, "before", location).select(
        *events.columns,
        (has_changed & location.isNotNull()).cast("long").alias("opens"),
        (has_changed & previous_location.isNotNull()).alias("closes"),
    )

    # An event can emit two rows: one as a member of its own version, and one that closes the previous version.
    previous_version = F.coalesce("opened", F.lit(0))
    member_row = F.struct(
        (previous_version + F.col("opens")).alias("version"),
        F.lit(True).alias("is_member"),
    )
    closing_row = F.struct(
        previous_version.alias("version"), F.lit(False).alias("is_member")
    )
    return (
        users.with_running(flagged_events, "opened", F.col("opens"), F.sum)
        .select(
            "*",
            F.inline(
                F.array(
                    F.when(location.isNotNull(), member_row),
                    F.when(F.col("closes"), closing_row),
                )
            ),
        )
        .filter(F.col("version").isNotNull())
        .groupBy("user_key", F.col("version").cast("int").alias("version_number"))
        .agg(
            F.max(F.when(F.col("is_member"), location["location_country"])).alias(
                "country"
            ),
            F.max(F.when(F.col("is_member"), location["location_city"])).alias("city"),
            F.min(event_time).alias("valid_from"),
            F.min(F.when(~F.col("is_member"), event_time)).alias("valid_to"),
            F.count_if("is_member").alias("message_count"),
        )
    )


def daily_population(messages: DataFrame) -> DataFrame:
    """Return arrivals, departures and end-of-day population per country, for each day with a change.

    Only a user's latest event per day is used, so even a hot key is reduced to at most one row per day.
    """
    events = profile_events(messages, ["location.country"]).withColumn(
        "day", utc_date("msg_timestamp")
    )
    # The struct distinguishes a user with a null country from a deleted user.
    location = F.when(
        ~F.col(DELETED_COLUMN), F.struct(F.col("location_country").alias("country"))
    )
    previous_location = F.col("before")
    changes = (
        latest_by(events, ["user_key", "day"], MESSAGE_ORDER)
        .withColumn(
            "before",
            F.lag(location).over(Window.partitionBy("user_key").orderBy("day")),
        )
        .filter(~location.eqNullSafe(previous_location))
        .select(
            "day",
            F.stack(
                F.lit(2), location, F.lit(True), previous_location, F.lit(False)
            ).alias("home", "arrives"),
        )
        .filter(F.col("home").isNotNull())
    )
    cumulative_window = Window.partitionBy("country").orderBy("population_date")
    return (
        changes.groupBy(F.col("day").alias("population_date"), "home.country")
        .agg(
            F.count_if("arrives").alias("arrived_count"),
            F.count_if(~F.col("arrives")).alias("left_count"),
        )
        .withColumn(
            "people_count",
            F.sum(F.col("arrived_count") - F.col("left_count")).over(cumulative_window),
        )
    )


def moves_between_countries(messages: DataFrame) -> DataFrame:
    """Count moves and distinct users per origin and destination country, skipping messages with no country."""
    users = Sequences.sampled(
        filter_keyed_messages(messages), ["user_key"], MESSAGE_ORDER
    )
    country_events = (
        profile_events(messages, ["location.country"])
        .select(
            "user_key", *MESSAGE_ORDER, F.col("location_country").alias("to_country")
        )
        .filter(F.col("to_country").isNotNull())
    )
    return (
        users.with_previous(
            users.computed_once(country_events, "countries"),
            "from_country",
            F.col("to_country"),
        )
        .filter(F.col("from_country") != F.col("to_country"))
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_key").alias("mover_count"),
        )
    )


def field_changes(
    profiles: DataFrame, paths: Sequence[str], users: Sequences
) -> DataFrame:
    """Return one row for each tracked field that differs from the previous profile in its sequence."""
    tracked_fields = F.struct(
        *[
            F.col(to_flat_column_name(path))
            .cast("string")
            .alias(to_flat_column_name(path))
            for path in paths
        ]
    )
    comparisons = [
        F.struct(
            F.lit(path).alias("field_path"),
            F.col("before")[to_flat_column_name(path)].alias("old_value"),
            tracked_fields[to_flat_column_name(path)].alias("new_value"),
        )
        for path in paths
    ]
    return (
        users.with_previous(profiles, "before", tracked_fields)
        .filter(F.col("before") != tracked_fields)
        .select(
            "msg_partition", "msg_offset", "user_key", F.inline(F.array(*comparisons))
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "msg_partition",
            "msg_offset",
            "field_path",
            "user_key",
            "old_value",
            "new_value",
        )
    )


def retention_cohorts(messages: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by their first active date."""
    active_days = (
        filter_keyed_messages(messages)
        .filter(F.col("msg_value").isNotNull())
        .select("user_key", utc_date("msg_timestamp").alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_key"))
        )
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
        .agg(F.count("*").alias("active_users"))
        # The whole cohort is active on day 0, so the maximum active count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("return_rate", F.col("active_users") / F.col("cohort_users"))
    )
