"""Jobs that join the message stream with another stream or with a stored table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.buckets import Buckets
from rollcall.functions.dates import DAY, time_bucket_start, time_bucket
from rollcall.functions.text import normalize_text
from rollcall.operators.delivery import match_new_deliveries, build_delivery_events
from rollcall.operators.records import with_parsed_record
from rollcall.operators.responses import explode_users
from rollcall.operators.skew import prefilter_by_keys, salted_join
from rollcall.schemas import prune_user_schema
from rollcall.sinks.store import Batch, Store
from rollcall.streaming.memory import BATCH_COLUMN, DailyMemory
from rollcall.streaming.runtime import each_batch
from rollcall.workspace import cached, new_intermediate_folder


def match_deliveries(
    messages: DataFrame,
    responses: DataFrame,
    target: Store,
    seen: DailyMemory,
    within_minutes: float = 10,
) -> DataStreamWriter:
    """Join fetched users to the message stream and append the matches, regardless of arrival order or lateness.

    Spark's stream-stream join could guarantee that only by keeping every row in executor state. This
    job persists keys and timestamps in ``seen`` and loads only the keys and days of the current batch.
    That state is valid for only one value of ``within_minutes``.
    """
    match_window = timedelta(minutes=within_minutes)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            matching_state = prefilter_by_keys(
                seen.recall(batch_df, batch), batch_df.select("msg_key", "slot")
            )
            with cached(
                matching_state.drop(BATCH_COLUMN).distinct()
            ) as previous_events:
                target.append(
                    match_new_deliveries(batch_df, previous_events, match_window), batch
                )
            seen.remember(batch_df, batch)

    day = time_bucket(time_bucket_start(F.col("slot"), match_window), DAY)
    return each_batch(
        build_delivery_events(
            explode_users(responses), messages, match_window
        ).withColumn("day", day),
        process_batch,
    )


def mark_known_users(
    messages: DataFrame, detail: DataFrame, target: Store
) -> DataStreamWriter:
    """Append, for each message, how many detail rows match its email and whether any also matches its country.

    At startup, the detail table is aggregated into a bucketed lookup table with one row per email and its
    countries. Each batch shuffles its distinct emails to those buckets, so the full lookup is never shuffled.
    """
    spark = detail.sparkSession
    # Wrap the country in an array to make the comparison null-safe.
    email_countries = detail.select(
        normalize_text("email").alias("email"),
        F.array("location_country").alias("place"),
    ).dropna()
    email_lookup = email_countries.groupBy("email").agg(
        F.count("*").alias("stored_rows"), F.collect_set("place").alias("places")
    )
    buckets = Buckets.like_shuffles(spark, "email")
    lookup_dir = new_intermediate_folder(spark, "known-emails")
    buckets.write(buckets.gather(email_lookup), lookup_dir)
    status = (
        F.when(F.col("email").isNull(), "no_email")
        .when(F.col("stored_rows").isNull(), "new")
        .when(F.array_contains("places", F.col("place")), "known_same_country")
        .otherwise("known_other_country")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            known_emails = buckets.matching(
                buckets.read(batch_df.sparkSession, lookup_dir, email_lookup.schema),
                batch_df,
            )
            enriched = salted_join(batch_df, known_emails, ["email"], "left")
            stored_rows = F.coalesce("stored_rows", F.lit(0)).alias("stored_rows")
            target.append(
                enriched.select(
                    "msg_partition",
                    "msg_offset",
                    stored_rows,
                    status.alias("user_status"),
                ),
                batch,
            )

    incoming = with_parsed_record(
        messages, prune_user_schema("email", "location.country")
    ).select(
        "msg_partition",
        "msg_offset",
        normalize_text("email").alias("email"),
        F.array("location.country").alias("place"),
    )
    return each_batch(incoming, process_batch)
