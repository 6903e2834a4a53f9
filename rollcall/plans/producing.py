"""Publish users from service responses to the user topic, and verify that every fetched user was delivered.

A fetched user is an object in the ``results`` array of a successful response.
A response that was landed twice is counted once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.text import decode_utf8
from rollcall.operators.delivery import find_undelivered
from rollcall.operators.records import encode_records, flatten, parse_records
from rollcall.operators.responses import summarize_daily_outcomes, extract_fetched_users
from rollcall.plans.outputs import output_folder
from rollcall.sources.logs import DEFAULT_TOPIC, FolderLog
from rollcall.sources.tables import DOCUMENTS, MESSAGES, RESPONSES
from rollcall.streaming.consumer import keep_summary
from rollcall.streaming.matching import match_deliveries
from rollcall.streaming.memory import DailyMemory
from rollcall.streaming.producer import publish_stream, publish
from rollcall.streaming.replay import Replay


def unnest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per fetched user, as the consumer would parse it.

    This is a dry run of the producer: nothing is published.
    """
    users = extract_fetched_users(RESPONSES.read(spark, data_dir))
    return flatten(parse_records(users, keep=["response_id", "result_index"]))


def publish_user_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish one keyed JSON message per fetched user, and read the messages back from the log.

    The value retains every field of the user. The key is the login UUID followed by the email, or
    null if either is missing.
    """
    log = FolderLog(spark, output_folder(spark, "log", target), topic)
    publish(RESPONSES.read(spark, data_dir), log)
    return log.table.read().select(
        "response_id",
        "result_index",
        "topic",
        decode_utf8("msg_key").alias("message_key"),
        decode_utf8("msg_value").alias("message_value"),
    )


def responses_to_summary_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the producer and consumer end to end, connected only by a log, and return the summary table.

    They run as separate streams with separate checkpoints, as they do in a deployment.
    """
    with Replay(spark, data_dir, target) as replay:
        log = FolderLog(spark, replay.folder("log"))
        table = replay.table("summary-table")
        replay.run(
            publish_stream(replay.stream(RESPONSES), log),
            keep_summary(log.stream(), table),
        )
    return table.read()


def encode_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill a log from the document store, serializing each document as a JSON message.

    Nulls are written explicitly, so each message round-trips to its document. Documents have no
    login UUID, so the messages have no key.
    """
    log = FolderLog(spark, output_folder(spark, "log", target))
    log.append(encode_records(DOCUMENTS.read(spark, data_dir)))
    return log.table.read().select(
        "document_id", decode_utf8("msg_value").alias("message_value")
    )


def response_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of profile service calls and the number of users returned per day.

    The outcome is the first match among no_response, http_error, not_object, no_users and usable.
    """
    return summarize_daily_outcomes(RESPONSES.read(spark, data_dir))


def republish_missing_users(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    within_hours: float = 2,
) -> DataFrame:
    """Append fetched users that did not reach the topic in time to a retry log, and return them.

    A user counts as delivered if any message with their key and a non-null value falls between the
    fetch and ``within_hours`` later. Users without a key cannot be matched and are excluded.
    """
    fetched_users = extract_fetched_users(RESPONSES.read(spark, data_dir))
    messages = MESSAGES.read(spark, data_dir)
    retry_log = FolderLog(spark, output_folder(spark, "retry-log", target))
    retry_log.append(
        find_undelivered(fetched_users, messages, timedelta(hours=within_hours))
    )
    queued = retry_log.table.read()
    return queued.select(
        "response_id",
        "result_index",
        decode_utf8("msg_key").alias("message_key"),
        "fetched_at",
    )


def fetch_publish_match_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    within_minutes: float = 10,
) -> DataFrame:
    """Join the response and message streams to measure each user's publish latency.

    Returns one row per pair of a fetched user and a message with their key and a non-null value that
    followed within ``within_minutes``, so a producer retry appears as a second row.
    """
    with Replay(spark, data_dir, target) as replay:
        matches = replay.table("deliveries")
        state = DailyMemory(spark, replay.folder("sightings"))
        replay.run(
            match_deliveries(
                replay.stream(MESSAGES),
                replay.stream(RESPONSES),
                matches,
                state,
                within_minutes,
            )
        )
    return matches.read()
