"""Convert profile service responses to keyed messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall.functions.dates import utc_date
from rollcall.functions.ids import message_key
from rollcall.functions.jsontext import (
    CORRUPT_RECORD_COLUMN,
    evaluate_once,
    parse_json_object,
    quote_numbers,
    unquote_numbers,
    is_json_object,
)
from rollcall.operators.records import with_parsed_record
from rollcall.schemas import KEY_PARTS_SCHEMA, TEXT, build_nested_schema

MIN_HTTP_ERROR_STATUS = 400

_RESULTS_ARRAY_TYPE = ArrayType(TEXT)
_JSON_LIKE_STRING_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'
# Matches numbers that may lose precision or overflow when the parser converts them to doubles.
_EXTREME_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[\d.]{17}|[\d.]++[eE])"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses ingested more than once. A watermark on ``fetched_at`` bounds streaming state."""
    return responses.dropDuplicates(["response_id", "fetched_at"])


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a non-null, non-error HTTP status."""
    return responses.filter(F.col("status") < MIN_HTTP_ERROR_STATUS)


def with_results(responses: DataFrame) -> DataFrame:
    """Parse the response body and add ``is_object``, ``results`` and ``user_count``.

    ``results`` holds each user as a JSON string, so fields outside the schema are preserved. Non-object
    elements become null, so the others keep their indexes. If a body has very long or very large
    numbers, its numbers are quoted before parsing to preserve their values.
    """
    body, parsed = F.col("body"), F.col("_parsed")
    safe_body = F.when(F.col("_extreme"), quote_numbers(body)).otherwise(body)

    def restore_user_json(text: Column, disambiguated: Column) -> Column:
        return F.when(
            disambiguated.startswith("{"),
            F.when(F.col("_extreme"), unquote_numbers(text)).otherwise(text),
        )

    users = F.zip_with(
        parsed["results"], _disambiguate_results(body, parsed), restore_user_json
    )
    schema = build_nested_schema({"results": _RESULTS_ARRAY_TYPE})
    return (
        responses.withColumn(
            "_extreme", evaluate_once(body.rlike(_EXTREME_NUMBER_PATTERN))
        )
        .withColumn("_parsed", evaluate_once(parse_json_object(safe_body, schema)))
        .withColumn("is_object", is_json_object(parsed))
        .withColumn("results", F.when(F.col("is_object"), users))
        .withColumn(
            "user_count", F.coalesce(F.array_size(F.array_compact("results")), F.lit(0))
        )
        .drop("_extreme", "_parsed")
    )


def extract_fetched_users(responses: DataFrame) -> DataFrame:
    """Deduplicate successful responses and extract their users with ``explode_users``."""
    return explode_users(deduplicate_responses(filter_successful_responses(responses)))


def explode_users(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one message per user, with its response ID, result index and fetch time.

    Failed requests and malformed bodies produce no rows. A user missing part of the key gets a null key.
    """
    exploded = with_results(filter_successful_responses(responses)).select(
        "response_id",
        "fetched_at",
        F.posexplode_outer("results").alias("result_index", "user"),
    )
    users = exploded.filter(F.col("user").isNotNull()).withColumn(
        "msg_value", F.col("user").cast("binary")
    )
    return with_parsed_record(users, KEY_PARTS_SCHEMA).select(
        "response_id",
        "result_index",
        "fetched_at",
        message_key("login.uuid", "email").cast("binary").alias("msg_key"),
        "msg_value",
    )


def compute_body_sizes(responses: DataFrame) -> DataFrame:
    """Return the body size in bytes and the user count of each response."""
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    return with_results(responses).select("response_id", body_bytes, "user_count")


def summarize_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses and returned users per day and outcome. Response bodies are never shuffled."""
    outcome = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("user_count") == 0, "no_users")
        .otherwise("usable")
    )
    response_outcomes = with_results(responses).select(
        "response_id",
        utc_date("fetched_at").alias("fetch_date"),
        outcome.alias("outcome"),
        "user_count",
    )
    usable_user_count = F.when(
        F.col("outcome") == "usable", F.col("user_count")
    ).otherwise(0)
    return (
        response_outcomes.distinct()
        .groupBy("fetch_date", "outcome")
        .agg(
            F.count("*").alias("response_count"),
            F.sum(usable_user_count).alias("user_count"),
        )
    )


def _disambiguate_results(body: Column, parsed: Column) -> Column:
    """Return the ``results`` elements in a form where only JSON objects start with a brace.

    When parsed as text, a string containing JSON is indistinguishable from the JSON itself. The rare body
    that may have such a string, or a non-array ``results``, is re-parsed with those strings masked.
    """
    is_ambiguous = (
        parsed[CORRUPT_RECORD_COLUMN].isNotNull()
        | body.contains('"{')
        | body.contains(r'"\u007')
    )
    masked_body = F.regexp_replace(body, _JSON_LIKE_STRING_PATTERN, '"_')
    results_json = parse_json_object(
        masked_body, build_nested_schema({"results": TEXT})
    )["results"]
    return F.when(
        is_ambiguous, F.from_json(results_json, _RESULTS_ARRAY_TYPE)
    ).otherwise(parsed["results"])
