"""Extract all records held about each person, identified by email (ignoring case and surrounding whitespace)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ids import extract_email_from_key
from rollcall.functions.jsontext import to_json_with_nulls
from rollcall.functions.text import normalize_text, decode_utf8
from rollcall.operators.records import with_parsed_record
from rollcall.operators.responses import deduplicate_responses, with_results
from rollcall.operators.skew import KeyGroups, counted_join
from rollcall.schemas import POSITION_COLUMNS, prune_user_schema
from rollcall.workspace import materialize


def extract_response_records(responses: DataFrame) -> DataFrame:
    """Extract one record per user in each landed response, regardless of the call's status."""
    results_df = with_results(deduplicate_responses(responses))
    users_df = results_df.select(
        "response_id", F.posexplode_outer("results").alias("place", "msg_value")
    )
    parsed_df = with_parsed_record(users_df, prune_user_schema("email"))
    return _to_person_records(
        parsed_df, F.concat_ws(":", "response_id", "place"), F.col("msg_value")
    )


def extract_message_records(messages_df: DataFrame) -> DataFrame:
    """Extract one record per message, using the email in the key if the value has none (e.g. a tombstone)."""
    parsed_df = with_parsed_record(messages_df, prune_user_schema("email"))
    parsed_df = parsed_df.withColumn(
        "email",
        F.coalesce(
            normalize_text("email"), extract_email_from_key(decode_utf8("msg_key"))
        ),
    )
    return _to_person_records(
        parsed_df,
        F.concat_ws(":", *POSITION_COLUMNS),
        F.make_valid_utf8(decode_utf8("msg_value")),
    )


def extract_store_records(store_df: DataFrame, key_col: str) -> DataFrame:
    """Extract one JSON record per row of the document store or detail table."""
    return _to_person_records(
        store_df, F.col(key_col), to_json_with_nulls(F.struct(*store_df.columns))
    )


def with_record_counts(
    records_df: DataFrame, groups: KeyGroups | None = None
) -> DataFrame:
    """Add ``person_records``, the record count per person. The input should already be materialized.

    If ``groups`` is given, the shuffle for the count join also co-locates each group of persons.
    """
    counts_df = materialize(records_df.groupBy("person_email").count(), "record-counts")
    lookup_df = counts_df.withColumnRenamed("count", "person_records")
    return counted_join(
        records_df, lookup_df, ["person_email"], counts=counts_df, groups=groups
    )


def _to_person_records(df: DataFrame, record_id: Column, content: Column) -> DataFrame:
    records_df = df.select(
        record_id.alias("record_id"),
        normalize_text("email").alias("person_email"),
        content.alias("content"),
    )
    return records_df.filter(F.isnotnull("person_email"))
