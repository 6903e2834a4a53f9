"""Store maintenance: upserts, deduplication, reconciliation, user erasure and PII masking."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rollcall.functions.ids import (
    md5_uuid,
    extract_email_from_key,
    message_key,
    position_id,
)
from rollcall.functions.text import normalize_text, salted_hash, decode_utf8
from rollcall.operators.dedup import latest_by
from rollcall.operators.profiles import deleted_users
from rollcall.operators.records import leaf_columns, nested_columns, with_parsed_record
from rollcall.operators.skew import broadcast_if_small, counted_join, salted_join
from rollcall.schemas import (
    DETAIL_COLUMNS,
    KEY_PARTS_SCHEMA,
    MESSAGE_ORDER,
    POSITION_COLUMNS,
)
from rollcall.workspace import materialize

_DOCUMENT_ID_DIGITS = 24


def upsert_by_email(detail: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the detail table with the latest message per email upserted and a ``merge_action`` on each row.

    Existing rows keep their ids. Inserted rows derive theirs from the message position, so merging the
    same log is idempotent.
    """
    current_record = F.struct(*DETAIL_COLUMNS)
    profiles = (
        with_parsed_record(messages)
        .filter(F.col("email") != "")
        .select(
            "email", "topic", *MESSAGE_ORDER, F.struct(*leaf_columns()).alias("newest")
        )
    )
    source = materialize(
        latest_by(profiles, ["email"], MESSAGE_ORDER), "newest-profiles"
    )
    existing = salted_join(
        detail, source.select("email", "newest"), ["email"], "left"
    ).select(
        "id",
        F.when(F.col("newest") != current_record, "updated")
        .otherwise("kept")
        .alias("merge_action"),
        F.coalesce("newest", current_record).alias("newest"),
    )
    inserted = source.join(
        detail.select("email").distinct(), "email", "left_anti"
    ).select(
        position_id().alias("id"), F.lit("inserted").alias("merge_action"), "newest"
    )
    return existing.unionByName(inserted).select("id", "merge_action", "newest.*")


def drop_duplicate_records(detail: DataFrame) -> DataFrame:
    """Deduplicate on all leaf columns, keeping the smallest id and adding a ``copy_count``."""
    deduplicated = _group_by_record(detail).agg(
        F.min("id").alias("id"), F.count("*").alias("copy_count")
    )
    return deduplicated.select("id", *DETAIL_COLUMNS, "copy_count")


def find_count_mismatches(documents: DataFrame, detail: DataFrame) -> DataFrame:
    """Return records whose counts differ between the two stores, with both counts."""
    record_counts = _group_by_record(_union_stores(documents, detail)).agg(
        F.count_if("is_document").alias("document_count"),
        F.count_if(~F.col("is_document")).alias("detail_count"),
    )
    mismatches = record_counts.filter(F.col("document_count") != F.col("detail_count"))
    return mismatches.select(*DETAIL_COLUMNS, "document_count", "detail_count")


def drift_by_country(mismatches: DataFrame, detail: DataFrame) -> DataFrame:
    """Count matched rows and each store's excess rows by country, using the output of ``find_count_mismatches``."""
    count_diff = F.col("document_count") - F.col("detail_count")
    combined = mismatches.select(
        "location_country", F.lit(0).alias("stored"), count_diff.alias("excess")
    ).unionByName(
        detail.select(
            "location_country", F.lit(1).alias("stored"), F.lit(0).alias("excess")
        )
    )
    only_in_detail = F.sum(F.greatest(-F.col("excess"), F.lit(0)))
    return combined.groupBy(F.col("location_country").alias("country")).agg(
        (F.sum("stored") - only_in_detail).alias("matched_rows"),
        F.sum(F.greatest("excess", F.lit(0))).alias("only_in_documents"),
        only_in_detail.alias("only_in_detail"),
    )


def find_unmatched_records(documents: DataFrame, detail: DataFrame) -> DataFrame:
    """Return each distinct record found in only one store, with ``is_document`` and its smallest ``row_key``."""
    return (
        _group_by_record(_union_stores(documents, detail))
        .agg(
            F.bool_and("is_document").alias("is_document"),
            F.bool_or("is_document").alias("in_documents"),
            F.min("row_key").alias("row_key"),
        )
        .filter(F.col("is_document") == F.col("in_documents"))
        .drop("in_documents")
    )


def build_missing_detail_rows(unmatched: DataFrame) -> DataFrame:
    """Build the missing detail rows from ``find_unmatched_records``, deriving their ids from the document keys."""
    return unmatched.filter("is_document").select(
        md5_uuid("row_key").alias("id"), *DETAIL_COLUMNS
    )


def build_missing_documents(unmatched: DataFrame) -> DataFrame:
    """Build the missing documents from ``find_unmatched_records``, deriving their keys from the detail row ids."""
    document_id = F.substring(F.md5("row_key"), 1, _DOCUMENT_ID_DIGITS).alias(
        "document_id"
    )
    return unmatched.filter(~F.col("is_document")).select(
        document_id, *nested_columns()
    )


def deleted_emails(messages: DataFrame) -> DataFrame:
    """Return the distinct normalized emails of deleted users."""
    emails = deleted_users(messages).select(
        normalize_text(extract_email_from_key("user_key")).alias("folded_email")
    )
    return emails.dropna().distinct()


def exclude_emails(df: DataFrame, emails: DataFrame) -> DataFrame:
    """Drop rows whose normalized email is in ``emails``, the output of ``deleted_emails``."""
    normalized = df.withColumn("folded_email", normalize_text("email"))
    return salted_join(normalized, emails, ["folded_email"], "left_anti").select(
        *df.columns
    )


def exclude_users(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Drop messages that belong to a ``user_key`` in ``users``.

    A message key can be missing or belong to another user, so the key derived from the payload is also checked.
    """
    key_matches = salted_join(
        messages.withColumn("user_key", decode_utf8("msg_key")),
        users,
        ["user_key"],
        "left_semi",
    )
    with_payload_key = with_parsed_record(messages, KEY_PARTS_SCHEMA).withColumn(
        "user_key", message_key("login.uuid", "email")
    )
    miskeyed = with_payload_key.filter(
        F.isnotnull("user_key") & ~F.col("user_key").eqNullSafe(decode_utf8("msg_key"))
    )
    miskeyed = counted_join(
        materialize(miskeyed.select("user_key", *POSITION_COLUMNS), "strays"),
        users,
        ["user_key"],
        "left_semi",
    )
    excluded_positions = materialize(
        key_matches.select(*POSITION_COLUMNS).union(miskeyed.select(*POSITION_COLUMNS)),
        "erased-positions",
    )
    return messages.join(
        broadcast_if_small(excluded_positions), POSITION_COLUMNS, "left_anti"
    ).select(*messages.columns)


def mask_pii(detail: DataFrame, salt: str) -> DataFrame:
    """Return the analyst view with hashed emails. Columns are allowlisted, so newly added ones stay private."""
    return detail.select(
        "id",
        F.col("location_country").alias("country"),
        "gender",
        "dob_age",
        salted_hash(normalize_text("email"), salt).alias("email_hash"),
    )


def find_k_anonymity_violations(detail: DataFrame, min_people: int) -> DataFrame:
    """Return the country, gender and age combinations exposed by ``mask_pii`` with fewer than ``min_people`` people."""
    return (
        detail.groupBy(F.col("location_country").alias("country"), "gender", "dob_age")
        .agg(
            F.count_distinct(normalize_text("email")).alias("people_count"),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("people_count") < min_people)
    )


def _union_stores(documents: DataFrame, detail: DataFrame) -> DataFrame:
    flat_documents = documents.select(
        *leaf_columns(),
        F.col("document_id").alias("row_key"),
        F.lit(True).alias("is_document")
    )
    return flat_documents.union(detail.select(*DETAIL_COLUMNS, "id", F.lit(False)))


def _group_by_record(df: DataFrame) -> GroupedData:
    """Group by all leaf columns. Sorting compares keys in order, so the most selective one (email) goes first."""
    return df.groupBy("email", *[name for name in DETAIL_COLUMNS if name != "email"])
