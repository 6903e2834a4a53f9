"""Backfill and repair jobs for the stores. Each writes a separate output table and does not modify its input."""

from collections.abc import Collection
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import access, maintenance, redrive, topic
from rollcall.operators.offsets import filter_by_offsets, split_offset_ranges
from rollcall.operators.profiles import deleted_users
from rollcall.operators.quality import with_rejection
from rollcall.operators.records import flatten
from rollcall.operators.summary import (
    to_signed_totals,
    conform_to_schema,
    summarize,
    with_country_and_age,
)
from rollcall.plans.outputs import new_table, output_folder, stored
from rollcall.sinks.export import export_by_person, export_masked, get_person_buckets
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.quarantine import redrive_repairable_messages
from rollcall.sinks.store import Batch
from rollcall.sinks.totals import merge_totals
from rollcall.sources.tables import DETAIL, DOCUMENTS, MESSAGES, RESPONSES, Table
from rollcall.streaming.replay import Replay
from rollcall.streaming.widening import store_widening_detail
from rollcall.workspace import materialize


def summary_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored documents by country and conform the result to the summary schema.

    The count in that schema is a 32-bit integer. Overflow fails the job instead of wrapping around.
    """
    return conform_to_schema(
        summarize(DOCUMENTS.read(spark, data_dir), "location.country", age="dob.age")
    )


def flatten_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exclude: Collection[str] = ("login.password",),
) -> DataFrame:
    """Backfill a flat table from the nested documents, excluding passwords by default.

    Each leaf field not in ``exclude`` becomes a column named by its path joined with underscores.
    """
    return stored(
        flatten(DOCUMENTS.read(spark, data_dir), exclude), "flat-documents", target
    )


def user_detail_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest profile for each email from the log into the detail table.

    Matching rows have all profile fields updated, new emails are inserted, and no rows are
    deleted. Returns the merged table with each row marked as inserted, updated or kept.
    """
    merged_df = maintenance.upsert_by_email(
        DETAIL.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )
    return stored(merged_df, "merged-detail", target)


def user_detail_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate detail rows that replayed batches inserted under new ids.

    Among rows that match on all profile fields, the one with the smallest id is retained. Returns
    selected columns of the deduplicated rows, each with the size of its duplicate group.
    """
    deduped_df = stored(
        maintenance.drop_duplicate_records(DETAIL.read(spark, data_dir)),
        "cleaned-detail",
        target,
    )
    return deduped_df.select("id", "email", "location_country", "dob_age", "copy_count")


def summary_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None, increments: int = 2
) -> DataFrame:
    """Initialize all-time country totals from the detail table, then merge the log incrementally.

    Each merge needs only the stored totals and its own offset range, and batches already applied are
    skipped. Returns the final totals with the number of age values in each average.
    """
    totals_table = new_table(spark, "totals", target)
    history_df = (
        DETAIL.read(spark, data_dir)
        .select("location_country", "dob_age")
        .toDF("country", "age")
    )
    merge_totals(totals_table, to_signed_totals(history_df), Batch(DETAIL.name))
    messages_df = MESSAGES.read(spark, data_dir)
    for batch_id, offset_ranges in enumerate(
        split_offset_ranges(messages_df, increments)
    ):
        batch_df = with_country_and_age(filter_by_offsets(messages_df, offset_ranges))
        merge_totals(
            totals_table, to_signed_totals(batch_df), Batch(MESSAGES.name, batch_id)
        )
    return totals_table.read().select("country", "user_count", "age_count", "avg_age")


def store_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the records that differ between the two stores, and count matched and excess rows per country.

    The stores have no common join key, so rows are compared by all profile fields and occurrence counts.
    """
    documents_df = DOCUMENTS.read(spark, data_dir)
    detail_df = DETAIL.read(spark, data_dir)
    mismatches_df = stored(
        maintenance.find_count_mismatches(documents_df, detail_df),
        "differing-records",
        target,
    )
    return maintenance.drift_by_country(mismatches_df, detail_df)


def store_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the rows to append to each store for records that exist only in the other.

    Each store's missing rows are written to a folder under ``target``, in that store's schema and with
    deterministic keys. Duplicates are not propagated. Returns selected columns of both outputs.
    """
    output_dir = output_folder(spark, "missing-rows", target)
    unmatched_df = maintenance.find_unmatched_records(
        DOCUMENTS.read(spark, data_dir), DETAIL.read(spark, data_dir)
    )
    unmatched_df = materialize(unmatched_df, "one-sided-records")

    def write_missing_rows(store: Table, missing_df: DataFrame, key: str) -> DataFrame:
        flat_df = flatten(stored(missing_df, store.name, f"{output_dir}/{store.name}"))
        return flat_df.select(
            *_row_identifier_columns(store, key), "email", "location_country"
        )

    documents_df = maintenance.build_missing_documents(unmatched_df)
    detail_df = maintenance.build_missing_detail_rows(unmatched_df)
    return write_missing_rows(DOCUMENTS, documents_df, "document_id").union(
        write_missing_rows(DETAIL, detail_df, "id")
    )


def quarantine_redrive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Redrive quarantined messages that can be repaired from the same user's earlier profile.

    If a message has a valid country or age, the other field is filled from the user's last accepted message,
    unless a tombstone came in between. Uses the accepted and quarantine tables written under ``target`` by
    ``message_quarantine_stream``, populating them from the log if they do not exist. Returns every quarantined
    message labeled as released, no_donor or beyond_repair. Rerunning releases no additional messages.
    """
    output_dir = output_folder(spark, "checked-messages", target)
    accepted = FolderTable(spark, f"{output_dir}/accepted")
    quarantine = FolderTable(spark, f"{output_dir}/quarantine")
    if not quarantine.exists():
        validated_df = with_rejection(MESSAGES.read(spark, data_dir))
        accepted.append(redrive.get_accepted_rows(validated_df), Batch(MESSAGES.name))
        quarantine.append(redrive.get_quarantined_rows(validated_df))
    redrive_repairable_messages(quarantine, accepted)
    return redrive.get_redrive_outcomes(quarantine.read(), accepted.read())


def subject_access_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each person's records from the responses, log and both stores for subject access requests.

    Returns every record that has an email, with its full content and the person's record count.
    Use ``rollcall.sinks.export.read_person_records`` to read one person's records from the export.
    """
    records_by_source = {
        RESPONSES.name: access.extract_response_records(
            RESPONSES.read(spark, data_dir)
        ),
        MESSAGES.name: access.extract_message_records(MESSAGES.read(spark, data_dir)),
        DOCUMENTS.name: access.extract_store_records(
            DOCUMENTS.read(spark, data_dir), "document_id"
        ),
        DETAIL.name: access.extract_store_records(DETAIL.read(spark, data_dir), "id"),
    }
    source_dfs = [
        df.withColumn("source_table", F.lit(name))
        for name, df in records_by_source.items()
    ]
    buckets = get_person_buckets()
    counted_df = access.with_record_counts(
        materialize(reduce(DataFrame.union, source_dfs), "personal-records"), buckets
    )
    df = counted_df.select(
        "source_table",
        "record_id",
        "person_email",
        "person_records",
        "content",
        buckets.name,
    )
    return export_by_person(
        df, output_folder(spark, "access-export", target), gathered=True
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite both stores without the users deleted in the log, and list the remaining rows.

    A user is deleted if their latest message is a tombstone. Rows are matched on the email in the
    tombstone's key, ignoring case and surrounding spaces. Each store is written to a folder under ``target``.
    Output from a previous run is moved to the hidden subfolder ``_replaced``, which you must delete.
    """
    output_dir = output_folder(spark, "erased-stores", target)
    deleted_emails_df = materialize(
        maintenance.deleted_emails(MESSAGES.read(spark, data_dir)), "deleted-emails"
    )

    def rewrite_store(store: Table, key: str) -> DataFrame:
        retained_df = maintenance.exclude_emails(
            store.read(spark, data_dir), deleted_emails_df
        )
        return stored(retained_df, store.name, f"{output_dir}/{store.name}").select(
            *_row_identifier_columns(store, key), "email"
        )

    return rewrite_store(DOCUMENTS, "document_id").union(rewrite_store(DETAIL, "id"))


def erase_deleted_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the log without deleted users' messages, and compare partition sizes before and after.

    This prevents a replay from the archive from restoring erased users to the stores. Their tombstones are
    also removed, since the keys contain the email, as are profiles sent with a different or null key.
    """
    messages_df = MESSAGES.read(spark, data_dir)
    deleted_users_df = materialize(deleted_users(messages_df), "deleted-users")
    return topic.compare_partition_sizes(
        messages_df,
        stored(
            maintenance.exclude_users(messages_df, deleted_users_df),
            "erased-log",
            target,
        ),
    )


def masked_detail_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    salt: str = "export-1:",
) -> DataFrame:
    """Export the detail table partitioned by country, without names, contact data or credentials.

    The email is replaced by a salted hash, which still lets analysts count distinct people. Anyone who knows
    the salt can test a guessed email against the hash, so pass a secret salt for real data.
    """
    return export_masked(
        DETAIL.read(spark, data_dir), output_folder(spark, "export", target), salt
    )


def export_anonymity_audit(
    spark: SparkSession, data_dir: str, min_people: int = 5
) -> DataFrame:
    """Return the groups in the masked export that violate k-anonymity.

    The export retains country, gender and age, and a rare combination of these can re-identify a person.
    People are counted by email.
    """
    return maintenance.find_k_anonymity_violations(
        DETAIL.read(spark, data_dir), min_people
    )


def log_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    keep_deletions_hours: float = 24,
) -> DataFrame:
    """Write a compacted copy of the log, and report the size reduction per partition.

    Only the latest message per key and partition is retained, at its original offset. The key is dropped
    if that message is an expired tombstone. All messages with a null key are retained.
    """
    messages_df = MESSAGES.read(spark, data_dir)
    compacted_df = stored(
        topic.compact_messages(messages_df, timedelta(hours=keep_deletions_hours)),
        "compacted-log",
        target,
    )
    return topic.compare_partition_sizes(messages_df, compacted_df)


def detail_schema_evolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into a copy of the detail table, adding columns as producers add fields or change types.

    Returns the evolved table. Declared columns keep their types, and new columns are null for earlier
    rows. Fields not mapped to a column are stored in ``unmapped_members``. If a message is malformed or
    contains a number that overflows its column, its raw bytes are stored in ``unmapped_value``.
    """
    with Replay(spark, data_dir, target) as replay:
        table = replay.table("widening-detail")
        messages_df = replay.stream()
        table.append(DETAIL.read(spark, data_dir), Batch(DETAIL.name))
        replay.run(store_widening_detail(messages_df, table))
    return table.read()


def _row_identifier_columns(store: Table, key: str) -> list[Column]:
    return [F.lit(store.name).alias("store_name"), F.col(key).alias("row_id")]
