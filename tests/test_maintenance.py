"""Tests for store maintenance invariants and exported files."""

import pyarrow.parquet as pq
import pytest

from rollcall.operators import maintenance
from rollcall.operators.profiles import deleted_users
from rollcall.plans import live, stores
from rollcall.sinks.export import export_by_person, export_masked, read_person_records
from rollcall.sinks.folder import FolderTable
from rollcall.sources.tables import DETAIL, DOCUMENTS, MESSAGES
from rollcall.workspace import materialize
from tests.building import (
    make_df,
    make_messages_df,
    message,
    make_response,
    make_user,
    with_offsets,
    write_tables,
)
from tests.comparing import assert_rows, collect_rows


def test_upsert_by_email_is_idempotent(spark, awkward_dir):
    messages_df = MESSAGES.read(spark, awkward_dir)
    detail_df = DETAIL.read(spark, awkward_dir).filter("NOT email <=> 'b@x.example'")
    first_run_df = materialize(
        maintenance.upsert_by_email(detail_df, messages_df), "merged"
    )
    second_run_df = maintenance.upsert_by_email(first_run_df, messages_df)
    assert {row.merge_action for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.merge_action for row in second_run_df.collect()} == {"kept"}
    assert_rows(
        second_run_df.drop("merge_action"),
        collect_rows(first_run_df.drop("merge_action")),
    )


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = maintenance.drop_duplicate_records(
        DETAIL.read(spark, awkward_dir)
    ).drop("copy_count")
    assert deduplicated_df.columns == DETAIL.schema.names
    assert_rows(
        maintenance.drop_duplicate_records(deduplicated_df).drop("copy_count"),
        collect_rows(deduplicated_df),
    )


def test_reports_only_records_with_count_mismatches(spark):
    documents = [
        {"document_id": str(n), "email": email, "dob": {}}
        for n, email in enumerate(["a", "a", "b", None])
    ]
    detail_rows = [
        {"id": str(n), "email": email} for n, email in enumerate(["a", "b", "c", None])
    ]
    mismatches_df = maintenance.find_count_mismatches(
        make_df(spark, DOCUMENTS, documents), make_df(spark, DETAIL, detail_rows)
    )
    assert_rows(
        mismatches_df.select("email", "document_count", "detail_count"),
        [("a", 2, 1), ("c", 0, 1)],
    )


def test_backfilled_stores_have_matching_records_and_unique_keys(spark, awkward_dir):
    documents_df = DOCUMENTS.read(spark, awkward_dir)
    detail_df = DETAIL.read(spark, awkward_dir).filter("NOT email <=> 'b@x.example'")
    unmatched_df = materialize(
        maintenance.find_unmatched_records(documents_df, detail_df), "one-sided"
    )
    assert {row.is_document for row in unmatched_df.collect()} == {True, False}
    documents_df = documents_df.unionByName(
        maintenance.build_missing_documents(unmatched_df)
    )
    detail_df = detail_df.unionByName(
        maintenance.build_missing_detail_rows(unmatched_df)
    )
    assert maintenance.find_unmatched_records(documents_df, detail_df).isEmpty()
    assert documents_df.select("document_id").distinct().count() == documents_df.count()
    assert detail_df.select("id").distinct().count() == detail_df.count()


def test_erasure_preserves_other_rows_and_is_idempotent(spark, awkward_dir):
    uuid = "0" * 36
    messages_df = make_messages_df(
        spark,
        message(None, uuid + "A@x.example "),
        message(None, uuid),
        message(None, uuid + "b@x.example"),
        message("junk", uuid + "b@x.example"),
    )
    documents_df = DOCUMENTS.read(spark, awkward_dir).drop("coordinates")
    emails_df = maintenance.deleted_emails(messages_df)
    remaining_df = maintenance.exclude_emails(documents_df, emails_df)
    assert (
        remaining_df.schema == documents_df.schema
        and remaining_df.count() < documents_df.count()
    )
    assert_rows(
        remaining_df,
        collect_rows(documents_df.filter("NOT lower(trim(email)) <=> 'a@x.example'")),
    )
    assert_rows(
        maintenance.exclude_emails(remaining_df, emails_df), collect_rows(remaining_df)
    )


def test_masked_export_is_partitioned_by_country_and_excludes_pii(
    spark, awkward_dir, tmp_path
):
    detail_df = DETAIL.read(spark, awkward_dir)
    export_masked(detail_df, tmp_path, "salt")
    countries_by_partition = {}
    for file in tmp_path.rglob("*.parquet"):
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table.column_names == [
            "id",
            "country",
            "gender",
            "dob_age",
            "email_hash",
        ]
        countries_by_partition.setdefault(file.parent.name.lower(), set()).update(
            arrow_table["country"].to_pylist()
        )
    assert all(len(countries) == 1 for countries in countries_by_partition.values())
    assert (
        len(countries_by_partition)
        == detail_df.select("location_country").distinct().count()
    )

    new_export_df = export_masked(
        make_df(spark, DETAIL, [{"id": "only", "location_country": "x" * 500}]),
        tmp_path,
        "",
    )
    assert_rows(new_export_df, [("only", "x" * 500, None, None, None)])
    assert_rows(spark.read.parquet(str(tmp_path)).select("id"), [("only",)])


def test_log_erasure_removes_deleted_user_profiles_regardless_of_message_key(spark):
    deleted_user, active_user = (
        {"login": {"uuid": uuid}, "email": "@"} for uuid in ("gone", "stays")
    )
    messages = [message(deleted_user, key) for key in ("gone@", None, "", "stays@")] + [
        message(active_user),
        message("junk", "other"),
    ]
    messages_df = make_messages_df(spark, *messages, message(None, "gone@", 1))
    assert_rows(
        maintenance.exclude_users(messages_df, deleted_users(messages_df)).select(
            "msg_offset"
        ),
        [(4,), (5,)],
    )


def test_redrive_releases_repairable_messages_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    values = [
        make_user("A", 20),
        make_user(" ", 21),
        {"location": {"country": "B"}},
        make_user(None, 999),
        None,
        make_user("C"),
    ]
    data_dir = write_tables(
        tmp_path, user_messages=with_offsets(message(value, "ann") for value in values)
    )
    live.message_quarantine_stream(spark, data_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FolderTable, "replace")
        stores.quarantine_redrive(spark, data_dir, tmp_path)
    for _ in range(2):
        assert_rows(
            stores.quarantine_redrive(spark, data_dir, tmp_path),
            [
                (0, 1, "released", "A", 21, 0, 0),
                (0, 2, "released", "B", 20, 0, 0),
                (0, 5, "no_donor", *[None] * 4),
            ]
            + [(0, offset, "beyond_repair", *[None] * 4) for offset in (3, 4)],
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/accepted").select("msg_offset"),
        [(0,), (1,), (2,)],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        *MESSAGES.schema.names
    )
    assert_rows(
        quarantined_df,
        collect_rows(MESSAGES.read(spark, data_dir).filter("msg_offset > 2")),
    )


def test_person_lookup_uses_partition_pruning(
    spark, awkward_dir, as_if_huge, tmp_path, capsys
):
    export_df = stores.subject_access_export(spark, awkward_dir, tmp_path)
    person_df = read_person_records(spark, tmp_path, " A@x.EXAMPLE")
    assert_rows(
        person_df, collect_rows(export_df.filter("person_email = 'a@x.example'"))
    )
    assert_rows(
        person_df.selectExpr(
            "count(DISTINCT source_table)", "max(person_records) - count(*)"
        ),
        [(4, 0)],
    )
    person_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(person_folder" in capsys.readouterr().out


def test_subject_access_export_counts_duplicates_and_excludes_records_without_email(
    spark, as_if_huge, tmp_path
):
    # These users and malformed values are synthetic test data.
    ann = {"email": " Ann@x.example"}
    bob = {"email": "bob@x.example"}
    messages = with_offsets(
        [
            message(ann),
            message(None, "0" * 36 + bob["email"]),
            message("{junk"),
            message(None),
        ]
    )
    data_dir = write_tables(
        tmp_path,
        api_responses=[make_response(1, [ann, 7, ann, {"email": " "}])] * 2
        + [make_response(2, None)],
        user_messages=[*messages, messages[0]],
        user_documents=[{"document_id": "d", "email": None}],
        user_detail=[
            {"id": "r", **ann},
            {"id": "r", **ann},
            {"id": None, **ann},
            {"id": "s", "email": ""},
        ],
    )
    ann_keys_by_table = {
        "api_responses": ["1:0", "1:2"],
        "user_messages": ["0:0", "0:0"],
        "user_detail": ["r", "r", None],
    }
    export_df = stores.subject_access_export(spark, data_dir, tmp_path / "export")
    assert_rows(
        export_df.withColumn("content", export_df.content.isNotNull()),
        [
            (table, key, "ann@x.example", 7, True)
            for table, keys in ann_keys_by_table.items()
            for key in keys
        ]
        + [("user_messages", "0:1", "bob@x.example", 1, False)],
    )


def test_person_export_is_identical_and_sorted_by_email_regardless_of_input_partitioning(
    spark, sample_dir, tmp_path
):
    export_by_person(
        stores.subject_access_export(spark, sample_dir, tmp_path / "gathered"),
        tmp_path / "plain",
    )
    prepartitioned_df, default_df = (
        FolderTable(spark, tmp_path / name).read() for name in ("gathered", "plain")
    )
    assert_rows(prepartitioned_df, collect_rows(default_df))
    for file in tmp_path.rglob("*.parquet"):
        emails = pq.read_table(file)["person_email"].to_pylist()
        assert emails == sorted(emails)
