"""Tests for FolderTable read and write guarantees."""

import pytest
from pyspark.sql import functions as F

from rollcall.files import HadoopPath
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch
from rollcall.sources.tables import DETAIL
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.fixture
def rows(spark):
    def build_df(values: str, columns: str = "k, v"):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})").coalesce(1)

    return build_df


def test_read_before_first_commit_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, tmp_path / "absent").read()


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path, rows):
    assert FolderTable(spark, tmp_path).append(rows("('a', 1)"), Batch("first", 0))
    assert FolderTable(spark, tmp_path).append(rows("('b', 2)"), Batch("second", 0))
    assert not FolderTable(spark, tmp_path).append(rows("('a', 1)"), Batch("first", 0))
    assert_rows(FolderTable(spark, tmp_path).read(), [("a", 1), ("b", 2)])
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("k", "v"), [("a", 1), ("b", 2)]
    )


def test_snapshot_is_isolated_and_new_read_sees_latest_commit(spark, tmp_path, rows):
    writer = FolderTable(spark, tmp_path, keep_replaced=1)
    reader = FolderTable(spark, tmp_path)
    writer.replace(rows("('old', 1)"))
    snapshot_df = reader.read()
    writer.replace(rows("('new', 2)"))
    assert_rows(snapshot_df, [("old", 1)])
    assert_rows(reader.read(), [("new", 2)])


def test_reader_finds_latest_snapshot_after_intermediate_commits_are_deleted(
    spark, tmp_path, rows
):
    reader = FolderTable(spark, tmp_path)
    writer = FolderTable(spark, tmp_path, keep_replaced=0)
    reader.replace(rows("('earlier run', 0)"))
    for i in (1, 2):
        writer.replace(rows(f"('this run', {i})"))
    assert_rows(reader.read(), [("this run", 2)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = FolderTable(spark, tmp_path)
    table.replace(rows("('a', 1)"))
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            spark.range(4).select(
                F.raise_error("planned failure").cast("string").alias("k")
            )
        )
    assert_rows(table.read(), [("a", 1)])
    assert [folder.name for folder in tmp_path.iterdir()] == ["commit_number=0"]


def test_cleanup_deletes_only_commits_from_current_run(spark, tmp_path, rows):
    FolderTable(spark, tmp_path).replace(rows("('earlier run', 0)"))
    table = FolderTable(spark, tmp_path, keep_replaced=1)
    for i in range(1, 5):
        table.replace(rows(f"('this run', {i})"))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "_replaced",
        "commit_number=3",
        "commit_number=4",
    ]
    assert_rows(spark.read.parquet(*table.superseded()), [("earlier run", 0)])


def test_direct_parquet_read_returns_only_latest_run(spark, tmp_path, rows):
    for i in range(3):
        FolderTable(spark, tmp_path).replace(rows(f"('run', {i})"))
    assert_rows(spark.read.parquet(str(tmp_path)).select("k", "v"), [("run", 2)])


def test_source_table_read_excludes_replaced_rows(spark, tmp_path):
    table = FolderTable(spark, DETAIL.path(tmp_path), keep_replaced=1)
    for row_id in ("old", "new"):
        table.replace(
            make_df(spark, DETAIL, [{"id": row_id}]).withColumn("copy_count", F.lit(1))
        )
    assert_rows(DETAIL.read(spark, tmp_path), [("new", *[None] * 17)])


def test_json_format_distinguishes_null_from_empty_string(spark, tmp_path, rows):
    table = FolderTable(spark, tmp_path, file_format="json")
    table.replace(rows("('', NULL), (NULL, 0.1D), (NULL, NULL)"))
    assert_rows(table.read(), [("", None), (None, 0.1), (None, None)])


@pytest.mark.parametrize("compact_every", [1, 2, 32])
def test_upsert_respects_version_order_and_retains_tombstones(
    spark, tmp_path, rows, compact_every
):
    table = FolderTable(spark, tmp_path, compact_every=compact_every)
    for changes in (
        "('a', 5, 'first', false), ('b', 1, 'first', false), (NULL, 1, 'first', false)",
        "('a', 4, 'stale', false), ('b', 3, NULL, true), (NULL, 1, 'same order', false)",
        "('c', 1, 'new', false)",
        "('b', 2, 'stale', false)",
    ):
        table.upsert(
            rows(changes, "k, version, v, is_deleted"), keys=["k"], order=["version"]
        )
    assert_rows(
        FolderTable(spark, tmp_path).read(),
        [("a", 5, "first"), (None, 1, "same order"), ("c", 1, "new")],
    )


def test_compaction_limits_commit_count(spark, tmp_path, rows):
    table = FolderTable(spark, tmp_path, compact_every=4)
    for i in range(24):
        table.upsert(rows(f"({i}, 0), (-1, {i})"), keys=["k"])
        assert len(list(tmp_path.iterdir())) <= 4
    assert table.superseded() == []
    assert_rows(
        FolderTable(spark, tmp_path).read(), [(-1, 23)] + [(i, 0) for i in range(24)]
    )


def test_append_allows_new_columns_but_rejects_incompatible_changes(
    spark, tmp_path, rows
):
    table = FolderTable(spark, tmp_path)
    table.append(rows("('a', 1)"))
    table.append(rows("('b', 2, true)", "k, v, extra"))
    assert_rows(table.read(), [("a", 1, None), ("b", 2, True)])
    with pytest.raises(ValueError, match="v:int"):
        table.append(rows("('c', 'text', true)", "k, v, extra"))
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(rows("('b', 2, true)", "k, v, extra"), keys=["k"])


def test_rename_fails_if_destination_exists(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        HadoopPath(spark, tmp_path / "mine").rename(
            HadoopPath(spark, tmp_path / "theirs")
        )
    assert not list((tmp_path / "theirs").iterdir())
