"""Tests for the storage location and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from rollcall.files import HadoopPath
from rollcall.plans.outputs import stored
from rollcall.workspace import (
    cached,
    materialize,
    materialize_with_cleanup,
    new_folder,
    removing_intermediates,
    get_shared_folder,
)


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_new_folder_uses_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder(session, "edges").startswith(
        "hdfs:///shared/rollcall-app-1/edges-"
    )
    assert new_folder(session, "edges") != new_folder(session, "edges")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5), "numbers")
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_only_intermediates_created_in_scope_are_removed(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with removing_intermediates(spark):
        scoped_df = materialize(existing_df, "inside")
        result_df = stored(scoped_df, "result")
    files_exist = [
        HadoopPath(spark, df.inputFiles()[0]).exists()
        for df in (existing_df, scoped_df, result_df)
    ]
    assert files_exist == [True, False, True]


def test_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3), "step"))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_with_cleanup(spark, "result", build_result).count() == 2
    assert not HadoopPath(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.count() == 5 and df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
