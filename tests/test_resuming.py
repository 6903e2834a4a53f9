"""Tests for restarting interrupted streaming plans."""

import pytest

from rollcall.plans.catalog import discover_plans

PLANS = discover_plans()


def test_target_cannot_be_reused_with_different_plan_or_data_dir(
    spark, awkward_dir, empty_dir, tmp_path
):
    row_count = PLANS["user_detail_stream"](spark, awkward_dir, tmp_path).count()
    for name, data_dir in (
        ("user_detail_stream", empty_dir),
        ("raw_documents_stream", awkward_dir),
    ):
        with pytest.raises(FileExistsError):
            PLANS[name](spark, data_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path / "detail_table")).count() == row_count


def test_replay_rejects_externally_created_store(spark, awkward_dir, tmp_path):
    (tmp_path / "detail_table").mkdir()
    with pytest.raises(FileExistsError):
        PLANS["user_detail_stream"](spark, awkward_dir, tmp_path)
