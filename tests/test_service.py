"""End-to-end test of one deployment with every job configured as a sink, using synthetic accounts."""

import json
from typing import get_type_hints

import pytest

from rollcall.config import JOBS, Config
from rollcall.service import publish_all, run_consumer
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Store
from rollcall.sources.tables import DETAIL
from rollcall.streaming.consumer import read_archive
from rollcall.streaming.memory import DailyMemory, KeyedMemory
from tests.building import make_df, make_user

STORE_KINDS = {
    Store: "folder",
    FolderTable: "folder",
    KeyedMemory: "keyed_memory",
    DailyMemory: "daily_memory",
}

SENT_USERS = [
    make_user("A", 20, "X", email="ann@x.example", login={"uuid": "1"}),
    make_user("B", 20, "X", email="ann@x.example", login={"uuid": "1"}),
    make_user("B", None, "X", email="bob@x.example", login={"uuid": "2"}),
]

# Expected row counts after the run, by job and store.
EXPECTED_ROW_COUNTS = {
    "keep_summary": {"target": 2},
    "store_detail": {"target": 3},
    "store_documents": {"target": 3},
    "archive_messages": {},
    "store_widening_detail": {"target": 3},
    "keep_totals": {"target": 2},
    "keep_city_summary": {"target": 2},
    "keep_hourly_summary": {"target": 2},
    "append_closed_hours": {"target": 0},
    "keep_throughput": {"target": 3},
    "keep_distinct_users": {"target": 2},
    "keep_current_users": {"target": 2},
    "keep_population": {"target": 1, "users": 2},
    "feed_changes": {"target": 1, "last_seen": 2},
    "keep_sessions": {"target": 2},
    "quarantine_faulty": {"accepted": 2, "quarantine": 1},
    "divert_late": {"on_time": 3, "late": 0, "marks": 1},
    "drop_retries": {"cleaned": 3, "summary": 2},
    "match_deliveries": {"target": 5, "seen": 9},
    "mark_known_users": {"target": 3},
    "score_profiles": {"target": 3},
}


@pytest.fixture
def config(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.json").write_text(json.dumps({"results": SENT_USERS}))
    detail_df = make_df(spark, DETAIL, [{"id": "1", "email": "ann@x.example"}]).drop(
        "login_password"
    )
    FolderTable(spark, tmp_path / "detail").append(detail_df)
    inputs = {
        "responses": {"kind": "response_files", "path": str(tmp_path / "landing")},
        "detail": {"kind": "folder", "path": str(tmp_path / "detail")},
        "folder": str(tmp_path / "archive"),
        "schema": "email STRING, login STRUCT<uuid: STRING>",
    }

    def build_sink_config(job: str) -> dict:
        hints = get_type_hints(JOBS[job])
        store_kinds = {
            key: STORE_KINDS[param_type]
            for key, param_type in hints.items()
            if param_type in STORE_KINDS
        }
        return (
            {
                "job": job,
                "checkpoint": str(tmp_path / job / "checkpoint"),
                "max_partitions": 1,
            }
            | {
                key: {"kind": kind, "path": str(tmp_path / job / key)}
                for key, kind in store_kinds.items()
            }
            | {key: value for key, value in inputs.items() if key in hints}
        )

    return Config(
        log={"kind": "folder_log", "path": str(tmp_path / "log"), "partitions": 1},
        producer={"responses": inputs["responses"]},
        sinks={job: build_sink_config(job) for job in JOBS},
    )


def test_all_jobs_run_concurrently_and_rerun_is_idempotent(spark, tmp_path, config):
    publish_all(spark, config)
    run_consumer(spark, config, once=True)
    run_consumer(spark, config, once=True)

    reader = spark.read.option("recursiveFileLookup", True)
    row_counts = {
        job: {
            key: reader.parquet(str(tmp_path / job / key)).count()
            for key in EXPECTED_ROW_COUNTS[job]
        }
        for job in JOBS
    }
    assert row_counts == EXPECTED_ROW_COUNTS
    assert read_archive(spark, tmp_path / "archive").count() == 3
    assert config.open_target(spark, "store_detail").read().columns == [
        "email",
        "login_uuid",
        "id",
    ]
