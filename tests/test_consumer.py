"""Tests for consumer restarts, starting offsets and failure handling."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.operators.offsets import offset_gaps
from rollcall.schemas import MESSAGE_SCHEMA
from rollcall.sinks.folder import FolderTable
from rollcall.sources.landing import ResponseFiles
from rollcall.sources.logs import EARLIEST_OFFSET, FolderLog
from rollcall.sources.tables import MESSAGES
from rollcall.streaming import consumer
from rollcall.streaming.consumer import Sink, consume, keep_summary
from rollcall.streaming.replay import Replay
from rollcall.streaming.runtime import AVAILABLE_NOW_TRIGGER, each_batch, start
from tests.building import GrowingLog, make_messages_df, message, make_user
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def log(spark, tmp_path):
    return GrowingLog(spark, tmp_path)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, tmp_path / "table")


def test_restart_resumes_running_totals(log, table):
    log.arrive(
        message(make_user("a", 10)),
        message(make_user("a", 20)),
        message(make_user("b")),
    )
    log.catch_up(partial(keep_summary, target=table))
    assert_rows(table.read(), [("a", 2, 15.0), ("b", 1, None)])

    log.arrive(message(make_user("a", 60)), message(make_user(None, 5)))
    log.catch_up(partial(keep_summary, target=table))
    assert_rows(table.read(), [("a", 3, 30.0), ("b", 1, None), (None, 1, 5.0)])
    assert pq.read_table(f"{table.path}/commit_number=1")["country"].to_pylist() == [
        "a",
        "b",
        None,
    ]


@pytest.mark.parametrize(
    "first_start, later_start, offsets_read",
    [
        ("earliest", "latest", [0, 1, 2, 3, 4]),
        ("latest", "earliest", [3, 4]),
        ("latest", "latest", [3, 4]),
        ({0: 1, 1: EARLIEST_OFFSET}, {0: 100}, [1, 2, 3, 4]),
    ],
)
def test_starting_offsets_apply_only_to_first_run(
    log, table, first_start, later_start, offsets_read
):
    log.arrive(
        message("x", partition=0), message("x", partition=0), message("x", partition=1)
    )
    log.catch_up(partial(each_batch, write=table.append), starting_offsets=first_start)
    log.arrive(message("x", partition=0), message("x", partition=2))
    log.catch_up(partial(each_batch, write=table.append), starting_offsets=later_start)
    assert sorted(row.msg_offset for row in table.read().collect()) == offsets_read


def test_rejects_invalid_starting_offsets(log):
    with pytest.raises(ValueError, match="newest"):
        log.source(starting_offsets="newest")


def test_sink_failure_stops_all_queries_and_is_logged_and_raised(
    spark, log, table, tmp_path, caplog
):
    def fail_write(batch_df, batch):
        raise ConnectionError("the store is down")

    log.arrive(message(make_user("a")))
    sinks = [
        Sink("healthy", partial(keep_summary, target=table), tmp_path / "first"),
        Sink("broken", partial(each_batch, write=fail_write), tmp_path / "second"),
    ]
    with pytest.raises(StreamingQueryException, match="the store is down"):
        consume(log.source(), sinks)
    assert not spark.streams.active
    assert any(
        record.name.startswith("rollcall") and record.exc_info
        for record in caplog.records
    )


def test_rejects_sinks_with_shared_checkpoint(log, table):
    job = partial(keep_summary, target=table)
    with pytest.raises(ValueError, match="checkpoint"):
        consume(
            log.source(),
            [Sink("a", job, log.checkpoint), Sink("b", job, log.checkpoint + "/")],
        )


def test_sink_can_use_fewer_state_partitions_than_session_default(spark, log, tmp_path):
    log.arrive(message(make_user("a", 1)))
    sinks = [
        Sink(
            name,
            partial(
                keep_summary, target=FolderTable(spark, tmp_path / f"{name}-table")
            ),
            tmp_path / name,
            limit,
        )
        for name, limit in {"small": 2, "plain": None}.items()
    ]
    consume(log.source(), sinks, AVAILABLE_NOW_TRIGGER)
    assert [len(list(sink.checkpoint.glob("state/0/[0-9]*"))) for sink in sinks] == [
        2,
        8,
    ]


def test_rebuild_overwrites_existing_table(spark, log, table):
    table.replace(spark.sql("SELECT 'stale' AS country"))
    log.arrive(message(make_user("a", 1)), message(None))
    for _ in range(2):
        consumer.rebuild_summary(log.source(), table)
        assert_rows(table.read(), [("a", 1, 1.0), (None, 1, None)])


def test_archive_coalesces_small_date_partitions_and_splits_large_ones(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    messages_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "binary(sha2(string(id), 256)) AS msg_value",
        "timestamp_seconds(IF(id % 500 = 0, 0, 86400)) AS msg_timestamp",
    )
    messages_df.write.parquet(str(tmp_path / "log"))
    job = consumer.archive_messages(
        FolderLog(spark, tmp_path / "log").stream(), tmp_path / "archive"
    )
    start(job, tmp_path / "checkpoint", AVAILABLE_NOW_TRIGGER).awaitTermination()

    small_day_files, large_day_files = (
        len(list(day.glob("*.parquet")))
        for day in sorted(tmp_path.glob("archive/message_date=*"))
    )
    assert small_day_files == 1 and large_day_files > 1
    assert consumer.read_archive(spark, tmp_path / "archive").count() == 20_000


def test_archive_partitions_late_messages_by_event_date_and_is_idempotent(
    spark, log, tmp_path
):
    archive_dir = tmp_path / "archive"
    log.arrive(message(b"\xff", "k", minute=1), message(None, minute=1441))
    log.arrive(message("", "", minute=2))
    log.catch_up(partial(consumer.archive_messages, folder=archive_dir))
    # Delete the last batch's commit file so that Spark reprocesses the batch.
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    log.catch_up(partial(consumer.archive_messages, folder=archive_dir))

    assert sorted(day.name for day in archive_dir.glob("message_date=*")) == [
        "message_date=2025-03-03",
        "message_date=2025-03-04",
    ]
    assert_rows(
        consumer.read_archive(spark, archive_dir).select(*MESSAGE_SCHEMA.names),
        collect_rows(log.source().read()),
    )


def test_folder_log_assigns_contiguous_offsets_per_partition(spark, tmp_path):
    for value in ("earlier", None, "later"):
        log = FolderLog(spark, tmp_path, topic="people", partitions=4)
        messages = [
            message(f"{value} {n}", [None, "hot", str(n)][n % 3])
            for n in range(60)
            if value
        ]
        log.append(
            make_messages_df(spark, *messages)
            .select("msg_key", "msg_value")
            .repartition(3)
        )
    rows = log.read().orderBy("msg_partition", "msg_offset").collect()
    assert len({(row.msg_partition, row.msg_offset) for row in rows}) == 120
    assert {row.topic for row in rows} == {"people"}
    assert rows == sorted(rows, key=lambda row: (row.msg_partition, row.msg_value[0]))
    assert_rows(
        offset_gaps(log.read()).select("first_offset", "missing_offsets"), [(0, 0)] * 4
    )


def test_backdated_log_file_is_processed_after_restart(log, table):
    for days_old in (0, 365):
        log.arrive(message(make_user("a", 10)), days_old=days_old)
        log.catch_up(partial(keep_summary, target=table))
    assert_rows(table.read(), [("a", 2, 10.0)])


def test_backdated_response_file_is_processed_after_restart(spark, log, table):
    for response_id, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
        (file := log.path / f"{response_id}.json").write_text("{}")
        os.utime(file, (mtime, mtime))
        responses_df = ResponseFiles(spark, log.path).stream()
        start(
            each_batch(responses_df, table.append),
            log.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    assert_rows(table.read().select("response_id"), [(1,), (2,)])


@pytest.mark.parametrize("batches", [2, 5])
def test_ordered_replay_preserves_offset_order_per_partition(
    spark, awkward_dir, batches
):
    batch_offsets = []
    with Replay(spark, awkward_dir, min_batches=batches) as replay:
        offsets_df = replay.messages_in_order().select("msg_partition", "msg_offset")
        replay.run(
            each_batch(
                offsets_df,
                lambda batch_df, batch: batch_offsets.append(
                    sorted(collect_rows(batch_df))
                ),
            )
        )
    delivered_offsets = [position for batch in batch_offsets for position in batch]
    assert len(batch_offsets) == batches
    assert sorted(delivered_offsets, key=lambda position: position[0]) == sorted(
        collect_rows(
            MESSAGES.read(spark, awkward_dir).select("msg_partition", "msg_offset")
        )
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_and_preserves_input_and_config(
    spark, awkward_dir, tmp_path, files
):
    messages_df = MESSAGES.read(spark, awkward_dir)
    messages_df.repartition(files).write.parquet(MESSAGES.path(tmp_path))
    original_files = sorted(tmp_path.rglob("*"))
    original_conf = spark.conf.getAll
    batch_sizes = []
    with Replay(spark, tmp_path) as replay:
        replay.run(
            each_batch(
                replay.stream(),
                lambda batch_df, batch: batch_sizes.append(batch_df.count()),
            )
        )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == messages_df.count()
    assert sorted(tmp_path.rglob("*")) == original_files
    assert spark.conf.getAll == original_conf
