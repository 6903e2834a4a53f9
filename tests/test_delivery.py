"""Tests for matching fetched users to their messages. All accounts are synthetic."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollcall.operators.delivery import match_new_deliveries, build_delivery_events
from rollcall.operators.responses import extract_fetched_users
from rollcall.operators.skew import SPLIT_ROWS_SETTING
from rollcall.sources.landing import ResponseTable
from rollcall.sources.tables import RESPONSES
from rollcall.streaming.matching import match_deliveries
from tests.building import (
    CrashingDailyStateStore,
    CrashingTable,
    GrowingLog,
    make_arrow_table,
    make_df,
    make_messages_df,
    message,
    make_response,
)
from tests.comparing import assert_rows, collect_rows

DELIVERY_WINDOW = timedelta(minutes=10)


def make_account(uuid: str) -> dict:
    return {"login": {"uuid": uuid}, "email": "@"}


def test_hot_key_with_identical_timestamps_is_distributed_across_partitions(
    spark, as_if_huge, settings
):
    settings({SPLIT_ROWS_SETTING: 20, "spark.sql.adaptive.enabled": False})
    messages_df = make_messages_df(
        spark, *[message("x", "hot@")] * 1000, message("x", "calm@")
    )
    fetched_df = extract_fetched_users(
        make_df(
            spark,
            RESPONSES,
            [make_response(1, [make_account("hot"), make_account("calm")])],
        )
    )

    events_df = build_delivery_events(fetched_df, messages_df, DELIVERY_WINDOW)
    matches_df = match_new_deliveries(events_df, events_df.limit(0), DELIVERY_WINDOW)
    assert_rows(
        matches_df,
        [(1, 0, 0, offset, 0) for offset in range(1000)] + [(1, 1, 0, 1000, 0)],
    )
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                matches_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 500
    )


def test_matches_exactly_once_despite_late_data_duplicates_and_crashes(spark, tmp_path):
    log = GrowingLog(spark, tmp_path)
    landing_dir = tmp_path / "landing"
    matches_table = CrashingTable(spark, tmp_path / "matches")
    state_store = CrashingDailyStateStore(spark, tmp_path / "seen")
    job = partial(
        match_deliveries,
        responses=ResponseTable(spark, landing_dir).stream(),
        target=matches_table,
        seen=state_store,
    )

    def write_inputs(name: str, responses: list[dict], *messages: dict) -> None:
        pq.write_table(
            make_arrow_table(RESPONSES, responses), landing_dir / f"{name}.parquet"
        )
        log.arrive(*messages)

    ann_response = make_response(1, [make_account("ann")])
    bob_response = make_response(2, [make_account("bob")])
    write_inputs(
        "first",
        [ann_response, ann_response],
        message("x", "bob@", 2),
        message("x", "cy@", 9999),
    )
    log.catch_up(job)
    write_inputs(
        "second",
        [bob_response],
        message("x", "ann@", 10),
        message("x", "ann@", 10.001),
        message(None, "bob@", 3),
    )
    for _ in (matches_table, state_store):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            log.catch_up(job)
    write_inputs("third", [ann_response, bob_response], message("x", "bob@", 0))
    log.catch_up(job)
    assert_rows(
        matches_table.read(),
        [(1, 0, 0, 2, 600_000), (2, 0, 0, 0, 120_000), (2, 0, 0, 5, 0)],
    )
