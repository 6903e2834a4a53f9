"""Streaming jobs across batch boundaries, restarts and crashes."""

from functools import partial
from typing import get_type_hints

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.operators.summary import to_signed_totals
from rollcall.plans import live
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch
from rollcall.sinks.totals import merge_totals
from rollcall.streaming import aggregates, consumer, routing, users, widening
from rollcall.streaming.memory import DailyMemory, KeyedMemory
from tests.building import (
    CRASHING_STORE_CLASSES,
    GrowingLog,
    at_minute,
    message,
    make_user,
)
from tests.comparing import assert_rows, collect_rows

# Each job with the names of the stores that it takes.
JOBS = {
    consumer.keep_summary: ["target"],
    consumer.store_detail: ["target"],
    aggregates.keep_totals: ["target"],
    aggregates.keep_city_summary: ["target"],
    aggregates.append_closed_hours: ["target", "open_hours"],
    routing.quarantine_faulty: ["accepted", "quarantine"],
    routing.divert_late: ["on_time", "late", "marks"],
    routing.drop_retries: ["cleaned", "summary", "seen"],
    users.keep_current_users: ["target"],
    users.keep_population: ["target", "users"],
    users.feed_changes: ["target", "last_seen"],
    users.keep_sessions: ["target"],
    widening.store_widening_detail: ["target"],
}

BATCHES = [
    [
        message(make_user("A", 20, "X"), "ann", 0),
        message(make_user("B", 40), "bob", 100),
    ],
    [
        message(make_user("A", 20, "X"), "ann", 0),
        message(make_user("B", 21), "ann", 50),
        message(None, "bob", 300),
    ],
    [
        message(make_user("A", 22, "X"), "ann", 25),
        message(make_user("C", 41), "bob", 110),
        message("junk", "cy", 301),
    ],
]


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def log(spark, tmp_path):
    return GrowingLog(spark, tmp_path)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, tmp_path / "table")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_crash_after_each_write_of_a_batch_changes_nothing(spark, tmp_path, job):
    kinds = {
        store: (
            kind
            if (kind := get_type_hints(job)[store]) in CRASHING_STORE_CLASSES
            else FolderTable
        )
        for store in JOBS[job]
    }

    def prepared(name, classes):
        log = GrowingLog(spark, tmp_path / name)
        for batch in BATCHES:
            log.arrive(*batch)
        return log, {
            store: classes.get(kind, kind)(spark, tmp_path / name / store)
            for store, kind in kinds.items()
        }

    calm_log, calm = prepared("calm", {})
    calm_log.catch_up(partial(job, **calm))
    troubled_log, troubled = prepared("troubled", CRASHING_STORE_CLASSES)
    for _ in troubled:
        with pytest.raises(StreamingQueryException, match="planned crash"):
            troubled_log.catch_up(partial(job, **troubled))
    troubled_log.catch_up(partial(job, **troubled))

    readers = {
        store: FolderTable.read for store, kind in kinds.items() if kind is FolderTable
    }
    for store, read in (readers or {"target": users.read_sessions}).items():
        expected = collect_rows(read(calm[store]))
        assert expected
        assert_rows(read(troubled[store]), expected)


def test_a_late_message_neither_overwrites_a_profile_nor_revives_a_user(log, table):
    log.arrive(
        message(make_user("new"), "ann", 10),
        message(None, "bob", 10),
        message(None, "cy", 10),
    )
    log.arrive(
        message(make_user("old"), "ann", 5),
        message(make_user("old"), "bob", 5),
        message(make_user("back"), "cy", 10),
    )
    log.arrive(message("junk", "ann", 20))
    log.catch_up(partial(users.keep_current_users, target=table))
    assert_rows(
        table.read().select("user_key", "location_country"),
        [("ann", "new"), ("cy", "back")],
    )


def test_the_population_is_right_after_every_batch(spark, log, table, tmp_path):
    job = partial(
        users.keep_population,
        target=table,
        users=KeyedMemory(spark, tmp_path / "users", 1),
    )
    standings = [[("A", 1, 20.0), ("B", 1, 40.0)], [("B", 1, 21.0)], [("B", 1, 21.0)]]
    for batch, standing in zip(BATCHES, standings):
        log.arrive(*batch)
        log.catch_up(job)
        assert_rows(table.read().select("country", "user_count", "avg_age"), standing)


def test_late_messages_join_and_extend_sessions(spark, log, tmp_path):
    sessions = DailyMemory(spark, tmp_path / "sessions")
    log.arrive(*[message("x", "ann", minute) for minute in (100, 160, 191, 1400, 1450)])
    log.arrive(message(None, "ann", 130))
    log.arrive(
        message("x", "ann", 70), message("x", None, 70), message("x", "ann", 1425)
    )
    log.catch_up(partial(users.keep_sessions, target=sessions))
    assert_rows(
        users.read_sessions(sessions),
        [
            ("ann", at_minute(70), at_minute(160), 4),
            ("ann", at_minute(191), at_minute(191), 1),
            ("ann", at_minute(1400), at_minute(1450), 3),
        ],
    )


def test_running_totals_continue_from_what_the_table_held_before_the_stream(
    spark, log, table
):
    history = spark.sql(
        "SELECT * FROM VALUES ('A', 10), ('A', NULL), ('B', 50) AS history(country, age)"
    )
    merge_totals(table, to_signed_totals(history), Batch("history"))
    log.arrive(message(make_user("A", 40)), message(None))
    log.catch_up(partial(aggregates.keep_totals, target=table))
    totals = table.read().select("country", "user_count", "avg_age")
    assert_rows(totals, [("A", 3, 25.0), ("B", 1, 50.0), (None, 1, None)])


def test_only_changed_cities_are_written(log, table):
    log.arrive(message(make_user("A", 10, "X")), message(make_user("A", 10, None)))
    log.arrive(message(make_user("A", 20, None)))
    log.catch_up(partial(aggregates.keep_city_summary, target=table))
    assert_rows(table.last_written(), [("A", None, 2, 15.0)])
    assert_rows(table.read(), [("A", "X", 1, 10.0), ("A", None, 2, 15.0)])


def test_an_hour_is_appended_once_and_stragglers_after_its_close_are_dropped(
    spark, log, table, tmp_path
):
    log.arrive(
        message(make_user("A", 10), minute=5), message(make_user("B", 1), minute=70)
    )
    log.arrive(
        message(make_user("A", 30), minute=50), message(make_user("B", 2), minute=200)
    )
    log.arrive(message(make_user("B", 3), minute=210))
    log.arrive(
        message(make_user("A", 99), minute=55), message(make_user("B", 4), minute=250)
    )
    open_hours = FolderTable(spark, tmp_path / "open")
    log.catch_up(
        partial(aggregates.append_closed_hours, target=table, open_hours=open_hours)
    )
    assert_rows(
        table.read(), [(at_minute(0), "A", 2, 20.0), (at_minute(60), "B", 1, 1.0)]
    )


def test_a_partition_drops_by_its_own_clock_and_the_slowest_closes_the_hour(
    spark, log, table, tmp_path, caplog
):
    def sent(partition: int, *minutes: float) -> list[dict]:
        return [
            message(make_user("A", partition), minute=minute, partition=partition)
            for minute in minutes
        ]

    job = partial(
        aggregates.append_closed_hours,
        target=table,
        open_hours=FolderTable(spark, tmp_path / "open"),
    )
    log.arrive(*sent(0, 1, 180, 2), *sent(1, 3, 179.9, 4))
    log.catch_up(job)
    assert_rows(table.read(), [])
    log.arrive(*sent(1, 5, 180, 6))
    log.arrive(*sent(2, 7, 180))
    log.catch_up(job)
    assert_rows(table.read(), [(at_minute(0), "A", 4, 0.75)])
    assert caplog.text.count("dropped 1 messages") == 3


def test_sends_that_differ_only_in_where_bytes_stand_are_all_kept(
    spark, log, table, tmp_path
):
    sends = [
        message("b", "a"),
        message("ab", ""),
        message("ab", None),
        message("", "ab"),
        message(None, "ab"),
    ]
    log.arrive(*sends)
    log.arrive(*sends, message("b", "a", minute=1), message("b", "a", partition=1))
    totals = FolderTable(spark, tmp_path / "totals")
    seen = DailyMemory(spark, tmp_path / "seen")
    log.catch_up(
        partial(routing.drop_retries, cleaned=table, summary=totals, seen=seen)
    )
    assert sorted(row.msg_offset for row in table.read().collect()) == [
        0,
        1,
        2,
        3,
        4,
        10,
    ]


def test_retries_are_found_on_old_and_new_days_among_nulls_copies_and_an_empty_batch(
    spark, log, table, tmp_path
):
    # The junk value is made up for the test.
    junk = message("{junk", minute=3000)
    blank = message(None)
    old = message(make_user("A", 20), msg_offset=0)
    timeless = message(make_user("B", 30), msg_timestamp=None)
    log.arrive(old, old, blank, timeless, timeless)
    log.arrive(message(make_user("A", 40), minute=1500))
    log.arrive(old, blank, junk, junk, timeless)
    log.arrive()
    totals = FolderTable(spark, tmp_path / "totals")
    seen = DailyMemory(spark, tmp_path / "seen")
    log.catch_up(
        partial(routing.drop_retries, cleaned=table, summary=totals, seen=seen)
    )
    # A send without a timestamp is recognized only within its batch.
    assert sorted(row.msg_offset for row in table.read().collect()) == [
        0,
        2,
        3,
        5,
        8,
        10,
    ]
    assert_rows(
        totals.read().select("country", "user_count"), [("A", 2), ("B", 2), (None, 2)]
    )


def test_routed_messages_are_whole_and_in_exactly_one_store(spark, log, tmp_path):
    on_time, late, marks = (
        FolderTable(spark, tmp_path / name) for name in ("on_time", "late", "marks")
    )
    for batch in BATCHES:
        log.arrive(*batch)
    log.catch_up(partial(routing.divert_late, on_time=on_time, late=late, marks=marks))
    assert_rows(
        late.read().select("msg_offset", "late_seconds"),
        [(2, 6000), (5, 16500), (6, 11400)],
    )
    assert_rows(
        on_time.read().union(late.read().drop("late_seconds")),
        collect_rows(log.source().read()),
    )


def test_marks_carry_over_blocks_and_batches_despite_nulls_copies_and_an_empty_batch(
    spark, log, as_if_huge, tmp_path
):
    on_time, late, marks = (
        FolderTable(spark, tmp_path / name) for name in ("on_time", "late", "marks")
    )
    newest = message("x", minute=200, msg_offset=0)
    log.arrive(
        newest,
        newest,
        message("x", msg_timestamp=None),
        message(None, minute=10, msg_offset=9),
    )
    log.arrive(
        message("x", minute=5, partition=1), message("x", minute=7, partition=None)
    )
    minutes = {10: 140, 11: 139, 40: 300, 90: 0}
    log.arrive(
        *[
            message("x", minute=minute, msg_offset=offset)
            for offset, minute in minutes.items()
        ]
    )
    log.arrive()
    log.catch_up(partial(routing.divert_late, on_time=on_time, late=late, marks=marks))
    assert_rows(
        late.read().select("msg_offset", "late_seconds"),
        [(9, 11400), (11, 3660), (90, 18000)],
    )
    assert_rows(
        on_time.read().union(late.read().drop("late_seconds")),
        collect_rows(log.source().read()),
    )
    assert_rows(
        marks.read(),
        [(0, 90, at_minute(300)), (1, 4, at_minute(5)), (None, 5, at_minute(7))],
    )


def test_the_quarantine_keeps_the_original_bytes(spark, log, table, tmp_path):
    quarantine = FolderTable(spark, tmp_path / "quarantine")
    log.arrive(
        message(make_user("A", 0, phone="(555)")),
        message(b"\xff{", "k"),
        message(make_user("A", 121), ""),
    )
    log.catch_up(
        partial(routing.quarantine_faulty, accepted=table, quarantine=quarantine)
    )
    assert_rows(
        table.read().select("msg_offset", "location.country", "phone"), [(0, "A", None)]
    )
    assert_rows(
        quarantine.read().drop("reason"),
        collect_rows(log.source().read().filter("msg_offset > 0")),
    )
