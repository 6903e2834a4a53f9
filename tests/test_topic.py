"""Check topic reports against brute-force results and verify invariants of topic transformations."""

import random
import zlib
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from rollcall.operators.arrivals import daily_lateness, with_lateness
from rollcall.operators.offsets import filter_by_offsets, offset_gaps, with_time_segment
from rollcall.operators.topic import compact_messages, count_daily_message_kinds
from rollcall.plans import monitoring
from rollcall.sources.tables import MESSAGES
from tests.building import make_df, make_messages_df, message
from tests.comparing import assert_rows, collect_rows


def test_partition_loads_match_brute_force_key_hashing(spark, awkward_dir):
    keys = [
        key
        for (key,) in collect_rows(MESSAGES.read(spark, awkward_dir).select("msg_key"))
        if key is not None
    ]
    expected = []
    for num_partitions in (1, 3, 500):
        loads = Counter(zlib.crc32(key) % num_partitions for key in keys)
        expected.append(
            (
                num_partitions,
                num_partitions - len(loads),
                max(loads.values()),
                max(loads.values()) * num_partitions / len(keys),
            )
        )
    assert_rows(
        monitoring.partition_count_sizing(spark, awkward_dir, [3, 500, 1, 3]), expected
    )


def test_offset_gaps_are_detected_within_and_across_bitmap_words_and_at_boundaries(
    spark,
):
    partition_offsets = [
        [5],
        [0, 63],
        [63, 64],
        [62, 65, 127, 129, 2**40, 2**62],
        [-65, -64, -2, 1],
        list(range(200)),
        sorted(random.Random(0).sample(range(1000), 600)),
    ]
    messages, expected = [], []
    for partition, offsets in enumerate(partition_offsets):
        messages += [
            message("x", partition=partition, msg_offset=offset) for offset in offsets
        ]
        gap_sizes = [
            offset - prev_offset - 1
            for prev_offset, offset in pairwise(offsets)
            if offset > prev_offset + 1
        ]
        expected += [
            (
                partition,
                len(offsets),
                offsets[0],
                offsets[-1],
                len(gap_sizes),
                sum(gap_sizes),
                max(gap_sizes, default=0),
            )
        ]
    assert_rows(
        offset_gaps(make_df(spark, MESSAGES, messages).repartition(3)), expected
    )


def test_time_segments_follow_timestamps_and_are_monotonic_per_partition(spark):
    # The partition, minute and expected segment of each message, in offset order.
    cases = [
        (0, 0, 0),
        (0, 2, 0),
        (0, 10, 1),
        (0, 1, 1),
        (0, 20, 2),
        (1, 21, 2),
        (1, 11, 2),
        (2, 12, 1),
        (2, 22, 2),
    ]
    messages_df = make_messages_df(
        spark,
        *[
            message("x", minute=minute, partition=partition)
            for partition, minute, _ in cases
        ]
    )
    expected = [(offset, segment) for offset, (*_, segment) in enumerate(cases)]
    assert_rows(
        with_time_segment(messages_df, 3).select("msg_offset", "segment"), expected
    )


def test_compaction_preserves_latest_offsets_recent_tombstones_and_null_key_messages(
    spark,
):
    messages_df = make_messages_df(
        spark,
        message("newer but overtaken", "ann", 50),
        message("last", "ann", 10),
        message("elsewhere", "ann", 0, partition=1),
        message(None, "long gone", 39),
        message(None, "just gone", 40),
        message(None, None, 0),
        message(b"\xff", None, 100),
    )
    compacted_df = compact_messages(messages_df, timedelta(hours=1))
    assert_rows(
        compacted_df, collect_rows(messages_df.filter("msg_offset NOT IN (0, 3)"))
    )
    assert_rows(
        compact_messages(compacted_df, timedelta(hours=1)), collect_rows(compacted_df)
    )


def test_malformed_messages_are_not_sign_ups_and_are_skipped_in_change_detection(spark):
    events = [
        ("junk", 0),
        ("{}", 1),
        ("[]", 2),
        ("{}", 3),
        ("{}", 3),
        ('{"a": 1}', 4),
        (None, 5),
        ("", 6),
        ("{}", 7),
    ]
    messages_df = make_messages_df(
        spark,
        *[message(value, "ann", minute) for value, minute in events],
        message("{}")
    )
    assert_rows(
        count_daily_message_kinds(messages_df).select("message_kind", "message_count"),
        [
            ("junk", 3),
            ("sign_up", 2),
            ("resend", 1),
            ("retry", 1),
            ("change", 1),
            ("deletion", 1),
            ("no_key", 1),
        ],
    )


def test_lag_equal_to_tolerance_is_on_time_in_report_and_routing(spark):
    messages_df = make_messages_df(
        spark, *[message("x", minute=minute) for minute in (100, 40, 40 - 1 / 60e6)]
    )
    assert_rows(
        with_lateness(messages_df, timedelta(hours=1))
        .dropna(subset="late_seconds")
        .select("msg_offset"),
        [(2,)],
    )
    assert_rows(
        daily_lateness(messages_df, [59, 60]).select("tolerance_minutes", "late_count"),
        [(59, 2), (60, 1)],
    )


def test_offset_bounds_are_exact_with_many_partitions(spark):
    bounds = {
        partition: (partition % 3, 4 if partition % 2 else None)
        for partition in range(400)
        if partition % 7
    }
    positions = [(partition, offset) for partition in range(400) for offset in range(6)]
    messages_df = spark.range(2400).selectExpr(
        "id div 6 AS msg_partition", "id % 6 AS msg_offset"
    )
    expected = [
        (partition, offset)
        for partition, offset in positions
        if offset in range(6)[slice(*bounds.get(partition, [None]))]
    ]
    assert_rows(filter_by_offsets(messages_df, bounds), expected)
