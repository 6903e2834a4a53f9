"""Offset ranges and assignment for log partitions, and consumer progress metrics for each sink."""

import operator
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import micros_between, utc_date
from rollcall.operators.sequences import Sequences, get_block_offsets
from rollcall.operators.skew import join_small_lookup
from rollcall.operators.summary import summarize, with_country_and_age
from rollcall.session import get_shuffle_partitions

# Maximum number of partitions whose offsets are collected or broadcast.
MAX_PARTITIONS = 1_000_000

# Maps each partition to its [start, end) offset range. An end of None is unbounded.
OffsetBounds = Mapping[int, tuple[int, int | None]]

_MAX_PUSHDOWN_BOUNDS = 128
_UNBOUNDED_OFFSET = 2**63 - 1
_WORD_BITS = 64
_COMMIT_BLOCK_OFFSETS = 512


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last offset of each partition."""
    return messages.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def split_offset_ranges(messages: DataFrame, num_splits: int) -> list[OffsetBounds]:
    """Split each partition into ``num_splits`` equal offset ranges."""
    ranges = offset_ranges(messages).limit(MAX_PARTITIONS + 1).collect()
    if len(ranges) > MAX_PARTITIONS:
        raise ValueError(f"a log can have at most {MAX_PARTITIONS} partitions")
    boundaries = {
        partition: [
            first + (last + 1 - first) * i // num_splits for i in range(num_splits + 1)
        ]
        for partition, _, first, last in ranges
    }
    return [
        {
            partition: (offsets[i], offsets[i + 1])
            for partition, offsets in boundaries.items()
        }
        for i in range(num_splits)
    ]


def filter_by_offsets(messages: DataFrame, bounds: OffsetBounds) -> DataFrame:
    """Filter messages to their partition's offset bounds. Partitions without bounds are kept in full.

    The bounds are pushed down as literals so the scan can skip row groups. With very many partitions,
    adjacent partitions share their widest bounds in the pushed filter, and a join applies the exact ones.
    """
    if not bounds:
        return messages
    rows = sorted(
        (partition, first, _UNBOUNDED_OFFSET if end is None else end)
        for partition, (first, end) in bounds.items()
    )
    partition = F.col("msg_partition")
    offset = F.col("msg_offset")
    chunk_size = -(-len(rows) // _MAX_PUSHDOWN_BOUNDS)
    conditions = []
    for i in range(0, len(rows), chunk_size):
        partition_ids, start_offsets, end_offsets = zip(*rows[i : i + chunk_size])
        if partition_ids[-1] - partition_ids[0] < len(partition_ids):
            outside_chunk = (partition < partition_ids[0]) | (
                partition > partition_ids[-1]
            )
            conditions.append(
                outside_chunk
                | ((offset >= min(start_offsets)) & (offset < max(end_offsets)))
            )
    prefiltered = messages.filter(_balanced_and(conditions))
    if chunk_size == 1:
        return prefiltered
    exact_bounds = messages.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), ["msg_partition", "_first", "_end"])
    )
    in_bounds = F.isnull("_first") | (
        (offset >= F.col("_first")) & (offset < F.col("_end"))
    )
    return (
        prefiltered.join(F.broadcast(exact_bounds), "msg_partition", "left")
        .filter(in_bounds)
        .select(*messages.columns)
    )


def assign_offsets(
    messages: DataFrame, end_offsets: Mapping[int, int]
) -> tuple[DataFrame, dict[int, int]]:
    """Assign offsets per partition from ``end_offsets``, and return the messages and the new end offsets.

    The messages must be cached. They are numbered in salted buckets, so a hot partition cannot overload a task.
    Messages from the same task share a bucket and keep their order, as they do when sent to a broker.
    """
    bucket_keys = ["msg_partition", "_lane"]
    salt = F.pmod(
        F.spark_partition_id(), F.lit(get_shuffle_partitions(messages.sparkSession))
    )
    salted = messages.withColumns(
        {"_lane": salt, "_turn": F.monotonically_increasing_id()}
    )
    end_offsets, start_offsets = dict(end_offsets), []
    bucket_sizes = salted.groupBy(*bucket_keys).count().toArrow().sort_by("_lane")
    for partition, count in zip(
        bucket_sizes["msg_partition"].to_pylist(), bucket_sizes["count"].to_pylist()
    ):
        start_offsets.append(end_offsets.get(partition, 0))
        end_offsets[partition] = start_offsets[-1] + count
    bucket_starts = bucket_sizes.select(bucket_keys).append_column(
        "_start", pa.array(start_offsets, pa.int64())
    )
    salted = salted.join(
        F.broadcast(messages.sparkSession.createDataFrame(bucket_starts)), bucket_keys
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_turn")) - 1
    )
    return (
        salted.withColumn("msg_offset", F.col("_start") + row_index).drop(
            "_lane", "_turn", "_start"
        ),
        end_offsets,
    )


def with_offset_segment(messages: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment`` that splits each partition into ``num_segments`` equal offset ranges."""
    span = F.col("last_offset") - F.col("first_offset") + 1
    segment = F.floor(
        (F.col("msg_offset") - F.col("first_offset")) / span * num_segments
    )
    return join_small_lookup(
        messages, offset_ranges(messages), ["msg_partition"]
    ).select(
        *messages.columns, F.least(segment, F.lit(num_segments - 1)).alias("segment")
    )


def with_time_segment(messages: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` like ``with_offset_segment``, but align the segments across partitions by event time.

    Segment boundaries are timestamp quantiles. Within a partition, a segment starts at the first
    offset whose timestamp is past the boundary, so late-arriving messages stay late.
    """
    event_time = F.col("instant")
    offset = F.col("msg_offset")
    timestamped = messages.withColumn("instant", F.unix_micros("msg_timestamp"))
    end_times = timestamped.approxQuantile(
        "instant", [(i + 1) / num_segments for i in range(num_segments)], 0.001
    )
    segment_starts = timestamped.groupBy("msg_partition").agg(
        F.array(
            F.min(offset),
            *[F.min(F.when(event_time > end, offset)) for end in end_times[:-1]],
        ).alias("entries")
    )
    segment = (
        F.size(F.filter("entries", lambda start_offset: start_offset <= offset)) - 1
    )
    return join_small_lookup(messages, segment_starts, ["msg_partition"]).select(
        *messages.columns, segment.alias("segment")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, offset range and statistics on gaps between offsets.

    Adjacent offsets are pre-aggregated into a one-word bitmap, so up to 64 messages are shuffled
    as one row. A gap is then either a run of zeros within a bitmap or lies between two bitmaps.
    """
    offset = F.col("msg_offset")
    bit_index = F.pmod(offset, F.lit(_WORD_BITS))
    bitmaps = messages.groupBy("msg_partition", (offset - bit_index).alias("word")).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
        ).alias("present"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    inner_gaps = F.transform(
        F.regexp_extract_all(F.bin("present"), F.lit("(0+)1")), F.length
    ).cast("array<long>")
    leading_gap = F.col("first_offset") - F.col("previous") - 1
    return (
        Sequences.in_blocks(bitmaps, ["msg_partition"], ["word"])
        .with_previous(bitmaps, "previous", F.col("last_offset"))
        .withColumn(
            "gaps",
            F.filter(F.array_append(inner_gaps, leading_gap), lambda size: size > 0),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum(F.bit_count("present")).alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            F.sum(F.aggregate("gaps", F.lit(0).cast("long"), operator.add)).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
        )
    )


def sink_offsets(positions: DataFrame) -> DataFrame:
    """Return the end offsets of the last committed batch and any uncommitted batch, per sink and partition."""
    is_committed = F.col("committed_at").isNotNull()
    return positions.groupBy("sink_name", "msg_partition").agg(
        F.max(F.when(is_committed, F.col("next_offset"))).alias("committed_offset"),
        F.max(F.when(~is_committed, F.col("next_offset"))).alias("planned_offset"),
    )


def committed_offsets(positions: DataFrame, sink_name: str) -> DataFrame:
    """Return the sink's committed offset per partition, from which a replacement sink should resume."""
    offsets = sink_offsets(positions.filter(F.col("sink_name") == sink_name))
    return offsets.select("msg_partition", "committed_offset").dropna()


def consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the backlog and the number of messages a restart would replay, per sink and partition."""
    sink_names = (
        positions.select("sink_name")
        .distinct()
        .agg(F.collect_list("sink_name"))
        .scalar()
    )
    consumer_offsets = (
        messages.select("msg_partition")
        .distinct()
        .withColumn("sinks", sink_names)
        .select("msg_partition", F.explode("sinks").alias("sink_name"))
        .join(sink_offsets(positions), ["sink_name", "msg_partition"], "left")
    )
    is_pending = F.col("committed_offset").isNull() | (
        F.col("msg_offset") >= F.col("committed_offset")
    )
    return (
        join_small_lookup(
            messages.select("msg_partition", "msg_offset", "msg_timestamp"),
            consumer_offsets,
            ["msg_partition"],
        )
        .groupBy("sink_name", "msg_partition", "committed_offset")
        .agg(
            F.count_if(is_pending).alias("backlog_count"),
            F.min(F.when(is_pending, F.col("msg_timestamp"))).alias("oldest_waiting"),
            F.count_if(
                is_pending & (F.col("msg_offset") < F.col("planned_offset"))
            ).alias("replay_count"),
        )
    )


def committed_summaries(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Summarize each sink's committed messages by country, parsing each message only once."""
    records = with_country_and_age(messages).select(
        "msg_partition", "msg_offset", "country", "age"
    )
    with_sinks = join_small_lookup(
        records, sink_offsets(positions).drop("planned_offset"), ["msg_partition"]
    )
    return summarize(
        with_sinks.filter(F.col("msg_offset") < F.col("committed_offset")),
        "sink_name",
        "country",
    )


def daily_progress(positions: DataFrame) -> DataFrame:
    """Return batch counts, batch durations and offsets advanced, per sink and batch planning date.

    Progress is measured from each partition's first committed offset.
    """
    dated_positions = positions.withColumn("batch_date", utc_date("planned_at"))
    is_committed = F.col("committed_at").isNotNull()
    group_keys = ["sink_name", "batch_date"]
    duration_seconds = micros_between(F.min("planned_at"), F.max("committed_at")) / 1e6
    batch_stats = (
        dated_positions.groupBy(*group_keys, "batch_id")
        .agg(F.when(F.bool_and(is_committed), duration_seconds).alias("seconds"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("batch_count"),
            F.count_if(F.isnull("seconds")).alias("unfinished_count"),
            F.avg("seconds").alias("avg_batch_seconds"),
            F.max("seconds").alias("max_batch_seconds"),
        )
    )
    window = Window.partitionBy("sink_name", "msg_partition").orderBy("batch_date")
    previous_offset = F.coalesce(
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)), "first"
    )
    offset_progress = (
        dated_positions.filter(is_committed)
        .groupBy(*group_keys, "msg_partition")
        .agg(F.min("next_offset").alias("first"), F.max("next_offset").alias("last"))
        .withColumn("advance", F.greatest(F.col("last") - previous_offset, F.lit(0)))
        .groupBy(*group_keys)
        .agg(F.sum("advance").alias("offsets_advanced"))
    )
    return batch_stats.join(offset_progress, group_keys, "left").fillna(
        {"offsets_advanced": 0}
    )


def commit_delays(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Summarize the latency from each message to the first commit covering its offset, per sink and day.

    Commits are reduced to offset ranges that share a commit time, split at fixed block boundaries. Each
    message is shuffled once, by block, and matches one range per sink.
    """
    block_size = min(get_block_offsets(messages), _COMMIT_BLOCK_OFFSETS)

    def get_block_end(offset_col: str) -> Column:
        return (
            F.col(offset_col) - F.pmod(offset_col, F.lit(block_size)) + block_size - 1
        ).alias("block_end")

    consumer_keys = ["sink_name", "msg_partition"]
    message_offsets = messages.select(
        "msg_partition", get_block_end("msg_offset"), "msg_offset", "msg_timestamp"
    )
    commits = positions.dropna(subset="committed_at").withColumn(
        "last", F.col("next_offset") - 1
    )
    blocks = message_offsets.select(
        "msg_partition", F.col("block_end").alias("last")
    ).distinct()
    range_ends = (
        join_small_lookup(
            blocks, commits.select(*consumer_keys).distinct(), ["msg_partition"]
        )
        .unionByName(
            commits.select(*consumer_keys, "last", "committed_at"),
            allowMissingColumns=True,
        )
        .groupBy(*consumer_keys, "last", (-F.col("last")).alias("place"))
        .agg(F.min("committed_at").alias("committed_at"))
    )
    commit_ranges = (
        Sequences.in_blocks(range_ends, consumer_keys, ["place"])
        .with_running(range_ends, "later", F.col("committed_at"), F.min)
        .select(
            *consumer_keys,
            get_block_end("last"),
            "last",
            F.least("committed_at", "later").alias("reached_at"),
        )
        .withColumn(
            "after",
            F.lag("last", 1, -_UNBOUNDED_OFFSET).over(
                Window.partitionBy(*consumer_keys, "block_end").orderBy("last")
            ),
        )
    )
    delay = micros_between("msg_timestamp", "reached_at") / 1e6
    return (
        message_offsets.join(
            commit_ranges.dropna(subset="reached_at"), ["msg_partition", "block_end"]
        )
        .filter(
            (F.col("msg_offset") > F.col("after"))
            & (F.col("msg_offset") <= F.col("last"))
        )
        .groupBy("sink_name", utc_date("msg_timestamp").alias("message_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.avg(delay).alias("avg_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _balanced_and(conditions: list[Column]) -> Column:
    """Combine conditions with AND in a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(True)
    middle = len(conditions) // 2
    return _balanced_and(conditions[:middle]) & _balanced_and(conditions[middle:])
