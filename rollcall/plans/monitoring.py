"""Operational reports for monitoring the topic and its sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import arrivals, offsets, sketches, topic
from rollcall.sources.tables import MESSAGES, POSITIONS


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's size, offset range and offset gaps, to detect data loss and skew.

    Includes the number of gaps, the total number of missing offsets and the size of the largest gap.
    """
    return offsets.offset_gaps(MESSAGES.read(spark, data_dir))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur in more than one partition and therefore have no ordering guarantee.

    Shows which users are at risk after a change of partition count or producer.
    ``stray_count`` is the number of a key's messages outside its main partition.
    """
    return topic.find_multi_partition_keys(MESSAGES.read(spark, data_dir))


def partition_count_sizing(
    spark: SparkSession,
    data_dir: str,
    partition_counts: Sequence[int] = (3, 6, 12, 24, 48, 96),
) -> DataFrame:
    """Simulate how evenly the log's keys would be distributed in a new topic, for several partition counts.

    Keys are partitioned by CRC-32, as in folder logs and librdkafka-based producers. Spark's Kafka
    sink, and therefore this library's, uses murmur2: a topic it writes has the same hot keys, but the
    exact figures differ. Once ``max_messages`` stops decreasing, a single key fills a partition, and
    adding partitions will not help regardless of the hash function.
    """
    return topic.simulate_partition_load(
        MESSAGES.read(spark, data_dir), partition_counts
    )


def retention_sizing(
    spark: SparkSession, data_dir: str, retention_hours: Sequence[int] = (24, 72, 168)
) -> DataFrame:
    """Compute each partition's peak message count and value bytes for several retention periods.

    This is the disk space a broker needs for one replica. Expiry is based on message timestamps.
    """
    return topic.compute_peak_retention(MESSAGES.read(spark, data_dir), retention_hours)


def message_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily traffic into new information and duplicates of a user's previous message.

    A retry has the same bytes and timestamp as the previous message; a resend has only the same bytes.
    The other kinds are deletion, sign_up (the first message, or the first since a deletion), change
    and no_key. A value that is not a JSON object is classified as junk and never counts as a user's
    previous message.
    """
    return topic.count_daily_message_kinds(MESSAGES.read(spark, data_dir))


def late_arrivals_daily(
    spark: SparkSession,
    data_dir: str,
    tolerances_minutes: Sequence[int] = (1, 10, 60, 360, 1440, 4320),
) -> DataFrame:
    """Report the daily share of messages that exceed each lateness tolerance, to help choose a watermark.

    Lateness is how far a message lags the maximum timestamp at earlier offsets in its partition.
    """
    return arrivals.daily_lateness(MESSAGES.read(spark, data_dir), tolerances_minutes)


def sink_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch counts, batch durations and offset progress per sink and day.

    Reads only the sinks' positions, so it still works for days that the log no longer retains.
    """
    return offsets.daily_progress(POSITIONS.read(spark, data_dir))


def sink_expected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected country summary for each sink's store, based on its committed offsets.

    Sinks run independently and are rarely at the same offsets, so validate each one against this summary.
    """
    return offsets.committed_summaries(
        MESSAGES.read(spark, data_dir), POSITIONS.read(spark, data_dir)
    )


def sink_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per sink and partition, and how many messages a restart would write again.

    Counts actual messages, because offsets have gaps. ``replay_count`` is the number of messages in
    a batch that started but never committed.
    """
    return offsets.consumer_lag(
        MESSAGES.read(spark, data_dir), POSITIONS.read(spark, data_dir)
    )


def sink_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and maximum commit latency per sink and day.

    Latency is measured from a message's timestamp to the first commit past its offset. Messages that
    a sink has not yet committed are excluded.
    """
    return offsets.commit_delays(
        MESSAGES.read(spark, data_dir), POSITIONS.read(spark, data_dir)
    )


def arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message volume, flagging outages and bursts.

    An outage is below a tenth of the median for that hour of day; a burst is above 2.5 times that median.
    """
    return arrivals.detect_volume_anomalies(MESSAGES.read(spark, data_dir))


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily message size percentiles, for sizing brokers and batches.

    Tombstones have no size. Count and maximum are exact; percentile rank error is within 0.05 percent.
    """
    return sketches.estimate_size_quantiles(MESSAGES.read(spark, data_dir))


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the hot keys that skew the summary, with their message counts.

    A key is included if it accounts for at least ``1 / one_in`` of all keyed messages.
    """
    return sketches.find_heavy_hitters(MESSAGES.read(spark, data_dir), one_in)
