"""Spark settings applied when a streaming query starts, tuned to its input size."""

import math

from pyspark.sql import SparkSession

from rollcall.files import HadoopPath
from rollcall.session import UNCOMPRESSED_CACHE_SETTINGS

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB state is not limited by the executor heap, and changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several shell processes per rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# Enough partitions for an aggregation with a few hundred groups, such as countries, regardless of input size.
SMALL_STATE_PARTITIONS = 4

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_PARTITION_BYTES = 2 << 20
_MAX_PARTITION_BYTES = 64 << 20
_MAX_INPUT_BYTES_FOR_HEAP_STATE = 512 << 20


def get_replay_settings(
    spark: SparkSession, input_bytes: int, checkpoint_dir: HadoopPath
) -> dict[str, str]:
    """Return settings for a bounded stream that reads ``input_bytes`` of input.

    Each state partition writes files in every batch, so use one partition per core, subject to the
    partition size limits and capped at the session's shuffle partition count. Other settings are
    included only if the session has not already set them.
    """
    defaults = dict(UNCOMPRESSED_CACHE_SETTINGS)
    if input_bytes > _MAX_INPUT_BYTES_FOR_HEAP_STATE:
        defaults |= ROCKSDB_STATE_SETTINGS
    if checkpoint_dir.uri.startswith("file:"):
        defaults |= LOCAL_CHECKPOINT_SETTINGS
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    bytes_per_core = math.ceil(input_bytes / spark.sparkContext.defaultParallelism)
    partition_bytes = min(
        max(bytes_per_core, _MIN_PARTITION_BYTES), _MAX_PARTITION_BYTES
    )
    return settings | get_partition_limit_settings(
        spark, max(math.ceil(input_bytes / partition_bytes), 1)
    )


def get_partition_limit_settings(
    spark: SparkSession, limit: int | None
) -> dict[str, str]:
    """Return the setting that caps a new stream's shuffle and state partitions at ``limit``."""
    return (
        {
            _SHUFFLE_PARTITIONS_SETTING: str(
                min(limit, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
            )
        }
        if limit
        else {}
    )
