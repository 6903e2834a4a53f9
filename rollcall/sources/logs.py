"""The message log, backed by a Kafka topic or a folder. Both return rows of ``schemas.MESSAGE_SCHEMA``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rollcall.files import HadoopPath
from rollcall.functions.ids import key_checksum
from rollcall.operators.offsets import MAX_PARTITIONS, filter_by_offsets, assign_offsets
from rollcall.schemas import MESSAGE_SCHEMA
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch
from rollcall.workspace import cached

DEFAULT_TOPIC = "users"

# "earliest", "latest", or the first offset to read in each partition.
StartPosition = str | Mapping[int, int]

# Sentinel offset in a start position: read the partition from its earliest message.
EARLIEST_OFFSET = -2

# By default a file stream silently skips files that are a week older than its newest, such as restored ones.
_UNLIMITED_FILE_AGE = "365000d"

# Wait for acknowledgement from all in-sync replicas, and retry a failed send up to three times.
_KAFKA_DELIVERY_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}

# The Kafka source's columns, in the order of schemas.MESSAGE_SCHEMA.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


class Log(Protocol):
    """The message log interface used by the producer and the consumer."""

    def stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream messages for the query with this checkpoint. The start position applies only to new checkpoints."""

    def read(self) -> DataFrame:
        """Read all messages retained in the log."""

    def append(self, messages: DataFrame, batch: Batch | None = None) -> bool:
        """Publish ``msg_key`` and ``msg_value``. Extra columns are sent as message headers."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed message log. ``options``, such as ``maxOffsetsPerTrigger``, are passed to the connector.

    Partitions missing from the start position are read from the earliest offset. The connector requires
    an offset for every partition, so set the ``partitions`` count if the highest-numbered may be missing.
    Publishing has at-least-once semantics.
    """

    spark: SparkSession
    bootstrap_servers: str = "localhost:9092"
    topic: str = DEFAULT_TOPIC
    starting_offsets: StartPosition = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 1

    def __post_init__(self):
        _validate_start_position(self.starting_offsets)

    def stream(self, checkpoint: str | None = None) -> DataFrame:
        position = self.starting_offsets or "earliest"
        if not isinstance(position, str):
            default_offsets = dict.fromkeys(
                range(max(self.partitions, *position)), EARLIEST_OFFSET
            )
            position = json.dumps({self.topic: default_offsets | dict(position)})
        options = self._options({"subscribe": self.topic, "startingOffsets": position})
        return _from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read(self) -> DataFrame:
        options = self._options(
            {"subscribe": self.topic, "startingOffsets": "earliest"}
        )
        return _from_kafka(self.spark.read.format("kafka").options(**options).load())

    def append(self, messages: DataFrame, batch: Batch | None = None) -> bool:
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in messages.columns
            if name not in MESSAGE_SCHEMA.names
        ]
        records = messages.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )
        options = self._options({"topic": self.topic, **_KAFKA_DELIVERY_OPTIONS})
        records.write.format("kafka").options(**options).mode("append").save()
        return True

    def _options(self, defaults: dict[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


@dataclass
class FolderLog:
    """A message log backed by a folder of Parquet files, read in file arrival order.

    The files of one ``append`` are committed atomically. ``files_per_batch`` may split them across
    micro-batches, so leave it unset for jobs that need each partition in offset order.
    """

    spark: SparkSession
    path: str
    topic: str = DEFAULT_TOPIC
    starting_offsets: StartPosition = "earliest"
    files_per_batch: int | None = None
    partitions: int = 16

    def __post_init__(self):
        _validate_start_position(self.starting_offsets)
        self.table = FolderTable(self.spark, self.path)

    def stream(self, checkpoint: str | None = None) -> DataFrame:
        messages = stream_folder(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        start_offsets = (
            self._first_start(checkpoint) if checkpoint else self._configured_start()
        )
        return filter_by_offsets(
            messages,
            {partition: (start, None) for partition, start in start_offsets.items()},
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.table.path, recursiveFileLookup=True
        )

    def append(self, messages: DataFrame, batch: Batch | None = None) -> bool:
        """Publish each batch exactly once, assigning contiguous offsets from the end of each partition.

        A key always maps to the same partition. Messages with a null key are spread across all partitions.
        """
        if self.table.holds(batch):
            return False
        partition = F.pmod(
            F.coalesce(key_checksum(), F.xxhash64(*messages.columns)),
            F.lit(self.partitions),
        )
        metadata_columns = {
            "topic": F.lit(self.topic),
            "msg_timestamp": F.current_timestamp(),
            "timestamp_type": F.lit(0),
        }
        with cached(messages.withColumn("msg_partition", partition)) as with_partition:
            with_offsets, end_offsets = assign_offsets(with_partition, self._ends())
            return self.table.append(
                with_offsets.withColumns(metadata_columns),
                batch,
                {"ends": list(end_offsets.items())},
            )

    def _ends(self) -> dict[int, int]:
        """Return each partition's next offset from the latest commit, falling back to a scan of the log."""
        if "ends" in (properties := self.table.properties()):
            return dict(properties["ends"])
        if not HadoopPath(self.spark, self.path).names():
            return {}
        return to_start_position(
            self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        )

    def _first_start(self, checkpoint: str) -> dict[int, int]:
        """Return the checkpoint's initial offsets, saved on first use because Spark tracks only the files read."""
        offsets_file = HadoopPath(self.spark, checkpoint) / "start_offsets.json"
        if not offsets_file.exists():
            offsets_file.publish_text(json.dumps(self._configured_start()))
        return {
            int(partition): offset
            for partition, offset in json.loads(offsets_file.read_text()).items()
        }

    def _configured_start(self) -> dict[int, int]:
        if self.starting_offsets == "earliest":
            return {}
        if self.starting_offsets == "latest":
            return self._ends()
        return {
            partition: offset
            for partition, offset in self.starting_offsets.items()
            if offset != EARLIEST_OFFSET
        }


def to_start_position(offsets: DataFrame) -> dict[int, int]:
    """Collect (partition, offset) rows into a start position."""
    position = {
        partition: offset
        for partition, offset in offsets.limit(MAX_PARTITIONS + 1).collect()
    }
    _validate_start_position(position)
    return position


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder, which may still be empty."""
    HadoopPath(spark, path).make_folder()
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(str(path))
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of modification time."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _validate_start_position(position: StartPosition) -> None:
    if not isinstance(position, Mapping):
        if position not in ("earliest", "latest"):
            raise ValueError(
                f"start at 'earliest', 'latest' or offsets per partition, not at {position!r}"
            )
    elif len(position) > MAX_PARTITIONS:
        raise ValueError(
            f"a start position can list at most {MAX_PARTITIONS} partitions"
        )


def _from_kafka(records: DataFrame) -> DataFrame:
    return (
        records.select(*_KAFKA_COLUMNS).toDF(*MESSAGE_SCHEMA.names).to(MESSAGE_SCHEMA)
    )
