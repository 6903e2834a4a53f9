"""File-based state stores for streaming jobs, laid out so that a batch does not process the full history.

Each batch appends rows tagged with its batch number and reads only those of earlier batches, so a batch
replayed after a restart sees the same state as before. Its rows may then be stored twice, but readers
tolerate duplicates. A state store is tied to the checkpoint of the query that first wrote to it.
"""

import json
from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.buckets import Buckets
from rollcall.files import HadoopPath
from rollcall.operators.dedup import latest_by
from rollcall.sinks.store import Batch

BATCH_COLUMN = "batch_number"
DAY_COLUMN = "day"


class StateStore:
    """A state folder with a metadata file recording its writer, schema and bucket count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._note: dict | None = None

    def _described(self, batch: Batch | None = None) -> dict | None:
        metadata_file = self._root / "_memory.json"
        if self._note is None and metadata_file.exists():
            self._note = json.loads(metadata_file.read_text())
        if self._note and batch and self._note["writer"] != batch.writer:
            raise ValueError(
                f"{self._root} is the memory of a query with another checkpoint"
            )
        return self._note

    def _numbered(self, rows: DataFrame, batch: Batch) -> DataFrame:
        rows = rows.withColumn(BATCH_COLUMN, F.lit(batch.number).cast("long"))
        if not self._described(batch):
            num_buckets = Buckets.like_shuffles(rows.sparkSession).count
            metadata = {
                "writer": batch.writer,
                "schema": rows.schema.jsonValue(),
                "buckets": num_buckets,
            }
            (self._root / "_memory.json").publish_text(json.dumps(metadata))
        return rows

    def _schema(self) -> StructType:
        if not self._described():
            raise FileNotFoundError(f"nothing has been remembered in {self._root}")
        return StructType.fromJson(self._note["schema"]).toNullable()


class KeyedMemory(StateStore):
    """State holding the latest row per key, bucketed by key. A batch's keys are shuffled to the buckets.

    Every ``compact_every`` batches, the buckets are compacted into a new folder, dropping superseded
    rows. The old folder is deleted only if this instance created it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        super().__init__(spark, path)
        self.compact_every = compact_every
        self._made: int | None = None

    def recall(
        self,
        incoming: DataFrame,
        batch: Batch,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Return the latest stored row for each key in ``incoming``, which must have the state's columns."""
        if not self._described(batch) or (base_batch_number := self._since()) is None:
            return incoming.limit(0)
        buckets = self._layout(keys)
        state = self._before(batch, base_batch_number, buckets, incoming.sparkSession)
        return latest_by(buckets.matching(state, incoming), keys, order).select(
            *incoming.columns
        )

    def remember(
        self, rows: DataFrame, batch: Batch, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        rows = self._numbered(rows, batch)
        base_batch_number = self._since()
        buckets = self._layout(keys)
        if base_batch_number is None:
            base_batch_number = self._made = batch.number
        elif batch.number - base_batch_number >= self.compact_every:
            staging_dir = self._root / f"_draft-{uuid4().hex}"
            compacted = latest_by(
                self._before(batch, base_batch_number, buckets, rows.sparkSession),
                keys,
                order,
            )
            buckets.write(compacted, staging_dir.qualified)
            staging_dir.rename(self._folder(batch.number))
            if base_batch_number == self._made:
                self._folder(base_batch_number).remove()
            base_batch_number = self._made = batch.number
        buckets.append(buckets.gather(rows), self._folder(base_batch_number).qualified)

    def _before(
        self,
        batch: Batch,
        base_batch_number: int,
        buckets: Buckets,
        spark: SparkSession,
    ) -> DataFrame:
        return buckets.read(
            spark, self._folder(base_batch_number).qualified, self._schema()
        ).filter(F.col(BATCH_COLUMN) < batch.number)

    def _layout(self, keys: Sequence[str]) -> Buckets:
        return Buckets(keys, self._described()["buckets"])

    def _since(self) -> int | None:
        return max(
            (int(name.removeprefix("since-")) for name in self._root.names("since-*")),
            default=None,
        )

    def _folder(self, base_batch_number: int) -> HadoopPath:
        return self._root / f"since-{base_batch_number}"


class DailyMemory(StateStore):
    """State partitioned by ``day``. A batch reads only the partitions for the days it contains."""

    def shared_days(self, incoming: DataFrame, batch: Batch) -> dict[int, int]:
        """Return the row count of ``incoming`` per day, for days that already have stored state."""
        if not self._described(batch):
            return {}
        # Safe to collect: the result has only one row per day.
        return {
            day: row_count
            for day, row_count in incoming.groupBy(DAY_COLUMN).count().collect()
            if self._folder(day).exists()
        }

    def recall(
        self, incoming: DataFrame, batch: Batch, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return rows from earlier batches, with their batch number, for the days in ``incoming``.

        Unless ``days`` is supplied from ``shared_days``, ``incoming`` is scanned for them and should be cached.
        """
        if days is None:
            days = self.shared_days(incoming, batch)
        if partition_paths := [str(self._folder(day)) for day in days]:
            state = incoming.sparkSession.read.load(
                partition_paths, "parquet", self._schema(), basePath=str(self._root)
            )
            return state.filter(F.col(BATCH_COLUMN) < batch.number)
        return incoming.withColumn(BATCH_COLUMN, F.lit(batch.number)).limit(0)

    def remember(self, rows: DataFrame, batch: Batch) -> None:
        self._numbered(rows, batch).write.partitionBy(DAY_COLUMN).mode(
            "append"
        ).parquet(str(self._root))

    def read(self) -> DataFrame:
        """Read the stored rows for all days and batches."""
        return self.spark.read.schema(self._schema()).parquet(str(self._root))

    def _folder(self, day: int) -> HadoopPath:
        return self._root / f"{DAY_COLUMN}={day}"
