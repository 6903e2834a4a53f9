"""Replay stored tables through a streaming job for backfills or testing."""

import json
import logging
import math
from collections import deque
from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollcall.files import HadoopPath
from rollcall.operators.offsets import with_time_segment, with_offset_segment
from rollcall.session import changed_settings
from rollcall.sinks.folder import FolderTable
from rollcall.sources.logs import stream_folder
from rollcall.sources.tables import MESSAGES, Table
from rollcall.streaming.runtime import start, supervised
from rollcall.streaming.tuning import get_partition_limit_settings, get_replay_settings
from rollcall.workspace import new_folder

logger = logging.getLogger(__name__)

# Target batch size per core. Jobs cache each batch, so large tables are split into more batches.
_BATCH_BYTES_PER_CORE = 1 << 30

# Staged copies have one file per core per batch, unless that would produce files below this size.
_MIN_FILE_BYTES = 256 << 10

# Staged copies are scanned once in full, so dictionary encoding is not worth the cost.
_COPY_OPTIONS = {"parquet.enable.dictionary": "false"}


class BatchedFiles(NamedTuple):
    """The location of a table's data files and the number of files to read per batch."""

    path: str
    files_per_batch: int


class Replay(ExitStack):
    """Replay the tables in a data directory as streams of at least ``min_batches`` batches.

    Stores are written under ``target``, and checkpoints under its ``replay`` subdirectory. Rerunning with
    the same target resumes an interrupted replay, and is a no-op if the replay has ``finished``.
    Each target is tied to one job and one data directory.

    Tables are streamed in place where possible. A copy is staged only if the table has too few files or
    the job requires offset order. A successful run deletes the copies it staged.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        min_batches: int = 3,
    ):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir
        self.min_batches = min_batches
        self._target = HadoopPath(spark, target or new_folder(spark, "stores"))
        self._home = self._target / "replay"
        self.finished = (self._home / "finished").exists()
        self._stores: list[str] = []
        self._copies: list[HadoopPath] = []
        self._held_back: deque[tuple[HadoopPath, HadoopPath]] = deque()
        self._input_bytes = 0
        self._tuning = self.enter_context(ExitStack())
        self.push(self._finish)

    def folder(self, name: str) -> str:
        """Register a store and return its path. Register all stores before requesting the first stream."""
        self._stores.append(name)
        logger.info("Writing %s to %s", name, self._target / name)
        return str(self._target / name)

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, self.folder(name))

    def checkpoint(self, name: str) -> str:
        return str(self._home / f"checkpoint-{name}")

    def files(self, table: Table = MESSAGES) -> BatchedFiles:
        """Prepare the table's files for a streaming source, with no ordering guarantee."""
        self._claim_target()
        size_bytes = self.tune_for(table)
        manifest_path = self._home / f"{table.name}.json"
        if manifest_path.exists():
            return BatchedFiles(*json.loads(manifest_path.read_text()))
        num_batches = self._batches_for(size_bytes)
        df = table.read(self.spark, self.data_dir)

        def write_copy(folder: HadoopPath) -> None:
            tasks_per_batch = min(
                math.ceil(size_bytes / num_batches / _MIN_FILE_BYTES),
                self.spark.sparkContext.defaultParallelism,
            )
            rows_per_file = math.ceil(
                df.count() / max(num_batches * tasks_per_batch, 1)
            )
            df.write.options(maxRecordsPerFile=rows_per_file, **_COPY_OPTIONS).parquet(
                str(folder)
            )

        folder, file_count = table.path(self.data_dir), len(df.inputFiles())
        if file_count < num_batches:
            copy_path = self._copy(table, write_copy)
            folder, file_count = str(copy_path), len(copy_path.names("*.parquet"))
        files = BatchedFiles(folder, _files_per_batch(file_count, num_batches))
        manifest_path.publish_text(json.dumps(files))
        return files

    def stream(self, table: Table = MESSAGES) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        folder, files_per_batch = self.files(table)
        return stream_folder(self.spark, folder, table.schema, files_per_batch)

    def messages_in_order(self, in_step: bool = False) -> DataFrame:
        """Stream messages as a broker would, preserving per-partition offset order across batches.

        The log is staged in segments, which ``run`` moves into the source directory one at a time.
        ``in_step`` aligns partitions by event time, which reduces state for jobs that wait for every
        partition to pass a timestamp.
        """
        self._claim_target()
        num_batches = self._batches_for(self.tune_for(MESSAGES))
        messages = MESSAGES.read(self.spark, self.data_dir)

        def write_segments(folder: HadoopPath) -> None:
            segmented_df = (
                with_time_segment(messages, num_batches)
                if in_step
                else with_offset_segment(messages, num_batches)
            )
            segmented_df.write.options(**_COPY_OPTIONS).partitionBy("segment").parquet(
                str(folder / "waiting")
            )
            if not (folder / "waiting").names("segment=*"):
                # Emit one batch even for an empty log, so the job still creates its tables.
                messages.write.parquet(str(folder / "arrived"))

        copy_path = self._copy(MESSAGES, write_segments)
        pending_dir = copy_path / "waiting"
        source_dir = copy_path / "arrived"
        segments = sorted(
            pending_dir.names("segment=*"),
            key=lambda name: int(name.removeprefix("segment=")),
        )
        self._held_back.extend(
            (pending_dir / name, source_dir / name) for name in segments
        )
        return stream_folder(self.spark, str(source_dir), MESSAGES.schema)

    def run(
        self, *writers: DataStreamWriter, max_partitions: int | None = None
    ) -> None:
        """Run jobs until all input is processed. List upstream jobs before those that read their output."""
        if self.finished:
            return
        with changed_settings(
            self.spark, get_partition_limit_settings(self.spark, max_partitions)
        ), supervised() as queries:
            self._release_segment()
            for index, writer in enumerate(writers):
                queries.append(start(writer, self.checkpoint(str(index))))
            while True:
                for query in queries:
                    query.processAllAvailable()
                if not self._release_segment():
                    return

    def tune_for(self, table: Table) -> int:
        """Tune streaming settings for the cumulative input size and return this table's size in bytes."""
        size_bytes = HadoopPath(self.spark, table.path(self.data_dir)).total_bytes()
        self._input_bytes += size_bytes
        self._tuning.close()
        settings = get_replay_settings(self.spark, self._input_bytes, self._home)
        self._tuning.enter_context(changed_settings(self.spark, settings))
        return size_bytes

    def _claim_target(self) -> None:
        """Claim the target, rejecting stores populated by another job or input to avoid double counting."""
        claim = {
            "data_dir": HadoopPath(self.spark, self.data_dir).qualified,
            "stores": sorted(self._stores),
        }
        claim_path = self._home / "claim.json"
        if not claim_path.exists() and set(self._target.names()).isdisjoint(
            self._stores
        ):
            claim_path.publish_text(json.dumps(claim))
        elif not claim_path.exists() or json.loads(claim_path.read_text()) != claim:
            raise FileExistsError(
                f"{self._target} was filled by another job or from other data; name another target"
            )

    def _batches_for(self, size_bytes: int) -> int:
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return max(self.min_batches, math.ceil(size_bytes / batch_bytes))

    def _copy(self, table: Table, write: Callable[[HadoopPath], None]) -> HadoopPath:
        """Stage a copy of the table, committing it with a single rename so reruns never see a partial copy."""
        copy_path = self._home / table.name
        if not self.finished and not copy_path.exists():
            temp_path = self._home / f"draft-{uuid4().hex}"
            self.callback(temp_path.remove)
            write(temp_path)
            temp_path.rename(copy_path)
            self._copies.append(copy_path)
        return copy_path

    def _release_segment(self) -> bool:
        if not self._held_back:
            return False
        pending_path, released_path = self._held_back.popleft()
        pending_path.rename(released_path)
        return True

    def _finish(self, exc_type: type[BaseException] | None, *_) -> None:
        if not exc_type and not self.finished:
            (self._home / "finished").write_text("")
            for copy_path in self._copies:
                copy_path.remove()


def _files_per_batch(file_count: int, num_batches: int) -> int:
    """Return the number of files per batch, rounding up unless that would leave the last batch empty."""
    batch_size = math.ceil(file_count / num_batches)
    return (
        batch_size
        if batch_size * (num_batches - 1) < file_count
        else max(batch_size - 1, 1)
    )
