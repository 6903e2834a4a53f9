"""A file-based table for deployments without a database."""

import json
import logging
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.files import HadoopPath
from rollcall.operators.dedup import latest_by
from rollcall.schemas import DELETED_COLUMN
from rollcall.sinks.store import Batch

logger = logging.getLogger(__name__)

_COMMIT_COLUMN = "commit_number"
_COMMIT_METADATA_FILE = "_commit.json"
_REPLACED = "_replaced"
_WRITE_OPTIONS = {"json": {"ignoreNullFields": "false"}}


@dataclass(frozen=True)
class _CommitMetadata:
    """Metadata stored with each commit. Its snapshot consists of commits ``first`` through ``number``."""

    number: int = -1
    first: int = 0
    schema: dict | None = None
    writers: dict[str, int] = field(default_factory=dict)
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    properties: dict = field(default_factory=dict)

    @property
    def live(self) -> range:
        return range(self.first, self.number + 1)


class FolderTable:
    """A table that stages each write in a hidden folder and commits it by renaming it to ``commit_number=N``.

    Readers never see a partial write, and a failed write leaves the table unchanged. Batches that
    were already committed are skipped. The table supports one writer at a time and requires a file
    system with atomic folder renames.

    Superseded commits are cleaned up so that any Parquet reader sees only live commits. Those written
    by this instance are deleted. Commits from earlier runs are never deleted: they are archived in the
    hidden subfolder ``_replaced`` and listed by ``superseded``. ``keep_replaced`` delays both by that
    many replacements to protect slow readers; the table must then be read through ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compact_every: int = 32,
        keep_replaced: int = 0,
    ):
        self.spark = spark
        self.path = str(path)
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self.compact_every = compact_every
        self.keep_replaced = keep_replaced
        self._root = HadoopPath(spark, self.path)
        self._note = _CommitMetadata()
        self._written: set[int] = set()
        self._replaced: deque[Sequence[int]] = deque()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number >= 0

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self._latest().writers.get(
            batch.writer, -1
        )

    def properties(self) -> dict:
        """Return the properties stored with the latest commit, as passed to ``append``."""
        return self._latest().properties

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        properties: Mapping | None = None,
    ) -> bool:
        """Append rows. New columns are allowed and read as null in existing rows."""
        return self._commit(rows, batch, properties=properties)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> bool:
        return self._commit(rows, batch, replacing=self._latest().live)

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> bool:
        """Upsert rows, at most one per key. The highest ``order`` takes precedence, then the later commit.

        This is merge-on-read: only changes are written, so write cost scales with batch size, and reads
        resolve the latest row per key. The table is compacted every ``compact_every`` commits.
        """
        metadata = self._latest()
        commits_to_compact = (
            metadata.live if len(metadata.live) >= self.compact_every else ()
        )
        if commits_to_compact:
            pending = rows.withColumn(_COMMIT_COLUMN, F.lit(metadata.number + 1))
            rows = _resolve_latest_rows(
                self._commits(metadata, commits_to_compact).unionByName(pending),
                metadata,
            )
        return self._commit(rows, batch, commits_to_compact, keys, order)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later commits do not change the result."""
        metadata = self._latest()
        rows = _resolve_latest_rows(self._commits(metadata, metadata.live), metadata)
        return (
            rows.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if metadata.keys and DELETED_COLUMN in rows.columns
            else rows
        )

    def schema(self) -> StructType:
        """Return the schema of the latest commit without listing data files."""
        return self._schema(self._latest())

    def last_written(self) -> DataFrame:
        """Return only the rows written by the latest commit."""
        metadata = self._latest()
        return self._commits(metadata, [metadata.number]).drop(_COMMIT_COLUMN)

    def superseded(self) -> list[str]:
        """List the archived commit folders from earlier runs, which must be deleted manually."""
        archive_dir = self._root / _REPLACED
        return [f"{archive_dir}/{name}" for name in sorted(archive_dir.names())]

    def _folder(self, commit_number: int) -> str:
        return f"{self._root}/{_COMMIT_COLUMN}={commit_number}"

    def _path(self, commit_number: int) -> HadoopPath:
        return HadoopPath(self.spark, self._folder(commit_number))

    def _numbers(self) -> list[int]:
        prefix = f"{_COMMIT_COLUMN}="
        return sorted(
            int(name[len(prefix) :]) for name in self._root.names(f"{prefix}*")
        )

    def _latest(self) -> _CommitMetadata:
        """Return the latest commit's metadata.

        Only appends make the table slow to list, so an appending writer just checks for the next commit.
        """
        cached = self._note
        is_appending = (
            cached.number in self._written
            and cached.first < cached.number
            and not cached.keys
        )
        if is_appending and not self._path(cached.number + 1).exists():
            return cached
        commit_number = max(self._numbers(), default=-1)
        if commit_number != cached.number:
            self._note = (
                _CommitMetadata(
                    **json.loads(
                        (self._path(commit_number) / _COMMIT_METADATA_FILE).read_text()
                    )
                )
                if commit_number >= 0
                else _CommitMetadata()
            )
        return self._note

    def _schema(self, metadata: _CommitMetadata) -> StructType:
        if metadata.schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return StructType.fromJson(metadata.schema)

    def _commits(
        self, metadata: _CommitMetadata, commit_numbers: Sequence[int]
    ) -> DataFrame:
        schema = self._schema(metadata).add(_COMMIT_COLUMN, "long")
        folders = [self._folder(commit_number) for commit_number in commit_numbers]
        return self.spark.read.load(
            folders, self.file_format, schema, basePath=self.path
        )

    def _commit(
        self,
        rows: DataFrame,
        batch: Batch | None,
        replacing: Sequence[int] = (),
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> bool:
        if self.holds(batch):
            return False
        previous = self._latest()
        metadata = _CommitMetadata(
            number=previous.number + 1,
            first=previous.number + 1 if replacing else previous.first,
            schema=rows.schema.jsonValue(),
            writers=(
                {**previous.writers, batch.writer: batch.number}
                if batch
                else previous.writers
            ),
            keys=list(keys),
            order=list(order),
            properties=dict(properties or {}),
        )
        if metadata.first < metadata.number:
            _check_commit_compatibility(previous, metadata)
        staging_dir = self._root / f"_pending-{uuid4().hex}"
        options = _WRITE_OPTIONS.get(self.file_format, {})
        try:
            rows.write.partitionBy(list(self.partition_by)).save(
                str(staging_dir), self.file_format, **options
            )
            (staging_dir / _COMMIT_METADATA_FILE).write_text(
                json.dumps(asdict(metadata))
            )
            staging_dir.rename(self._path(metadata.number))
        except Exception:
            staging_dir.remove()
            raise
        self._note = metadata
        self._written.add(metadata.number)
        if replacing:
            self._retire(replacing)
        return True

    def _retire(self, replaced_commits: Sequence[int]) -> None:
        """Delete or archive commits that are neither live nor recently replaced, including any orphaned by a crash."""
        self._replaced.append(replaced_commits)
        while len(self._replaced) > self.keep_replaced:
            self._replaced.popleft()
        for commit_number in set(self._numbers()).difference(
            self._note.live, *self._replaced
        ):
            if commit_number in self._written:
                self._written.remove(commit_number)
                self._path(commit_number).remove()
            else:
                archive_dir = self._root / _REPLACED
                archive_dir.make_folder()
                self._path(commit_number).rename(
                    archive_dir / f"commit-{commit_number}"
                )
                logger.warning(
                    "Rows of an earlier run were replaced and now lie in %s until you delete them",
                    archive_dir,
                )


def _resolve_latest_rows(rows: DataFrame, metadata: _CommitMetadata) -> DataFrame:
    return (
        latest_by(rows, metadata.keys, [*metadata.order, _COMMIT_COLUMN])
        if metadata.keys
        else rows
    ).drop(_COMMIT_COLUMN)


def _check_commit_compatibility(
    previous: _CommitMetadata, current: _CommitMetadata
) -> None:
    """Reject schema, key or order changes that would make existing rows unreadable or alter their meaning."""
    if (previous.keys, previous.order) != (current.keys, current.order):
        raise ValueError(
            f"the table is keyed by {previous.keys} in the order {previous.order}"
        )
    previous_columns, current_columns = (
        {column.simpleString() for column in StructType.fromJson(metadata.schema)}
        for metadata in (previous, current)
    )
    if missing_columns := previous_columns - current_columns:
        raise ValueError(f"the rows lack the table's columns {sorted(missing_columns)}")
