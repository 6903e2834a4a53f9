"""Builders for small test inputs. All people, addresses and credentials are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.sinks.folder import FolderTable
from rollcall.sources.logs import FolderLog
from rollcall.sources.tables import (
    DETAIL,
    DOCUMENTS,
    MESSAGES,
    POSITIONS,
    RESPONSES,
    Table,
)
from rollcall.streaming.consumer import Sink, consume
from rollcall.streaming.memory import DailyMemory, KeyedMemory
from rollcall.streaming.runtime import AVAILABLE_NOW_TRIGGER

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_user(country=None, age=None, city=None, **extra_fields) -> dict:
    return {
        "location": {"city": city, "country": country},
        "dob": {"age": age},
        **extra_fields,
    }


def message(
    value, key: str | None = None, minute: float = 0, partition: int = 0, **columns
) -> dict:
    """Build a log row with no offset. ``value`` is JSON text, bytes, a dict to serialize, or None for a tombstone."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_key": None if key is None else key.encode(),
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "topic": "users",
        "msg_partition": partition,
        "msg_timestamp": at_minute(minute),
        "timestamp_type": 0,
        **columns,
    }


def with_offsets(messages: Iterable[dict], start_offset: int = 0) -> list[dict]:
    return [
        {"msg_offset": offset, **row}
        for offset, row in enumerate(messages, start_offset)
    ]


def make_response(
    response_id: int, body, status: int | None = 200, minute: float = 0
) -> dict:
    """Build an API response row. A list ``body`` is serialized as the response's ``results`` array."""
    body_text = json.dumps({"results": body}) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "fetched_at": at_minute(minute),
        "status": status,
        "body": body_text,
    }


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_messages_df(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_df(spark, MESSAGES, with_offsets(messages))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all source tables to ``folder``. Tables omitted from ``rows`` are written empty."""
    for table in (RESPONSES, MESSAGES, POSITIONS, DOCUMENTS, DETAIL):
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])), table.path(folder)
        )
    return str(folder)


class GrowingLog:
    """A file-based message log with a consumer checkpoint. Each ``arrive`` call adds one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.path = folder / "log"
        self.checkpoint = str(folder / "checkpoint")
        self.path.mkdir(parents=True)
        self._sent = 0

    def arrive(self, *messages: dict, days_old: int = 0) -> None:
        file_path = self.path / f"{self._sent}.parquet"
        pq.write_table(
            make_arrow_table(MESSAGES, with_offsets(messages, self._sent)), file_path
        )
        mtime = (START_TIME - timedelta(days_old)).timestamp() + self._sent
        os.utime(file_path, (mtime, mtime))
        self._sent += len(messages)

    def source(self, **options) -> FolderLog:
        return FolderLog(self.spark, str(self.path), files_per_batch=1, **options)

    def catch_up(self, job, **options) -> None:
        """Run the job from its checkpoint until all available messages are processed."""
        consume(
            self.source(**options),
            [Sink("job", job, self.checkpoint)],
            AVAILABLE_NOW_TRIGGER,
        )


class CrashingTable(FolderTable):
    """A table that raises immediately after committing the second batch, before the job can continue."""

    def _commit(self, rows, batch, *args, **kwargs):
        committed = super()._commit(rows, batch, *args, **kwargs)
        if committed and batch.number == 1:
            raise ConnectionError("planned crash")
        return committed


class CrashOnceMixin:
    """Make a state store raise once, immediately after it first writes the second batch."""

    crashed = False

    def remember(self, rows, batch, *args):
        super().remember(rows, batch, *args)
        if batch.number == 1 and not self.crashed:
            self.crashed = True
            raise ConnectionError("planned crash")


class CrashingKeyedStateStore(CrashOnceMixin, KeyedMemory):
    pass


class CrashingDailyStateStore(CrashOnceMixin, DailyMemory):
    pass


CRASHING_STORE_CLASSES = {
    FolderTable: CrashingTable,
    KeyedMemory: CrashingKeyedStateStore,
    DailyMemory: CrashingDailyStateStore,
}
