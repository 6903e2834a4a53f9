"""Progress logging and offset reporting for streaming queries."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from rollcall.schemas import SINK_POSITION_SCHEMA
from rollcall.sinks.store import Batch, Store

logger = logging.getLogger(__name__)

_FINAL_REPORT_TIMEOUT_SECONDS = 60


@contextmanager
def reporting_progress(
    spark: SparkSession, positions: Store | None = None
) -> Iterator[None]:
    """Log each batch of queries that start and end in this context, and append their offsets to ``positions``.

    Spark reports per-partition offsets only for Kafka sources. Reporting is asynchronous,
    so a slow or failing ``positions`` store never blocks a sink.
    """
    if positions is None and not logger.isEnabledFor(logging.INFO):
        yield
        return
    listener = _ProgressListener(spark, positions)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_reports()
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, positions: Store | None):
        self._session = spark
        self._positions = positions
        self._ended: dict[UUID, Event] = {}

    def await_last_reports(self) -> None:
        """Wait for each stopped query's termination event, which arrives asynchronously after its progress events."""
        for run_id in self._ended.keys() - {
            UUID(query.runId) for query in self._session.streams.active
        }:
            self._ended[run_id].wait(_FINAL_REPORT_TIMEOUT_SECONDS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId not in self._ended or "addBatch" not in progress.durationMs:
            return
        _log_batch(progress)
        if self._positions is not None and (rows := _build_position_rows(progress)):
            positions_df = self._session.createDataFrame(
                rows, SINK_POSITION_SCHEMA
            ).coalesce(1)
            self._positions.append(
                positions_df, Batch(str(progress.id), progress.batchId)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._ended:
            self._ended[event.runId].set()


def _log_batch(progress: StreamingQueryProgress) -> None:
    logger.info(
        "%s finished batch %d in %d ms: %d rows read, %d rows of state",
        progress.name,
        progress.batchId,
        progress.batchDuration,
        progress.numInputRows,
        sum(operator.numRowsTotal for operator in progress.stateOperators),
    )
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        logger.warning(
            "%s dropped %d rows or groups that came later than its watermark",
            progress.name,
            dropped_count,
        )


def _build_position_rows(progress: StreamingQueryProgress) -> list[tuple]:
    """Build ``SINK_POSITION_SCHEMA`` rows from Kafka end offsets, reported as ``{topic: {partition: offset}}``."""
    started_at = datetime.fromisoformat(progress.timestamp)
    finished_at = started_at + timedelta(milliseconds=progress.batchDuration)
    end_offsets = [
        json.loads(source.endOffset)
        for source in progress.sources
        if source.endOffset.startswith("{")
    ]
    topic_offsets = [
        offsets
        for end_offset in end_offsets
        for offsets in end_offset.values()
        if isinstance(offsets, dict)
    ]
    return [
        (
            progress.name,
            progress.batchId,
            int(partition),
            offset,
            started_at,
            finished_at,
        )
        for offsets in topic_offsets
        for partition, offset in offsets.items()
    ]
