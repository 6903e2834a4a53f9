"""Helpers for starting streaming queries, writing their micro-batches and awaiting termination."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollcall.sinks.store import Batch

logger = logging.getLogger(__name__)

# Process all data currently available in the source, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_POLL_SECONDS = 1


def each_batch(
    rows: DataFrame,
    write: Callable[[DataFrame, Batch], bool | None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``write`` on each micro-batch with a batch identifier that is stable across restarts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "cannot tell which query this batch belongs to; leave PYSPARK_PIN_THREAD on"
            )
        if write(batch_df, Batch(query_id, batch_id)) is False:
            logger.info("Batch %d of query %s was stored before", batch_id, query_id)
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return rows.writeStream.outputMode(mode).foreachBatch(write_batch)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint. ``trigger`` holds Spark's trigger arguments."""
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(queryName=name, checkpointLocation=str(checkpoint))


@contextmanager
def supervised() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering queries and stop them all on exit. Exceptions are logged and re-raised."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    except Exception:
        logger.exception("Stopping %d streaming queries after a failure", len(queries))
        raise
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]
