"""The consumer, which fans out one message log to any number of sinks, each with its own checkpoint."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rollcall.functions.dates import utc_date
from rollcall.functions.ids import position_id
from rollcall.operators.records import detail_rows, parse_records
from rollcall.operators.summary import country_summary, sort_by_count_desc
from rollcall.schemas import MESSAGE_SCHEMA, USER_SCHEMA
from rollcall.session import changed_settings
from rollcall.sinks.store import Store
from rollcall.sources.logs import Log
from rollcall.streaming.runtime import await_all, each_batch, start, supervised
from rollcall.streaming.tuning import get_partition_limit_settings

logger = logging.getLogger(__name__)


class Sink(NamedTuple):
    """A streaming job bound to its stores, and the checkpoint it resumes from.

    ``max_partitions`` caps shuffle partitions for jobs with little state, since each partition
    writes files in every batch. It does not limit the parallelism of reading and parsing.
    """

    name: str
    job: Callable[[DataFrame], DataStreamWriter]
    checkpoint: str
    max_partitions: int | None = None


def consume(source: Log, sinks: Sequence[Sink], trigger: Mapping | None = None) -> None:
    """Run the sinks concurrently until all terminate. If one fails, stop the rest and raise.

    Each sink is a separate query, so it can be stopped, restarted or rebuilt independently. Sinks are
    consistent with each other only once all have caught up.
    """
    if len({str(sink.checkpoint).rstrip("/") for sink in sinks}) < len(sinks):
        raise ValueError("every sink needs a checkpoint of its own")
    with supervised() as queries:
        for sink in sinks:
            logger.info(
                "Starting sink %s with checkpoint %s", sink.name, sink.checkpoint
            )
            messages = source.stream(sink.checkpoint)
            spark, writer = messages.sparkSession, sink.job(messages)
            with changed_settings(
                spark, get_partition_limit_settings(spark, sink.max_partitions)
            ):
                queries.append(start(writer, sink.checkpoint, trigger, sink.name))
        await_all(queries)


def keep_summary(messages: DataFrame, target: Store) -> DataStreamWriter:
    """After each batch, overwrite the target with the country summary over all messages so far.

    State and output have one row per country. For high-cardinality keys see ``aggregates``, whose
    jobs write only the rows that changed.
    """
    return each_batch(
        sort_by_count_desc(country_summary(messages)), target.replace, "complete"
    )


def rebuild_summary(source: Log, target: Store) -> None:
    """Overwrite the target with the summary of the whole retained log, in one batch run."""
    target.replace(sort_by_count_desc(country_summary(source.read())))


def store_detail(
    messages: DataFrame,
    target: Store,
    schema: StructType = USER_SCHEMA,
    exclude: Collection[str] = (),
    ids: str = "position",
) -> DataStreamWriter:
    """Append one flattened row per message; see ``records.detail_rows`` for the options."""
    return each_batch(detail_rows(messages, schema, exclude, ids), target.append)


def store_documents(
    messages: DataFrame,
    target: Store,
    schema: StructType = USER_SCHEMA,
    id_field: str | None = None,
) -> DataStreamWriter:
    """Append one nested document per message.

    ``id_field`` adds a key derived from the message's position. Set it to ``_id`` to make MongoDB
    writes idempotent when a batch is replayed.
    """
    id_columns = [position_id().alias(id_field)] if id_field else []
    return each_batch(parse_records(messages, schema, keep=id_columns), target.append)


def archive_messages(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Archive raw messages partitioned by message date, regardless of how late they arrive.

    Spark's file sink records which files each batch wrote, so a replayed batch is stored once. Rebalancing
    coalesces a batch's few late messages for a day into one file and splits a large day across many tasks.
    """
    rebalanced = messages.withColumn("message_date", utc_date("msg_timestamp")).hint(
        "rebalance", "message_date"
    )
    return (
        rebalanced.writeStream.format("parquet")
        .partitionBy("message_date")
        .option("path", str(folder))
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived messages. Filtering on ``message_date`` enables partition pruning."""
    return spark.read.schema(
        StructType(list(MESSAGE_SCHEMA)).add("message_date", "date")
    ).parquet(str(folder))
