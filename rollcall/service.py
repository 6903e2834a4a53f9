"""Configuration-driven entry points for a deployment: consume, publish and rebuild."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.config import Config
from rollcall.streaming.consumer import consume, rebuild_summary
from rollcall.streaming.producer import publish_stream, publish
from rollcall.streaming.progress import reporting_progress
from rollcall.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    await_all,
    start,
    supervised,
)


def run_consumer(
    spark: SparkSession,
    config: Config,
    sink_names: Sequence[str] = (),
    once: bool = False,
) -> None:
    """Stream the log into the named sinks (all by default). With ``once``, stop when each has caught up."""
    trigger = AVAILABLE_NOW_TRIGGER if once else config.trigger
    with reporting_progress(spark, config.open_positions(spark)):
        consume(config.open_log(spark), config.open_sinks(spark, sink_names), trigger)


def run_producer(spark: SparkSession, config: Config, once: bool = False) -> None:
    """Publish users from responses as they land. With ``once``, stop after publishing all available responses."""
    responses = config.open_responses(spark).stream()
    writer = publish_stream(
        responses, config.open_log(spark), config.producer.get("forget_after")
    )
    trigger = AVAILABLE_NOW_TRIGGER if once else config.trigger
    with reporting_progress(spark), supervised() as queries:
        queries.append(start(writer, config.producer_checkpoint(), trigger, "producer"))
        await_all(queries)


def publish_all(spark: SparkSession, config: Config) -> None:
    """Publish every landed response in one batch run, whether or not it was published before."""
    publish(config.open_responses(spark).read(), config.open_log(spark))


def rebuild_sink(spark: SparkSession, config: Config, sink_name: str) -> None:
    """Overwrite a summary sink's table with a summary recomputed from the entire retained log."""
    rebuild_summary(config.open_log(spark), config.open_summary(spark, sink_name))
