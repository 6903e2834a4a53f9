"""Producer that converts ingested API responses into one keyed JSON message per user."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollcall.operators.responses import extract_fetched_users
from rollcall.sources.logs import Log
from rollcall.streaming.runtime import each_batch


def publish(responses: DataFrame, target: Log) -> None:
    """Extract users from a batch of responses and publish them. Raises if the write fails."""
    target.append(extract_fetched_users(responses))


def publish_stream(
    responses: DataFrame, target: Log, watermark_delay: str | None = None
) -> DataStreamWriter:
    """Publish users from a stream of responses, deduplicated by response ID.

    Deduplication state is retained indefinitely unless ``watermark_delay`` is set, for example to
    ``"7 days"``. Responses that arrive behind the watermark are dropped.
    """
    if watermark_delay:
        responses = responses.withWatermark("fetched_at", watermark_delay)
    return each_batch(extract_fetched_users(responses), target.append)
