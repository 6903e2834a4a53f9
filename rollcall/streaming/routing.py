"""Streaming jobs that quarantine invalid messages, route late data and deduplicate retries.

These jobs write to multiple stores per batch. Writes are idempotent: each store skips batches it has
already committed, so a restart between two writes completes the batch without creating duplicates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.functions.dates import DAY, time_bucket
from rollcall.functions.ids import content_digest
from rollcall.operators.arrivals import block_watermarks, high_watermarks, with_lateness
from rollcall.operators.dedup import earliest_by
from rollcall.operators.quality import with_rejection
from rollcall.operators.redrive import get_accepted_rows, get_quarantined_rows
from rollcall.operators.skew import (
    broadcast_if_small,
    collect_if_small,
    prefilter_by_keys,
)
from rollcall.operators.summary import to_signed_totals, with_country_and_age
from rollcall.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch, Store
from rollcall.sinks.totals import merge_totals
from rollcall.streaming.memory import DailyMemory
from rollcall.streaming.runtime import each_batch
from rollcall.workspace import cached

_RETRY_DEDUP_KEYS = ["send_digest", "msg_timestamp"]


def quarantine_faulty(
    messages: DataFrame, accepted: Store, quarantine: Store
) -> DataStreamWriter:
    """Append parsed valid messages to ``accepted``, and raw invalid ones to ``quarantine`` with a reason."""

    def process_batch(validated_df: DataFrame, batch: Batch) -> None:
        with cached(validated_df):
            accepted.append(get_accepted_rows(validated_df), batch)
            quarantine.append(get_quarantined_rows(validated_df), batch)

    rejected_value = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    return each_batch(
        with_rejection(messages).withColumn("msg_value", rejected_value), process_batch
    )


def divert_late(
    messages: DataFrame,
    on_time: Store,
    late: Store,
    marks: FolderTable,
    tolerance_minutes: float = 60,
) -> DataStreamWriter:
    """Route each message to ``on_time`` or ``late`` by how far it lags its partition's high watermark.

    Batches must arrive in offset order within each partition. ``marks`` persists the high watermarks
    across batches and is written last, so a retried batch is classified the same way.
    Lateness is computed from positions and timestamps only, so payloads are not shuffled as long as
    few messages are late.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if marks.holds(batch):
            return
        prior_watermarks_df = (
            marks.read() if marks.exists() else high_watermarks(batch_df.limit(0))
        )
        timestamps_df = batch_df.select(*prior_watermarks_df.columns)
        with cached(batch_df):
            # This also populates the cache. Otherwise, two scans in one query would each read the source.
            block_watermarks_df = collect_if_small(
                block_watermarks(timestamps_df.unionByName(prior_watermarks_df))
            )
            lateness_df = with_lateness(
                timestamps_df,
                timedelta(minutes=tolerance_minutes),
                prior_watermarks_df,
                block_watermarks_df,
            )
            with cached(
                lateness_df.select(*POSITION_COLUMNS, "late_seconds").dropna()
            ) as late_positions_df:
                late_lookup_df = broadcast_if_small(late_positions_df)
                on_time.append(
                    batch_df.join(late_lookup_df, POSITION_COLUMNS, "left_anti").select(
                        *batch_df.columns
                    ),
                    batch,
                )
                late.append(
                    batch_df.join(late_lookup_df, POSITION_COLUMNS).select(
                        *batch_df.columns, "late_seconds"
                    ),
                    batch,
                )
            marks.replace(high_watermarks(block_watermarks_df), batch)

    return each_batch(messages, process_batch)


def drop_retries(
    messages: DataFrame, cleaned: FolderTable, summary: FolderTable, seen: DailyMemory
) -> DataStreamWriter:
    """Append deduplicated messages to ``cleaned`` and merge them into the country totals in ``summary``.

    Messages with the same key, value and timestamp are duplicates. Because duplicates share a timestamp,
    a batch is checked against the digests in ``seen`` only for days present in both.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            earliest_by(batch_df, _RETRY_DEDUP_KEYS, POSITION_COLUMNS)
        ) as deduped_df:
            digests_df = deduped_df.select(
                *_RETRY_DEDUP_KEYS, time_bucket("msg_timestamp", DAY).alias("day")
            )
            shared_day_counts = seen.shared_days(digests_df, batch)
            state_df = seen.recall(digests_df, batch, shared_day_counts)
            candidate_keys_df = digests_df.filter(
                F.col("day").isin(list(shared_day_counts))
            ).select(*_RETRY_DEDUP_KEYS)
            seen_keys_df = prefilter_by_keys(
                state_df, candidate_keys_df, wanted_rows=sum(shared_day_counts.values())
            ).select(*_RETRY_DEDUP_KEYS)
            cleaned.append(
                deduped_df.join(
                    seen_keys_df.distinct(), _RETRY_DEDUP_KEYS, "left_anti"
                ).select(*MESSAGE_SCHEMA.names),
                batch,
            )
            seen.remember(digests_df, batch)
        merge_totals(
            summary,
            to_signed_totals(with_country_and_age(cleaned.last_written())),
            batch,
        )

    return each_batch(
        messages.withColumn("send_digest", content_digest("msg_key", "msg_value")),
        process_batch,
    )
