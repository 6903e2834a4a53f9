"""Plans that consume the user topic into the country summary, detail table and document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import Config
from rollcall.operators import records, summary
from rollcall.operators.arrivals import daily_manifest
from rollcall.operators.offsets import committed_offsets, offset_ranges
from rollcall.plans.outputs import output_table
from rollcall.schemas import POSITION_COLUMNS
from rollcall.service import run_consumer
from rollcall.sources.logs import FolderLog, StartPosition, to_start_position
from rollcall.sources.tables import MESSAGES, POSITIONS
from rollcall.streaming import consumer
from rollcall.streaming.replay import Replay
from rollcall.streaming.runtime import each_batch
from rollcall.streaming.tuning import SMALL_STATE_PARTITIONS

# The four standard sinks, as name -> (job, file format, max state partitions).
_SINKS = {
    "raw_documents": ("store_documents", "parquet", None),
    "detail_table": ("store_detail", "parquet", None),
    "summary_table": ("keep_summary", "parquet", SMALL_STATE_PARTITIONS),
    "summary_documents": ("keep_summary", "json", SMALL_STATE_PARTITIONS),
}


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count and mean age per country directly from the log, sorted by count descending.

    This is the system's primary output. It counts messages rather than distinct users, and messages
    without a parseable country are grouped under null.
    """
    return summary.sort_by_count_desc(
        summary.country_summary(MESSAGES.read(spark, data_dir))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position with its key and value decoded as text, for manual inspection.

    Invalid UTF-8 bytes appear as the Unicode replacement character.
    """
    decoded = records.decode_messages(MESSAGES.read(spark, data_dir))
    utf8_columns = [
        F.make_valid_utf8(name).alias(name) for name in ("msg_key", "msg_value")
    ]
    return decoded.select(*POSITION_COLUMNS, *utf8_columns)


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position and the 17 leaf fields of the declared schema.

    Shows how the consumer parses a given message: fields that are missing or have the wrong type are null.
    """
    return records.flatten(
        records.parse_records(MESSAGES.read(spark, data_dir), keep=POSITION_COLUMNS)
    )


def message_stream_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Subscribe to the log and track each partition's message count and offset range.

    Payloads are not parsed, which helps distinguish source problems from payload problems.
    """
    with Replay(spark, data_dir, target) as replay:
        ranges = replay.table("offset-ranges")
        replay.run(
            each_batch(offset_ranges(replay.stream()), ranges.replace, "complete"),
            max_partitions=SMALL_STATE_PARTITIONS,
        )
    return ranges.read()


def country_summary_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into the summary table, overwriting it after each micro-batch.

    Returns the final table, which has the same rows as ``country_summary``.
    """
    (table,) = _consume_into(spark, data_dir, target, "summary_table")
    return table


def summary_documents_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into a collection of JSON summary documents that a dashboard can read.

    Each micro-batch overwrites the collection with one document per country. Returns the final documents.
    """
    (collection,) = _consume_into(spark, data_dir, target, "summary_documents")
    return collection


def user_detail_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into the detail table, one flat row with a surrogate key per message.

    Each row has the 17 leaf fields and a UUID-formatted ``id``. Malformed messages and tombstones
    populate only the ``id``.
    """
    (table,) = _consume_into(spark, data_dir, target, "detail_table")
    return table


def raw_documents_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into the raw collection, one nested document per message.

    Each document has the nine declared fields as they were sent, and no log metadata.
    """
    (collection,) = _consume_into(spark, data_dir, target, "raw_documents")
    return collection


def fan_out_four_sinks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the log into all four sinks at once, then summarize each for reconciliation.

    Returns a country summary per ``sink_name``, computed only from that sink's output.
    """
    documents, detail, table, collection = _consume_into(
        spark, data_dir, target, *_SINKS
    )

    def with_sink_name(sink_name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(sink_name).alias("sink_name"), "*")

    return (
        with_sink_name("summary_table", table)
        .union(with_sink_name("summary_documents", collection))
        .union(
            with_sink_name(
                "raw_documents",
                summary.summarize(documents, "location.country", age="dob.age"),
            )
        )
        .union(
            with_sink_name(
                "detail_table",
                summary.summarize(detail, "location_country", age="dob_age"),
            )
        )
    )


def summary_from_start_offsets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stopped_sink: str = "summary_table",
) -> DataFrame:
    """Start a new summary consumer from a stopped sink's committed offsets.

    Totals start at zero. Partitions with no committed offset for that sink are read from the beginning.
    """
    start = to_start_position(
        committed_offsets(POSITIONS.read(spark, data_dir), stopped_sink)
    )
    (table,) = _consume_into(spark, data_dir, target, "summary_table", start=start)
    return table


def country_summary_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the summary table from the whole log in one batch run, and rank its countries.

    Use this to recover from a lost checkpoint. The table is overwritten, so the run is idempotent.
    """
    table = output_table(spark, "summary-table", target)
    consumer.rebuild_summary(FolderLog(spark, MESSAGES.path(data_dir)), table)
    return summary.with_rank(table.read())


def message_archive_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the raw log, partitioned by day, before topic retention deletes it.

    Late-arriving messages are partitioned by their own timestamp. Returns the archive manifest:
    message count, bytes and offset range per day and topic partition.
    """
    with Replay(spark, data_dir, target) as replay:
        archive_dir = replay.folder("archive")
        replay.run(consumer.archive_messages(replay.stream(), archive_dir))
    return daily_manifest(consumer.read_archive(spark, archive_dir))


def _consume_into(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    *sink_names: str,
    start: StartPosition = "earliest"
) -> list[DataFrame]:
    """Configure the named sinks under ``target``, run them until caught up, and return their contents in order."""
    with Replay(spark, data_dir, target) as replay:
        sinks = {name: _build_sink_config(replay, name) for name in sink_names}
        config = Config(
            log={
                "kind": "folder_log",
                "starting_offsets": start,
                **replay.files()._asdict(),
            },
            sinks=sinks,
        )
        if not replay.finished:
            run_consumer(spark, config, once=True)
    return [config.open_target(spark, name).read() for name in sink_names]


def _build_sink_config(replay: Replay, name: str) -> dict:
    job, file_format, max_partitions = _SINKS[name]
    return {
        "job": job,
        "target": {
            "kind": "folder",
            "path": replay.folder(name),
            "file_format": file_format,
        },
        "checkpoint": replay.checkpoint(name),
        "max_partitions": max_partitions,
    }
