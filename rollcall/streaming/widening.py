"""Detail table job with schema evolution, for producers that add fields or change their types."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollcall.operators.evolution import evolve_schema, parse_with_evolved_schema
from rollcall.schemas import DETAIL_SCHEMA
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Batch
from rollcall.streaming.runtime import each_batch

logger = logging.getLogger(__name__)


def store_widening_detail(
    messages: DataFrame, target: FolderTable, max_columns: int = 200
) -> DataStreamWriter:
    """Append one flattened row per message, first evolving the schema to add any columns the batch needs."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        current_schema = target.schema() if target.exists() else DETAIL_SCHEMA
        evolved = evolve_schema(current_schema, batch_df, max_columns)
        if added_columns := evolved.schema.names[len(current_schema) :]:
            logger.info(
                "Batch %d adds the columns %s", batch.number, ", ".join(added_columns)
            )
        target.append(parse_with_evolved_schema(batch_df, evolved), batch)

    return each_batch(messages, process_batch)
