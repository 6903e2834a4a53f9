"""The Parquet tables in a data folder. Each is a file or a folder named ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.sinks.folder import FolderTable


class Table(NamedTuple):
    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. For a ``FolderTable``, return only the current snapshot."""
        folder_table = FolderTable(spark, self.path(data_dir))
        if folder_table.exists():
            return folder_table.read().to(self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(folder_table.path)
            .select(*self.schema.names)
        )


RESPONSES = Table("api_responses", schemas.RESPONSE_SCHEMA)
MESSAGES = Table("user_messages", schemas.MESSAGE_SCHEMA)
POSITIONS = Table("sink_positions", schemas.SINK_POSITION_SCHEMA)
DOCUMENTS = Table("user_documents", schemas.DOCUMENT_SCHEMA)
DETAIL = Table("user_detail", schemas.DETAIL_SCHEMA)
