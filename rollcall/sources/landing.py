"""Landing zone for profile service responses, stored as a table or as one file per response."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.files import HadoopPath
from rollcall.operators.responses import (
    filter_successful_responses,
    deduplicate_responses,
)
from rollcall.schemas import RESPONSE_SCHEMA
from rollcall.sources.logs import create_file_stream_reader, stream_folder

# Only successful responses are landed as files, so they are all read back with this status.
_HTTP_OK = 200

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)

# Spark assumes an open cost of 4 MB per file, which would give a task only a few dozen small responses.
_SPLITS_PER_TASK = 64


@dataclass(frozen=True)
class ResponseTable:
    """A folder of Parquet files with one row per API call."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all responses landed so far."""
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(
            str(self.path), recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream responses as they land."""
        return stream_folder(
            self.spark, self.path, RESPONSE_SCHEMA, self.files_per_batch
        )


@dataclass(frozen=True)
class ResponseFiles:
    """A folder, read recursively, with each response body in a file named ``<response_id>.json``."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all files landed so far as rows of ``schemas.RESPONSE_SCHEMA``."""
        files = self.spark.read.load(
            str(self.path), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        num_partitions = max(
            files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return _files_to_responses(files.coalesce(num_partitions))

    def stream(self) -> DataFrame:
        """Stream response files as they land."""
        reader = create_file_stream_reader(self.spark, self.files_per_batch)
        return _files_to_responses(
            reader.load(str(self.path), "binaryFile", _BINARY_FILE_SCHEMA)
        )

    def land(self, responses: DataFrame) -> None:
        """Write the raw body of each successful response to a file. A retried task overwrites the same files."""
        folder = HadoopPath(self.spark, self.path)
        folder.make_folder()
        uri = folder.uri

        # Spark's writers cannot set file names or omit the trailing newline.
        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            attempt_id = TaskContext.get().taskAttemptId()
            for batch in batches:
                for response_id, body in zip(
                    batch["response_id"].to_pylist(), batch["body"]
                ):
                    staging_path = f"{root}/_{response_id}.{attempt_id}"
                    with fs.open_output_stream(staging_path) as file:
                        file.write(body.as_buffer())
                    fs.move(staging_path, f"{root}/{response_id}.json")
                yield batch.select(["response_id"])

        bodies = deduplicate_responses(
            filter_successful_responses(responses).filter(F.col("body") != "")
        )
        written_ids = bodies.select("response_id", "body").mapInArrow(
            write_files, "response_id LONG"
        )
        written_ids.write.format("noop").mode("append").save()


def _files_to_responses(files: DataFrame) -> DataFrame:
    """Convert files to response rows. The id is parsed from the file name, falling back to a hash of the path."""
    parsed_id = F.regexp_extract("path", r"/(-?\d+)(\.json)?$", 1).try_cast("long")
    return files.select(
        F.coalesce(parsed_id, F.xxhash64("path")).alias("response_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(_HTTP_OK).alias("status"),
        F.col("content").cast("string").alias("body"),
    )
