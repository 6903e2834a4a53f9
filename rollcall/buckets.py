"""Bucketed Parquet directories for shuffle-free joins and aggregations on the bucket keys.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.session import get_shuffle_partitions


class Buckets(NamedTuple):
    """Bucketing spec: rows are hashed by ``keys`` into ``count`` buckets, and each file is sorted by ``keys``."""

    keys: Sequence[str]
    count: int

    @classmethod
    def like_shuffles(cls, spark: SparkSession, *keys: str) -> "Buckets":
        """Create a spec with one bucket per shuffle partition, capped at Spark's maximum bucket count."""
        return cls(
            keys,
            min(
                get_shuffle_partitions(spark),
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that ``write`` produces one file per bucket."""
        return rows.repartition(self.count, *self.keys)

    def write(self, rows: DataFrame, folder: str, **options: str) -> None:
        """Write rows to a new directory. Each task writes one file per bucket present in its partition."""
        with _temporary_table(rows.sparkSession) as table_name:
            writer = rows.write.format("parquet").options(path=folder, **options)
            writer.bucketBy(self.count, *self.keys).sortBy(*self.keys).saveAsTable(
                table_name
            )

    def append(self, rows: DataFrame, folder: str) -> None:
        """Append rows to a directory with this bucketing spec, creating it if needed."""
        with self._registered(rows.sparkSession, folder, rows.schema) as table_name:
            rows.write.insertInto(table_name)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucketing spec."""
        with self._registered(spark, folder, schema) as table_name:
            return spark.table(table_name)

    def matching(self, bucketed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the output of ``read`` with ``lookup_df``. Only the distinct lookup keys are shuffled."""
        keys_df = self.gather(lookup_df.select(*self.keys).distinct())
        return bucketed_df.join(
            keys_df.hint("shuffle_hash"), list(self.keys), "left_semi"
        )

    @contextmanager
    def _registered(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> Iterator[str]:
        keys = ", ".join(f"`{key}`" for key in self.keys)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            yield table_name


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rollcall_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
