"""Cassandra and MongoDB sinks built on their Spark connectors. The deployment must supply the connector JARs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sinks.store import Batch

_CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Cassandra rejects null and empty partition keys, so they are stored as these sentinel values. Real keys
# that start with the escape character are escaped by doubling it.
_ESCAPE, _NULL_KEY, _EMPTY_KEY = "~", "~null", "~"


@dataclass(frozen=True)
class CassandraTable:
    """An existing Cassandra table. Writes upsert by primary key, so a replayed batch adds no duplicates.

    ``text_keys`` lists the key columns that may be null or empty, such as the summary's ``country``.
    """

    spark: SparkSession
    keyspace: str
    table: str
    host: str = "127.0.0.1"
    port: int = 9042
    text_keys: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return self._write(df, "append", {})

    def replace(self, df: DataFrame, batch: Batch | None = None) -> bool:
        """Truncate the table, then write ``df``. Not atomic: readers may see an empty table in between."""
        return self._write(df, "overwrite", {"confirm.truncate": "true"})

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, *, keys: Sequence[str]
    ) -> bool:
        """Upsert rows by the table's primary key, which must consist of ``keys``."""
        return self.append(df, batch)

    def read(self) -> DataFrame:
        df = (
            self.spark.read.format(_CASSANDRA_FORMAT)
            .options(**self._connection())
            .load()
        )
        for name in self.text_keys:
            key = F.nullif(F.col(name), F.lit(_NULL_KEY))
            df = df.withColumn(name, F.regexp_replace(key, f"^{_ESCAPE}", ""))
        return df

    def _connection(self) -> dict[str, str]:
        return {
            "spark.cassandra.connection.host": self.host,
            "spark.cassandra.connection.port": str(self.port),
            "keyspace": self.keyspace,
            "table": self.table,
            **self.options,
        }

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> bool:
        for name in self.text_keys:
            key = F.col(name)
            sentinel = F.when(key.isNull(), _NULL_KEY).when(key == "", _EMPTY_KEY)
            df = df.withColumn(
                name, sentinel.otherwise(F.regexp_replace(key, f"^{_ESCAPE}", "$0$0"))
            )
        df.write.format(_CASSANDRA_FORMAT).options(**self._connection() | options).mode(
            mode
        ).save()
        return True


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection that stores rows as documents, preserving nested structs.

    Appends are at-least-once: the server generates document ids, so a replayed batch creates duplicates
    unless the rows include an ``_id``.
    """

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return self._write(df, "append", {})

    def replace(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return self._write(df, "overwrite", {})

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, *, keys: Sequence[str]
    ) -> bool:
        return self._write(
            df, "append", {"operationType": "replace", "idFieldList": ",".join(keys)}
        )

    def read(self) -> DataFrame:
        return self.spark.read.format("mongodb").options(**self._connection()).load()

    def _connection(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> bool:
        df.write.format("mongodb").options(**self._connection() | options).mode(
            mode
        ).save()
        return True
