"""Masked exports for analysts and full exports for subject access requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import normalize_text, partition_label
from rollcall.operators.maintenance import mask_pii
from rollcall.operators.skew import KeyGroups
from rollcall.sinks.folder import FolderTable

_COUNTRY_PARTITION_COLUMN = "country_folder"
_PERSON_BUCKET_COLUMN = "person_folder"
_NUM_PERSON_BUCKETS = 64


def export_masked(detail: DataFrame, path: str, salt: str) -> DataFrame:
    """Overwrite the export at ``path`` with PII-masked rows partitioned by country, and read it back.

    The rebalance hint writes a small country to one file and splits a large one across many tasks.
    """
    table = FolderTable(
        detail.sparkSession, path, partition_by=[_COUNTRY_PARTITION_COLUMN]
    )
    table.replace(
        mask_pii(detail, salt)
        .withColumn(_COUNTRY_PARTITION_COLUMN, partition_label("country"))
        .hint("rebalance", _COUNTRY_PARTITION_COLUMN)
    )
    return table.read().drop(_COUNTRY_PARTITION_COLUMN)


def get_person_buckets() -> KeyGroups:
    """Return the email hash buckets that ``export_by_person`` uses to partition its output."""
    return KeyGroups(
        _PERSON_BUCKET_COLUMN,
        _person_bucket(F.col("person_email")),
        _NUM_PERSON_BUCKETS,
    )


def export_by_person(
    records: DataFrame, path: str, gathered: bool = False
) -> DataFrame:
    """Overwrite the export at ``path`` with records keyed by ``person_email``, and read it back.

    Each person's records are written to a single partition, whose files are sorted by email. Set
    ``gathered`` if a join has already partitioned the records by ``get_person_buckets``: they must
    then include the bucket column and are not shuffled again.
    """
    table = FolderTable(
        records.sparkSession, path, partition_by=[_PERSON_BUCKET_COLUMN]
    )
    if not gathered:
        records = records.withColumn(
            _PERSON_BUCKET_COLUMN, get_person_buckets().number
        ).hint("rebalance", _PERSON_BUCKET_COLUMN)
    table.replace(records.sortWithinPartitions(_PERSON_BUCKET_COLUMN, "person_email"))
    return table.read().drop(_PERSON_BUCKET_COLUMN)


def read_person_records(spark: SparkSession, path: str, email: str) -> DataFrame:
    """Read one person's records from ``export_by_person`` output, using partition and row group pruning."""
    normalized_email = normalize_text(F.lit(email))
    bucket_records = (
        FolderTable(spark, path)
        .read()
        .filter(F.col(_PERSON_BUCKET_COLUMN) == _person_bucket(normalized_email))
    )
    return bucket_records.filter(F.col("person_email") == normalized_email).drop(
        _PERSON_BUCKET_COLUMN
    )


def _person_bucket(email: Column) -> Column:
    return F.pmod(F.xxhash64(email), F.lit(_NUM_PERSON_BUCKETS))
