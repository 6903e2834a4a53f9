"""Output folders and tables for plans."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollcall.files import HadoopPath
from rollcall.sinks.folder import FolderTable
from rollcall.workspace import new_folder

logger = logging.getLogger(__name__)


def output_folder(spark: SparkSession, name: str, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a new folder in the session's shared workspace."""
    folder = str(target) if target else new_folder(spark, name)
    logger.info("Writing %s to %s", name, folder)
    return folder


def output_table(
    spark: SparkSession, name: str, target: str | None = None
) -> FolderTable:
    """Return a table located at the ``output_folder``."""
    return FolderTable(spark, output_folder(spark, name, target))


def new_table(spark: SparkSession, name: str, target: str | None = None) -> FolderTable:
    """Return an empty table at ``<target>/<name>``, for jobs that would double-count existing data."""
    folder = output_folder(spark, name, target and f"{target}/{name}")
    if HadoopPath(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already; name another target")
    return FolderTable(spark, folder)


def stored(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Overwrite the ``output_table`` with ``df`` and read it back. A failure leaves the table unchanged."""
    table = output_table(df.sparkSession, name, target)
    table.replace(df)
    return table.read()
