"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.files import HadoopPath
from rollcall.session import changed_settings

# Upstream shuffle files are not read again after a write, so free their disk space immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in shared storage."""
    app_dir = f"{get_shared_folder(spark).rstrip('/')}/rollcall-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid4().hex[:12]}"


def new_intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_folder`` path, registered for cleanup if ``removing_intermediates`` is active."""
    folder = new_folder(spark, prefix)
    _intermediates.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write a DataFrame to shared storage with the given Parquet options and read it back.

    This truncates the lineage and lets Spark plan downstream joins using the actual data size.
    """
    return _written(rows, new_intermediate_folder(rows.sparkSession, prefix), options)


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediates created while building it."""
    folder = new_intermediate_folder(spark, prefix)
    with removing_intermediates(spark):
        return _written(build_df(), folder, {})


def materialize_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the value of the aggregate ``metric`` (0 for empty input)."""
    materialized_df = materialize(rows, prefix)
    return materialized_df, materialized_df.agg(metric).first()[0] or 0


@contextmanager
def removing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediates materialized in this context. Consume dependent DataFrames before then."""
    folders: list[str] = []
    token = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in folders:
            HadoopPath(spark, folder).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _written(rows: DataFrame, folder: str, options: dict[str, str]) -> DataFrame:
    with changed_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
