"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# A cached batch is read only a few times before it is unpersisted, so compression is not worth the cost.
UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

_DEFAULT_SETTINGS = {
    **UNCOMPRESSED_CACHE_SETTINGS,
    "spark.app.name": "rollcall",
    "spark.sql.session.timeZone": "UTC",
    # The Spark UI exposes connector options to anyone who can reach it, so deployments must opt in.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down the planning of each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, Any] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. No job's result depends on the defaults."""
    return SparkSession.builder.config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
