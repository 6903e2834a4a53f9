"""YAML configuration for a deployment's sources, stores and checkpoints. See ``conf/`` for examples."""

from __future__ import annotations

import inspect
import os
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any, get_type_hints

import yaml
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollcall.sinks.databases import CassandraTable, MongoCollection
from rollcall.sinks.folder import FolderTable
from rollcall.sinks.store import Store
from rollcall.sources.landing import ResponseFiles, ResponseTable
from rollcall.sources.logs import FolderLog, KafkaTopic, Log
from rollcall.streaming import (
    aggregates,
    consumer,
    matching,
    routing,
    scoring,
    users,
    widening,
)
from rollcall.streaming.memory import DailyMemory, KeyedMemory

# Maps a section's ``kind`` to its connector class. The remaining keys are passed to the constructor.
CONNECTOR_TYPES = {
    "kafka": KafkaTopic,
    "folder_log": FolderLog,
    "response_files": ResponseFiles,
    "response_table": ResponseTable,
    "cassandra": CassandraTable,
    "mongodb": MongoCollection,
    "folder": FolderTable,
    "keyed_memory": KeyedMemory,
    "daily_memory": DailyMemory,
}

# Maps a sink's ``job`` to its function. The function's arguments come from the sink's other keys.
JOBS = {
    job.__name__: job
    for job in (
        consumer.keep_summary,
        consumer.store_detail,
        consumer.store_documents,
        consumer.archive_messages,
        widening.store_widening_detail,
        aggregates.keep_totals,
        aggregates.keep_city_summary,
        aggregates.keep_hourly_summary,
        aggregates.append_closed_hours,
        aggregates.keep_throughput,
        aggregates.keep_distinct_users,
        users.keep_current_users,
        users.keep_population,
        users.feed_changes,
        users.keep_sessions,
        routing.quarantine_faulty,
        routing.divert_late,
        routing.drop_retries,
        matching.match_deliveries,
        matching.mark_known_users,
        scoring.score_profiles,
    )
}

# Conversions applied to configured arguments before they are passed to a job.
_ARGUMENT_CONVERTERS = {
    "schema": StructType.fromDDL,
    "detail": lambda store: store.read(),
    "responses": lambda source: source.stream(),
}


class ConfigError(ValueError):
    """Raised when the configuration is unreadable, is incomplete or contains an unknown name."""


@dataclass(frozen=True, repr=False)
class Config:
    """Parsed configuration sections. ``${NAME}`` in a value expands to that environment variable."""

    log: Mapping[str, Any]
    sinks: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    producer: Mapping[str, Any] = field(default_factory=dict)
    positions: Mapping[str, Any] = field(default_factory=dict)
    trigger: Mapping[str, Any] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)
    logging: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> Config:
        try:
            sections = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        if not isinstance(sections, Mapping):
            raise ConfigError(f"{path} must hold a mapping of sections")
        return bind_arguments(cls, _expand_env_vars(sections), str(path))()

    def open_log(self, spark: SparkSession) -> Log:
        return _build_connector(spark, self.log, "log")

    def open_responses(self, spark: SparkSession) -> ResponseFiles | ResponseTable:
        return _build_connector(
            spark,
            _get_required(self.producer, "responses", "producer"),
            "producer.responses",
        )

    def producer_checkpoint(self) -> str:
        return _get_required(self.producer, "checkpoint", "producer")

    def open_positions(self, spark: SparkSession) -> Store | None:
        """Return the store that tracks each sink's consumed offsets, or None if not configured."""
        return (
            _build_connector(spark, self.positions, "positions")
            if self.positions
            else None
        )

    def open_sinks(
        self, spark: SparkSession, names: Sequence[str] = ()
    ) -> list[consumer.Sink]:
        """Build the named sinks, or all configured sinks if ``names`` is empty."""
        if not self.sinks:
            raise ConfigError("the configuration has no sinks")
        return [
            _build_sink(spark, name, _resolve_choice(self.sinks, name, "sink"))
            for name in names or self.sinks
        ]

    def open_target(self, spark: SparkSession, name: str) -> Store:
        """Return the named sink's target store."""
        section = _resolve_choice(self.sinks, name, "sink")
        return _build_connector(
            spark,
            _get_required(section, "target", f"sinks.{name}"),
            f"sinks.{name}.target",
        )

    def open_summary(self, spark: SparkSession, name: str) -> Store:
        """Return a summary sink's target store. Other sinks are rejected to avoid overwriting their data."""
        if (
            _resolve_choice(self.sinks, name, "sink").get("job")
            != consumer.keep_summary.__name__
        ):
            raise ConfigError(f"sinks.{name} does not hold the country summary")
        return self.open_target(spark, name)


def bind_arguments(
    function: Callable, arguments: Mapping[str, Any], context: str, leading: int = 0
) -> Callable:
    """Validate and bind all but the first ``leading`` arguments, so that a misspelled key fails fast."""
    try:
        inspect.signature(function).bind(*[None] * leading, **arguments)
    except TypeError as error:
        raise ConfigError(f"{context}: {error}") from None
    return partial(function, **arguments)


def _build_sink(
    spark: SparkSession, name: str, section: Mapping[str, Any]
) -> consumer.Sink:
    context = f"sinks.{name}"
    job = _resolve_choice(
        JOBS, _get_required(section, "job", context), f"{context}.job"
    )
    arguments = {}
    for key in section.keys() - {"job", "checkpoint", "max_partitions"}:
        value = (
            _build_connector(spark, section[key], f"{context}.{key}")
            if isinstance(section[key], Mapping)
            else section[key]
        )
        arguments[key] = (
            _ARGUMENT_CONVERTERS[key](value) if key in _ARGUMENT_CONVERTERS else value
        )
    bound_job = bind_arguments(job, arguments, context, leading=1)
    kind_by_type = {
        connector_type: kind for kind, connector_type in CONNECTOR_TYPES.items()
    }
    for key, expected_type in get_type_hints(job).items():
        if expected_type in kind_by_type and not isinstance(
            arguments[key], expected_type
        ):
            raise ConfigError(
                f"{context}.{key} must be of the kind {kind_by_type[expected_type]!r}"
            )
    return consumer.Sink(
        name,
        bound_job,
        _get_required(section, "checkpoint", context),
        section.get("max_partitions"),
    )


def _build_connector(spark: SparkSession, section: Mapping[str, Any], context: str):
    connector_type = _resolve_choice(
        CONNECTOR_TYPES, _get_required(section, "kind", context), f"{context}.kind"
    )
    arguments = {key: value for key, value in section.items() if key != "kind"}
    return bind_arguments(connector_type, arguments, context, leading=1)(spark)


def _get_required(section: Mapping[str, Any], key: str, context: str):
    if not section.get(key):
        raise ConfigError(f"{context} needs {key!r}")
    return section[key]


def _resolve_choice(choices: Mapping[str, Any], name: str, context: str):
    if name not in choices:
        raise ConfigError(
            f"{context} must be one of {', '.join(choices)}, not {name!r}"
        )
    return choices[name]


def _expand_env_vars(value):
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if isinstance(value, str):
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: _get_required(os.environ, match[1], "the environment"),
            value,
        )
    return value
