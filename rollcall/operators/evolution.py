"""Schema evolution for the detail table as producers send new fields and types.

Changes are additive only, so existing files stay valid and existing queries keep working:

* an undeclared leaf field gets a column of its most frequent type;
* a leaf with a type that is incompatible with its column gets an additional text column;
* a leaf that exceeds the depth limit or the table's column limit is stored in that row's
  ``unmapped_members``, a map from path to value, both JSON-encoded;
* a message that is not a JSON object, or has a value that does not fit its column, keeps its raw
  bytes in ``unmapped_value``.

Each added column records its JSON path in its metadata, so the stored schema is the only state needed.
"""

import json
import re
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, MapType, StructType

from rollcall.functions.ids import position_id
from rollcall.functions.jsontext import (
    CORRUPT_RECORD_COLUMN,
    parse_json_object,
    is_json_object,
)
from rollcall.functions.text import decode_utf8
from rollcall.operators.drift import JSON_TYPES, group_by_json_structure
from rollcall.schemas import (
    BYTES,
    DETAIL_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    USER_LEAVES,
    JsonPath,
    to_flat_column_name,
    build_nested_schema,
)

UNMAPPED = "unmapped_value"
UNMAPPED_MEMBERS = "unmapped_members"

_DECLARED_COLUMN_PATHS = {
    to_flat_column_name(path): tuple(path.split(".")) for path in USER_LEAVES
}
_COLUMN_TYPES = {
    "integer": LONG,
    "fraction": DOUBLE,
    "boolean": BooleanType(),
    "string": TEXT,
    "array": TEXT,
}
_COMPATIBLE_JSON_TYPES = {
    INT: {"integer"},
    LONG: {"integer"},
    DOUBLE: {"integer", "fraction"},
    BooleanType(): {"boolean"},
}
_MAX_DEPTH = 8


class EvolvedSchema(NamedTuple):
    """A table schema, and whether it is known to have a column for every field in the input messages."""

    schema: StructType
    complete: bool


class _LeafColumn(NamedTuple):
    """A table column and its source JSON field."""

    column: str
    path: JsonPath
    data_type: DataType


def evolve_schema(
    schema: StructType, messages: DataFrame, max_columns: int = 200
) -> EvolvedSchema:
    """Add columns for unmapped message fields, most frequent first, up to ``max_columns`` in total."""
    evolved = StructType(list(schema))
    for name, data_type in {
        UNMAPPED: BYTES,
        UNMAPPED_MEMBERS: MapType(TEXT, TEXT),
    }.items():
        if name not in evolved.names:
            evolved.add(name, data_type)
    is_complete, leaves = True, _get_leaf_columns(evolved)
    for segments, json_type, _ in (
        _count_leaf_fields(messages)
        .orderBy(F.desc("message_count"), "names", "kind")
        .toLocalIterator()
    ):
        path = tuple(segments)
        if _is_mapped(leaves, path, json_type):
            continue
        if len(evolved) >= max_columns:
            return EvolvedSchema(evolved, False)
        if len(path) > _MAX_DEPTH or path[0] == CORRUPT_RECORD_COLUMN:
            is_complete = False
        elif any(leaf.path == path for leaf in leaves):
            evolved.add(
                _unique_column_name(evolved, [*segments, "text"]),
                TEXT,
                metadata={"path": segments},
            )
        else:
            evolved.add(
                _unique_column_name(evolved, segments),
                _COLUMN_TYPES[json_type],
                metadata={"path": segments},
            )
        leaves = _get_leaf_columns(evolved)
    return EvolvedSchema(evolved, is_complete)


def parse_with_evolved_schema(messages: DataFrame, evolved: EvolvedSchema) -> DataFrame:
    """Parse each message into one row of the evolved schema. Declared columns keep their semantics.

    One schema cannot parse a field as two types, so columns are parsed in groups. Every message is
    parsed for the first group; only those with a value that did not fit it are parsed for the others.
    """
    leaves = _get_leaf_columns(evolved.schema)
    fallback_leaves = _fallback_text_leaves(leaves)
    parsed, struct_by_leaf = messages, {}
    for index, group in enumerate(_without_overlaps(leaves + fallback_leaves)):
        json_text = (
            F.col("_reading0")[CORRUPT_RECORD_COLUMN]
            if index
            else decode_utf8("msg_value")
        )
        parsed = parsed.withColumn(f"_reading{index}", _parse_leaves(json_text, group))
        struct_by_leaf |= dict.fromkeys(group, f"_reading{index}")

    values = {
        leaf.column: _resolve_leaf_value(leaf, struct_by_leaf)
        for leaf in struct_by_leaf
    } | {"id": position_id()}
    fallback_value = F.coalesce(
        *[values[leaf.column] for leaf in fallback_leaves], F.lit(None)
    )
    fits_schema = is_json_object(F.col("_reading0")) & fallback_value.isNull()
    values[UNMAPPED] = F.when(~fits_schema, F.col("msg_value"))
    values[UNMAPPED_MEMBERS] = (
        F.lit(None) if evolved.complete else _unmapped_fields(leaves)
    ).cast(MapType(TEXT, TEXT))
    return parsed.select(
        *[
            values[column.name].alias(column.name, metadata=column.metadata)
            for column in evolved.schema
        ]
    )


def _count_leaf_fields(messages: DataFrame) -> DataFrame:
    return (
        group_by_json_structure(messages)
        .select("message_count", F.inline_outer("members"))
        .filter(F.col("kind").isin(list(_COLUMN_TYPES)))
        .groupBy("names", "kind")
        .agg(F.sum("message_count").alias("message_count"))
    )


def _get_leaf_columns(schema: StructType) -> list[_LeafColumn]:
    paths = [
        _DECLARED_COLUMN_PATHS.get(column.name)
        or tuple(column.metadata.get("path", ()))
        for column in schema
    ]
    return [
        _LeafColumn(column.name, path, column.dataType)
        for column, path in zip(schema, paths)
        if path
    ]


def _places(
    leaves: list[_LeafColumn],
) -> tuple[set[tuple[JsonPath, str]], set[JsonPath]]:
    """Return the (path, JSON type) pairs mapped to a column, and the paths where objects are stored as text.

    A text column accepts any value, including entire objects unless their nested fields have columns.
    """
    mapped_fields = {
        (leaf.path, json_type)
        for leaf in leaves
        for json_type in _COMPATIBLE_JSON_TYPES.get(leaf.data_type, _COLUMN_TYPES)
    }
    ancestor_paths = {
        leaf.path[:depth] for leaf in leaves for depth in range(len(leaf.path))
    }
    return (
        mapped_fields,
        {leaf.path for leaf in leaves if leaf.data_type == TEXT} - ancestor_paths,
    )


def _is_mapped(leaves: list[_LeafColumn], path: JsonPath, json_type: str) -> bool:
    mapped_fields, raw_json_paths = _places(leaves)
    return (path, json_type) in mapped_fields or any(
        path[:depth] in raw_json_paths for depth in range(len(path))
    )


def _unmapped_fields(leaves: list[_LeafColumn]) -> Column:
    """Extract each message's leaf fields that have no column. Spark has no built-in for arbitrary depth."""
    mapped_fields, raw_json_paths = _places(leaves)

    def extract_unmapped(payload: bytes | None) -> list[tuple[str, str]] | None:
        try:
            document = json.loads((payload or b"").decode(errors="replace"))
        except (ValueError, RecursionError):
            return None
        unmapped = []
        stack = [((), document)] if isinstance(document, dict) else []
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict) and path not in raw_json_paths:
                stack += [((*path, name), child) for name, child in value.items()]
            elif (
                value is not None
                and path not in raw_json_paths
                and (path, JSON_TYPES[type(value)]) not in mapped_fields
            ):
                unmapped.append((json.dumps(path), json.dumps(value)))
        return sorted(unmapped) or None

    @F.arrow_udf("map<string, string>")
    def extract_unmapped_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [extract_unmapped(payload) for payload in payloads.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return extract_unmapped_udf("msg_value")


def _is_descendant(path: JsonPath, parent: JsonPath) -> bool:
    return len(path) > len(parent) and path[: len(parent)] == parent


def _paths_overlap(a: JsonPath, b: JsonPath) -> bool:
    return a == b or _is_descendant(a, b) or _is_descendant(b, a)


def _unique_column_name(schema: StructType, segments: list[str]) -> str:
    """Build a column name, adding a numeric suffix on collision. Spark treats ``Location`` and ``location`` as equal."""
    base_name = re.sub("[^a-z0-9]+", "_", "_".join(segments).lower()) or "_"
    used_names = {
        name.lower() for name in [*schema.names, *DETAIL_SCHEMA.names, "commit_number"]
    }
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)


def _fallback_text_leaves(leaves: list[_LeafColumn]) -> list[_LeafColumn]:
    """Return text fallbacks for leaves without a text column, used to detect numeric overflow."""
    text_paths = {leaf.path for leaf in leaves if leaf.data_type == TEXT}
    return [
        _LeafColumn(f"{leaf.column} (spare)", leaf.path, TEXT)
        for leaf in leaves
        if leaf.path not in text_paths
    ]


def _without_overlaps(leaves: list[_LeafColumn]) -> list[list[_LeafColumn]]:
    """Assign each leaf to the first group with no identical, ancestor or descendant path."""
    groups: list[list[_LeafColumn]] = [[]]
    for leaf in leaves:
        compatible_groups = [
            group
            for group in groups
            if not any(_paths_overlap(leaf.path, other.path) for other in group)
        ]
        if compatible_groups:
            compatible_groups[0].append(leaf)
        else:
            groups.append([leaf])
    return groups


def _parse_leaves(json_text: Column, leaves: list[_LeafColumn]) -> Column:
    parsed = parse_json_object(
        json_text, build_nested_schema({leaf.path: leaf.data_type for leaf in leaves})
    )
    return parsed.cast(
        build_nested_schema(
            {_encode_field_path(leaf.path): leaf.data_type for leaf in leaves}
            | {CORRUPT_RECORD_COLUMN: TEXT}
        )
    )


def _encode_field_path(path: JsonPath) -> str:
    """Hex-encode a path for ``_parse_leaves``, since JSON keys may contain any character or differ only in case."""
    return ".".join(f"m{name.encode().hex()}" for name in path)


def _resolve_leaf_value(
    leaf: _LeafColumn, struct_by_leaf: dict[_LeafColumn, str]
) -> Column:
    """Return the leaf's value. A typed column for the same field, or columns for its children, take precedence over text."""
    field_path = _encode_field_path(leaf.path)
    value = F.col(f"{struct_by_leaf[leaf]}.{field_path}")
    if leaf.data_type == TEXT:
        overlapping_structs = {
            struct_name
            for other, struct_name in struct_by_leaf.items()
            if other.path[: len(leaf.path)] == leaf.path
        }
        for other_struct in sorted(overlapping_structs - {struct_by_leaf[leaf]}):
            value = F.when(F.isnull(f"{other_struct}.{field_path}"), value)
    return value
