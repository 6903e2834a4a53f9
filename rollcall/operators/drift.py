"""Schema drift detection: find the JSON fields that producers send, at any depth, declared or not."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.jsontext import parse_json_object, is_json_object
from rollcall.functions.text import decode_utf8
from rollcall.schemas import USER_LEAVES

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
}

_DECLARED_PATHS = sorted(
    {
        path.rsplit(".", levels_up)[0]
        for path in USER_LEAVES
        for levels_up in range(path.count(".") + 1)
    }
)


def group_by_json_structure(messages: DataFrame) -> DataFrame:
    """Group messages with the same fields and types, and list each group's fields in ``members``.

    Each entry holds a field's path segments (``names``) and type (``kind``): object, array, string, integer,
    fraction, boolean or null. Grouping runs in the JVM, so only one sample per schema is sent to Python.
    """
    json_text = decode_utf8("msg_value")
    # The variant parser rejects duplicate keys, so such objects are grouped by raw text. Malformed messages share one group.
    is_object = is_json_object(parse_json_object(json_text, StructType()))
    schema_key = F.coalesce(
        F.schema_of_variant(F.try_parse_json(json_text)), F.when(is_object, json_text)
    )
    return (
        messages.groupBy(schema_key.alias("shape"))
        .agg(
            F.any_value("msg_value").alias("example"),
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn(
            "members",
            _extract_json_fields(F.when(F.isnotnull("shape"), F.col("example"))),
        )
        .select("members", "message_count", "first_seen", "last_seen")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each dotted path and JSON type with its count, first and last seen times, and whether it is declared."""

    def to_path_and_type(field: Column) -> Column:
        json_type = F.when(
            field["kind"].isin("integer", "fraction"), "number"
        ).otherwise(field["kind"])
        return F.struct(
            F.array_join(field["names"], ".").alias("field_path"),
            json_type.alias("json_type"),
        )

    return (
        group_by_json_structure(messages)
        .select(
            "*", F.inline(F.array_distinct(F.transform("members", to_path_and_type)))
        )
        .groupBy(
            "field_path",
            "json_type",
            F.col("field_path").isin(_DECLARED_PATHS).alias("declared"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_json_fields(payload_column: Column) -> Column:
    """List field paths and types, traversing objects but not arrays. Spark has no built-in for arbitrary depth."""
    arrow_type = pa.list_(
        pa.struct([("names", pa.list_(pa.string())), ("kind", pa.string())])
    )

    def extract_fields(payload: bytes | None) -> list[tuple[list[str], str]]:
        try:
            document = json.loads((payload or b"").decode(errors="replace"))
        except (ValueError, RecursionError):
            return []
        fields = []
        stack = [([], document)] if isinstance(document, dict) else []
        while stack:
            parent_path, json_object = stack.pop()
            for name, value in json_object.items():
                path = [*parent_path, name.encode(errors="replace").decode()]
                fields.append((path, JSON_TYPES.get(type(value), "null")))
                if isinstance(value, dict):
                    stack.append((path, value))
        return fields

    @F.arrow_udf("array<struct<names: array<string>, kind: string>>")
    def extract_fields_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [extract_fields(payload) for payload in payloads.to_pylist()], arrow_type
        )

    return extract_fields_udf(payload_column)
