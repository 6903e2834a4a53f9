"""Convert between messages and user records. All functions support batch and streaming DataFrames."""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.ids import position_id
from rollcall.functions.jsontext import (
    evaluate_once,
    to_json_with_nulls,
    parse_json_lossless,
    is_json_object,
)
from rollcall.functions.text import decode_utf8
from rollcall.schemas import USER_SCHEMA, to_flat_column_name

_ROW_ID_GENERATORS = {"position": position_id, "random": F.uuid}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8 strings."""
    return messages.withColumns(
        {"msg_key": decode_utf8("msg_key"), "msg_value": decode_utf8("msg_value")}
    )


def parse_records(
    messages: DataFrame,
    schema: StructType = USER_SCHEMA,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Parse each message value and return the ``keep`` columns followed by the schema's fields.

    No rows are dropped: malformed messages and tombstones yield null fields. Pass a schema pruned to
    the required fields, because Spark converts every declared field. To filter on the parsed fields,
    use ``with_parsed_record``.
    """
    parsed = messages.withColumn(
        "_record", parse_json_lossless(decode_utf8("msg_value"), schema)
    )
    return parsed.select(*keep, *_fields(schema))


def with_parsed_record(
    messages: DataFrame, schema: StructType = USER_SCHEMA
) -> DataFrame:
    """Add the schema's fields and an ``is_object`` flag. Filtering on them does not re-parse the JSON."""
    parsed = messages.withColumn(
        "_record", evaluate_once(parse_json_lossless(decode_utf8("msg_value"), schema))
    )
    return parsed.select(
        *messages.columns,
        *_fields(schema),
        is_json_object(F.col("_record")).alias("is_object"),
    )


def leaf_columns(
    schema: StructType = USER_SCHEMA, exclude: Collection[str] = ()
) -> list[Column]:
    """Return a flat column for each leaf field in schema order, skipping the dotted paths in ``exclude``."""
    leaves = {".".join(parts): parts for parts in _iter_leaf_paths(schema)}
    if unknown := set(exclude) - leaves.keys():
        raise ValueError(
            f"cannot exclude {sorted(unknown)}: the leaves are {list(leaves)}"
        )
    return [
        F.col(".".join(f"`{part.replace('`', '``')}`" for part in parts)).alias(
            to_flat_column_name(path)
        )
        for path, parts in leaves.items()
        if path not in exclude
    ]


def nested_columns(schema: StructType = USER_SCHEMA, prefix: str = "") -> list[Column]:
    """Rebuild the schema's nested fields from flattened leaf columns."""
    return [
        (
            F.struct(*nested_columns(field.dataType, f"{prefix}{field.name}.")).alias(
                field.name
            )
            if isinstance(field.dataType, StructType)
            else F.col(to_flat_column_name(prefix + field.name)).alias(field.name)
        )
        for field in schema
    ]


def flatten(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Flatten structs into leaf columns named by their underscore-joined paths."""
    return df.select(*leaf_columns(df.schema, exclude))


def detail_rows(
    messages: DataFrame,
    schema: StructType = USER_SCHEMA,
    exclude: Collection[str] = (),
    ids: str = "position",
) -> DataFrame:
    """Return one flattened row per message, with a surrogate ``id`` as the last column.

    With ``ids="position"`` the IDs are deterministic, so replaying a batch into a keyed store is
    idempotent. ``ids="random"`` generates new IDs on every run.
    """
    if ids not in _ROW_ID_GENERATORS:
        raise ValueError(f"ids must be one of {list(_ROW_ID_GENERATORS)}, not {ids!r}")
    records = parse_records(
        messages, schema, keep=[_ROW_ID_GENERATORS[ids]().alias("_id")]
    )
    return records.select(*leaf_columns(schema, exclude), F.col("_id").alias("id"))


def encode_records(records: DataFrame, schema: StructType = USER_SCHEMA) -> DataFrame:
    """Replace the schema's fields with a null ``msg_key`` and a JSON ``msg_value`` that includes null fields."""
    return records.select(
        *[name for name in records.columns if name not in schema.names],
        F.lit(None).cast("binary").alias("msg_key"),
        to_json_with_nulls(F.struct(*schema.names)).cast("binary").alias("msg_value"),
    )


def _fields(schema: StructType) -> list[Column]:
    record = F.col("_record")
    return [record[name].alias(name) for name in schema.names]


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *parts) for parts in _iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)
