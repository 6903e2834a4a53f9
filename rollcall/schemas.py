"""Schemas for the user record, the message log and the tables derived from them."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES, INSTANT = BinaryType(), TimestampType()

# The path to a value in a JSON object, as a tuple of field names.
JsonPath = tuple[str, ...]

# Leaf fields of a user record, keyed by dotted path, in column order.
USER_LEAVES: dict[str, DataType] = {
    "gender": TEXT,
    "name.title": TEXT,
    "name.first": TEXT,
    "name.last": TEXT,
    "location.street.number": INT,
    "location.street.name": TEXT,
    "location.city": TEXT,
    "location.country": TEXT,
    "dob.age": INT,
    "email": TEXT,
    "login.username": TEXT,
    "login.password": TEXT,
    "phone": INT,
    "registered.date": TEXT,
    "registered.age": INT,
    "coordinates.latitude": DOUBLE,
    "coordinates.longitude": DOUBLE,
}

# Minimum and maximum plausible age for a person.
PLAUSIBLE_AGE_RANGE = (0, 120)


def build_nested_schema(leaf_types: Mapping[str | JsonPath, DataType]) -> StructType:
    """Build a struct from leaf paths, given as dotted strings or tuples of names. Every field is nullable."""
    root = StructType()
    for path, data_type in leaf_types.items():
        *parents, name = path.split(".") if isinstance(path, str) else path
        struct = root
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(name, data_type)
    return root


def prune_user_schema(*paths: str) -> StructType:
    """Return the user schema pruned to the given leaf fields, so that parsing skips the others."""
    return build_nested_schema({path: USER_LEAVES[path] for path in paths})


def to_flat_column_name(path: str) -> str:
    """Convert a dotted leaf path to its column name in a flat table."""
    return path.replace(".", "_")


USER_SCHEMA = build_nested_schema(USER_LEAVES)
DETAIL_COLUMNS = tuple(to_flat_column_name(path) for path in USER_LEAVES)

# Fields that make up a message key. Producers send login.uuid although the user schema omits it.
KEY_PARTS_SCHEMA = build_nested_schema({"login.uuid": TEXT, "email": TEXT})

MESSAGE_SCHEMA = build_nested_schema(
    {
        "msg_key": BYTES,
        "msg_value": BYTES,
        "topic": TEXT,
        "msg_partition": LONG,
        "msg_offset": LONG,
        "msg_timestamp": INSTANT,
        "timestamp_type": INT,
    }
)

# Columns that uniquely identify a message.
POSITION_COLUMNS = ["msg_partition", "msg_offset"]

# Sort order for a user's messages. Partition and offset break all timestamp ties.
MESSAGE_ORDER = ("msg_timestamp", *POSITION_COLUMNS)

# The boolean column that marks a row as a tombstone for its key.
DELETED_COLUMN = "is_deleted"

RESPONSE_SCHEMA = build_nested_schema(
    {"response_id": LONG, "fetched_at": INSTANT, "status": INT, "body": TEXT}
)

SINK_POSITION_SCHEMA = build_nested_schema(
    {
        "sink_name": TEXT,
        "batch_id": LONG,
        "msg_partition": LONG,
        "next_offset": LONG,
        "planned_at": INSTANT,
        "committed_at": INSTANT,
    }
)

DOCUMENT_SCHEMA = build_nested_schema({"document_id": TEXT, **USER_LEAVES})
DETAIL_SCHEMA = build_nested_schema(
    {
        "id": TEXT,
        **{
            to_flat_column_name(path): data_type
            for path, data_type in USER_LEAVES.items()
        },
    }
)
DECLARED_SUMMARY_SCHEMA = build_nested_schema(
    {"country": TEXT, "user_count": INT, "avg_age": DOUBLE}
)
