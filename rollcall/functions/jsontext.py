"""Expressions for parsing and serializing JSON."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Holds the raw input when a record is malformed or has a type mismatch.
CORRUPT_RECORD_COLUMN = "_faulty_text"

_READ_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}

# Matches a line that may be a float reformatted by the parser, or an object or array containing one.
_REFORMATTED_VALUE_PATTERN = r"\n(?:-?(?:\d+\.\d|Infinity)|[\[{])"

# Two Unicode noncharacters that mark a string as a quoted number.
_NUMBER_MARKER = "\ufdd0\ufdd1"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct with the schema's fields plus ``CORRUPT_RECORD_COLUMN``.

    A missing or mistyped field becomes null without affecting other fields. Bad input never fails the job.
    """
    return F.from_json(
        text,
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        _READ_OPTIONS,
    )


def parse_json_lossless(text: Column, schema: StructType) -> Column:
    """Like ``parse_json_object``, but keep numbers in string fields verbatim and use a duplicate key's last value.

    Spark's parser reformats floats, and keeps an earlier value if the last one has the wrong type. The
    rare records that may be affected are reparsed one nesting level at a time, with their numbers quoted.
    """

    def reparse_if_needed(parsed: Column) -> Column:
        # The variant parser rejects duplicate keys.
        has_duplicate_keys = (
            parsed[CORRUPT_RECORD_COLUMN].isNotNull()
            & F.try_parse_json(parsed[CORRUPT_RECORD_COLUMN]).isNull()
        )
        maybe_reformatted = F.concat_ws(
            "\n", F.lit(""), *_iter_string_leaves(parsed, schema)
        ).rlike(_REFORMATTED_VALUE_PATTERN)
        reparsed = _reparse_object(
            quote_numbers(text),
            parsed,
            schema,
            parsed[CORRUPT_RECORD_COLUMN].alias(CORRUPT_RECORD_COLUMN),
        )
        return F.when(
            (maybe_reformatted | has_duplicate_keys) & is_json_object(parsed), reparsed
        ).otherwise(parsed)

    return _bind_once(parse_json_object(text, schema), reparse_if_needed)


def is_json_object(parsed: Column) -> Column:
    """Check whether the input to ``parse_json_object`` was a single complete JSON object.

    Only records flagged as corrupt are reparsed, using an empty schema to ignore type mismatches.
    """
    return (
        parsed.isNotNull()
        & parse_json_object(parsed[CORRUPT_RECORD_COLUMN], StructType())[
            CORRUPT_RECORD_COLUMN
        ].isNull()
    )


def quote_numbers(text: Column) -> Column:
    """Convert each JSON number to a marker-prefixed string so that parsers do not reformat it."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(text: Column) -> Column:
    """Undo ``quote_numbers`` in a string value parsed from its output."""
    return F.regexp_replace(
        text, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    Catalyst inlines a plain alias into every filter that references it, which would repeat the parsing.
    """
    return F.explode(F.array(expr))


def to_json_with_nulls(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _bind_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so ``function`` can reuse it without re-evaluation."""
    return F.transform(F.array(expr), function)[0]


def _iter_string_leaves(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StringType):
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_leaves(value[field.name], field.dataType)


def _reparse_object(
    quoted_json: Column, parsed: Column, schema: StructType, *extra_columns: Column
) -> Column:
    """Reparse an object and append ``extra_columns``. Strings accept any value, so the last duplicate key is used."""

    def convert_field(text: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            # Only the initial parse can distinguish an object from a string that looks like one.
            is_object = text.startswith("{") & parsed[field.name].isNotNull()
            return F.when(
                is_object, _reparse_object(text, parsed[field.name], field.dataType)
            )
        if isinstance(field.dataType, NumericType):
            number_pattern = (
                r"-?\d+" if isinstance(field.dataType, IntegralType) else ".+"
            )
            return F.regexp_extract(
                text, rf"\A{_NUMBER_MARKER}({number_pattern})\z", 1
            ).try_cast(field.dataType)
        return (
            unquote_numbers(text)
            if isinstance(field.dataType, StringType)
            else parsed[field.name]
        )

    def build_struct(raw_fields: Column) -> Column:
        return F.struct(
            *[
                convert_field(raw_fields[field.name], field).alias(field.name)
                for field in schema
            ],
            *extra_columns,
        )

    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return _bind_once(F.from_json(quoted_json, string_schema), build_struct)
