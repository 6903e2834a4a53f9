"""Property-based tests comparing JSON parsing with a reference implementation."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DataType, StructType

from rollcall.operators.records import encode_records, parse_records
from rollcall.operators.responses import extract_fetched_users
from rollcall.schemas import DOUBLE, INT, USER_SCHEMA
from rollcall.sources.tables import RESPONSES
from tests.building import make_df, make_messages_df, message, make_response
from tests.comparing import assert_rows, collect_rows

TEXTS = st.text('a"\\{}[]:,\n é😀', max_size=6) | st.sampled_from(
    ["41", "1.5", "NaN", "null", '{"age": 1}']
)
NUMBERS = st.sampled_from(
    [0, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**70, 41.0, -0.25]
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["age", "Age", "x"]), children),
    max_leaves=3,
)


def json_objects(schema: StructType):
    """Return a strategy for objects with arbitrary values for any subset of schema fields and an optional extra field."""
    field_strategies = {
        field.name: (
            json_objects(field.dataType) | JSON_VALUES
            if isinstance(field.dataType, StructType)
            else JSON_VALUES
        )
        for field in schema
    }
    return st.fixed_dictionaries(
        {}, optional=field_strategies | {"undeclared": JSON_VALUES}
    )


def expected_parsed_value(value, data_type: DataType):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: expected_parsed_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if data_type == INT:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    if value is None or isinstance(value, str):
        return value
    # Spark writes compact JSON and escapes only the characters that do not fit in 16 bits.
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
        "😀", r"\uD83D\uDE00"
    )


DETERMINISTIC_SETTINGS = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(json_objects(USER_SCHEMA), min_size=10, max_size=20), st.lists(JSON_VALUES)
)
def test_parsed_records_match_reference_and_round_trip(spark, users, other_values):
    values = users + other_values
    records_df = parse_records(
        make_messages_df(spark, *[message(json.dumps(value)) for value in values])
    )
    expected = [
        tuple(
            expected_parsed_value(
                value if isinstance(value, dict) else {}, USER_SCHEMA
            ).values()
        )
        for value in values
    ]
    assert_rows(records_df, expected)
    assert_rows(parse_records(encode_records(records_df)), expected)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(json_objects(USER_SCHEMA) | JSON_VALUES, max_size=4) | JSON_VALUES,
        min_size=10,
        max_size=20,
    )
)
def test_extracts_only_objects_from_results_and_preserves_content(spark, results):
    responses = [
        make_response(response_id, json.dumps({"results": value}))
        for response_id, value in enumerate(results)
    ]
    fetched_df = extract_fetched_users(make_df(spark, RESPONSES, responses)).select(
        "response_id", "result_index", "msg_value"
    )
    assert [
        (response_id, index, json.loads(value))
        for response_id, index, value in sorted(collect_rows(fetched_df))
    ] == [
        (response_id, index, element)
        for response_id, value in enumerate(results)
        for index, element in enumerate(value if isinstance(value, list) else [])
        if isinstance(element, dict)
    ]
