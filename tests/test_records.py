"""Tests for parsing, flattening and encoding user records."""

import json
import re

import pytest
from pyspark.sql import functions as F
from rollcall.operators.records import (
    decode_messages,
    detail_rows,
    encode_records,
    flatten,
    parse_records,
    with_parsed_record,
)
from rollcall.plans import consuming, producing
from rollcall.schemas import DETAIL_COLUMNS, USER_SCHEMA
from rollcall.sources.tables import DOCUMENTS, MESSAGES
from tests.building import make_df, make_messages_df, message, make_user
from tests.comparing import assert_rows, collect_rows

# Synthetic, deliberately corrupted payloads, each with its expected country, age, phone and is_object.
PARSE_CASES = [
    (
        '{"location":{"country":"A"},"dob":{"age":30},"phone":5550100,"extra":1}',
        "A",
        30,
        5550100,
        True,
    ),
    (
        '{"phone":"555-0100","location":{"country":"A"},"dob":{"age":60}}',
        "A",
        60,
        None,
        True,
    ),
    ('{"location":{"country":"B"},"dob":{"age":"41"}}', "B", None, None, True),
    ('{"location":{"country":"B"},"dob":{"age":41.5}}', "B", None, None, True),
    (
        '{"location":{"street":{"number":"12b"},"country":"C"},"dob":{"age":20}}',
        "C",
        20,
        None,
        True,
    ),
    (
        '{"location":{"country":" a"},"dob":{"age":25},"phone":5550100123}',
        " a",
        25,
        None,
        True,
    ),
    ('{"location":{"country":7},"dob":{"age":-1}}', "7", -1, None, True),
    ('{"Location":{"country":"A"},"dob":{"age":50}}', None, 50, None, True),
    ('{"location":"X, A","dob":{"age":[1,{"age":4}]},"phone":1}', None, None, 1, True),
    (
        '{"location":{"country":"A"},"location":{"city":"X"},"dob":{"age":1,"age":2}}',
        None,
        2,
        None,
        True,
    ),
    ('{"dob":{"age":30,"age":"x"}}', None, None, None, True),
    (
        '{"dob":{"age":30},"dob":5,"phone":"7","phone":8,"location":{"country":"9"}}',
        "9",
        None,
        8,
        True,
    ),
    (
        '{"location":{"country":12345678.5},"dob":{"age":"3"},"phone":2147483648}',
        "12345678.5",
        None,
        None,
        True,
    ),
    (
        '{"location":{"country":[1.50, "1.0", -1e400]},"dob":{"age":-4}}',
        '[1.50,"1.0",-1e400]',
        -4,
        None,
        True,
    ),
    (
        r'{"location":{"country":"1.5 \\\"2\""},"phone":1.0}',
        r'1.5 \"2"',
        None,
        None,
        True,
    ),
    ('{"_faulty_text":"x"}', None, None, None, True),
    (" {} ", None, None, None, True),
    ('{"location":{"country":"A"},"email":"cut o', None, None, None, False),
    ('[{"dob":{"age":1}}]', None, None, None, False),
    ("not json", None, None, None, False),
    ("null", None, None, None, False),
    (b"\x00\xff\xfe", None, None, None, False),
    ("", None, None, None, False),
    (None, None, None, None, False),
]


def test_parsing_returns_one_record_per_message_and_nulls_only_invalid_fields(spark):
    records_df = with_parsed_record(
        make_messages_df(spark, *[message(case[0]) for case in PARSE_CASES])
    )
    assert_rows(
        records_df.select(
            "msg_offset", "location.country", "dob.age", "phone", "is_object"
        ),
        [(offset, *case[1:]) for offset, case in enumerate(PARSE_CASES)],
    )


def test_column_pruning_does_not_change_parsed_values(spark):
    records_df = parse_records(
        make_messages_df(spark, message('{"location":{"country":"C"},"dob":{"age":'))
    )
    assert (
        records_df.select("location.country").first()[0]
        == records_df.first().location.country
        == "C"
    )


def test_double_fields_accept_only_json_numbers(spark):
    latitudes = [1, -2.5, 1e-7, "1.5", "NaN", "Infinity", True]
    records_df = parse_records(
        make_messages_df(
            spark,
            *[message({"coordinates": {"latitude": value}}) for value in latitudes]
        )
    )
    assert_rows(
        records_df.select("coordinates.latitude"),
        [(1.0,), (-2.5,), (1e-7,)] + [(None,)] * 4,
    )


def test_empty_object_parses_to_struct_of_nulls_and_non_object_to_null(spark):
    records_df = parse_records(
        make_messages_df(spark, message({"dob": {}}), message({"dob": 5}), message({}))
    )
    assert records_df.schema.simpleString() == USER_SCHEMA.simpleString()
    assert_rows(records_df.select("dob"), [({"age": None},), (None,), (None,)])


def test_keys_and_values_decode_as_utf8(spark):
    decoded_df = decode_messages(
        make_messages_df(spark, message("Zoé 😀", key="ключ"), message(None))
    )
    assert_rows(
        decoded_df.select("msg_key", "msg_value"), [("ключ", "Zoé 😀"), (None, None)]
    )


def test_decode_messages_replaces_invalid_utf8_bytes(spark, awkward_dir):
    raw_df = MESSAGES.read(spark, awkward_dir).select(
        "msg_partition", "msg_offset", "msg_key", "msg_value"
    )
    expected = [
        (
            partition,
            offset,
            *[
                None if data is None else data.decode(errors="replace")
                for data in key_and_value
            ],
        )
        for partition, offset, *key_and_value in collect_rows(raw_df)
    ]
    assert_rows(consuming.decode_messages(spark, awkward_dir), expected)


def test_flatten_supports_arbitrary_schemas(spark):
    df = spark.sql(
        "SELECT 1 AS a, named_struct('c', named_struct('d e', 2), 'f', array(3)) AS b"
    )
    assert flatten(df).first().asDict() == {"a": 1, "b_c_d e": 2, "b_f": [3]}
    assert flatten(df, exclude=["b.f"]).columns == ["a", "b_c_d e"]


def test_flatten_rejects_misspelled_exclusion_instead_of_leaking_field(spark):
    with pytest.raises(ValueError, match="login.pasword"):
        flatten(make_df(spark, DOCUMENTS, []), exclude=["login.pasword"])


def test_position_ids_depend_only_on_log_position(spark):
    detail_df = detail_rows(make_messages_df(spark, message("junk")))
    assert detail_df.columns == [*DETAIL_COLUMNS, "id"]
    assert detail_df.first().id == "dd41fdf6-0902-391b-4d59-1674dd8ebafd"


def test_random_ids_are_distinct_uuids(spark):
    ids = {
        row.id
        for row in detail_rows(
            make_messages_df(spark, *[message(make_user("A"))] * 20), ids="random"
        ).collect()
    }
    assert len(ids) == 20
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row_id)
        for row_id in ids
    )


def test_encoded_documents_preserve_all_fields_and_round_trip(spark, awkward_dir):
    documents_df = DOCUMENTS.read(spark, awkward_dir).filter(
        ~F.isnan("coordinates.latitude")
    )
    encoded_by_id = dict(collect_rows(producing.encode_documents(spark, awkward_dir)))
    for document in documents_df.toArrow().to_pylist():
        assert json.loads(encoded_by_id[document.pop("document_id")]) == document
    messages_df = encode_records(documents_df)
    assert messages_df.filter("msg_key IS NOT NULL").isEmpty()
    assert_rows(
        parse_records(messages_df), collect_rows(documents_df.drop("document_id"))
    )
