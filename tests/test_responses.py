"""Tests for landing API responses and publishing their users as messages."""

import json

import pytest

from rollcall.operators.responses import compute_body_sizes, extract_fetched_users
from rollcall.plans import producing
from rollcall.sources.landing import ResponseFiles
from rollcall.sources.logs import FolderLog
from rollcall.sources.tables import RESPONSES
from rollcall.streaming.producer import publish
from tests.building import make_df, make_response
from tests.comparing import assert_rows, collect_rows

USER_JSON = '{"login":{"uuid":"u1"},"email":"a@x.example"}'
MESSAGE_KEY = b"u1a@x.example"

# Synthetic responses, many deliberately corrupted: (status, body, expected message key by result index).
RESPONSE_CASES = [
    (
        200,
        f'{{"results":[{USER_JSON},null,7,[{USER_JSON}],{USER_JSON}]}}',
        {0: MESSAGE_KEY, 4: MESSAGE_KEY},
    ),
    (
        399,
        '{"results":[{"login":{"uuid":"u3"}},{"email":"b@x.example"},{}]}',
        {0: None, 1: None, 2: None},
    ),
    (200, '{"results":[{"login":{"uuid":1},"email":"x","email":2.5}]}', {0: b"12.5"}),
    (
        200,
        f'{{"results":[{json.dumps(USER_JSON)},"\\u007B}}",{USER_JSON}]}}',
        {2: MESSAGE_KEY},
    ),
    (200, f'{{"results":"none","results":[{USER_JSON}]}}', {0: MESSAGE_KEY}),
    (200, f'{{"results":[{USER_JSON}],"results":"none"}}', {}),
    (200, f'{{"results":{json.dumps(f"[{USER_JSON}]")}}}', {}),
    (200, f'{{"results":{USER_JSON}}}', {}),
    (200, f'{{"results":[{USER_JSON}],"info":', {}),
    (200, f'[{{"results":[{USER_JSON}]}}]', {}),
    (400, f'{{"results":[{USER_JSON}]}}', {}),
    (None, f'{{"results":[{USER_JSON}]}}', {}),
    (200, '{"results":null}', {}),
    (200, '{"results":[]}', {}),
    (200, "{}", {}),
    (200, "<html>", {}),
    (200, None, {}),
]


def extract_reference_users(responses):
    """Yield the users in each distinct valid response, using Python's JSON parser as a reference."""
    for response_id, _, status, body in set(collect_rows(responses)):
        try:
            results = json.loads(body)["results"]
        except (TypeError, KeyError, ValueError):
            continue
        if status is not None and status < 400 and isinstance(results, list):
            yield from (
                (response_id, index, user)
                for index, user in enumerate(results)
                if isinstance(user, dict)
            )


def test_only_objects_in_valid_responses_become_messages(spark):
    responses = [
        make_response(response_id, body, status)
        for response_id, (status, body, _) in enumerate(RESPONSE_CASES)
    ]
    assert_rows(
        extract_fetched_users(make_df(spark, RESPONSES, responses * 2)).select(
            "response_id", "result_index", "msg_key"
        ),
        [
            (response_id, index, key)
            for response_id, (*_, keys) in enumerate(RESPONSE_CASES)
            for index, key in keys.items()
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_preserve_all_user_fields(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def build_message_key(user):
        parts = (user.get("login") or {}).get("uuid"), user.get("email")
        return None if None in parts else "".join(parts)

    published_rows = collect_rows(producing.publish_user_messages(spark, data_dir))
    assert_rows(
        [
            (*columns, json.dumps(json.loads(value)))
            for *columns, value in published_rows
        ],
        [
            (response_id, index, "users", build_message_key(user), json.dumps(user))
            for response_id, index, user in extract_reference_users(
                RESPONSES.read(spark, data_dir)
            )
        ],
    )


def test_extreme_numbers_are_published_verbatim(spark):
    payload = (
        '{"big":1e400,"long":[0.12345678901234567890123,7],"about":"'
        + '1e5 \\"x\\" ' * 20_000
        + '"}'
    )
    published_df = extract_fetched_users(
        make_df(
            spark, RESPONSES, [make_response(1, f'{{"results": [2E3, {payload}]}}')]
        )
    )
    assert_rows(
        published_df.select("result_index", "msg_value"), [(1, payload.encode())]
    )


def test_publish_preserves_user_order_within_response(spark, tmp_path):
    log = FolderLog(spark, tmp_path)
    publish(
        make_df(spark, RESPONSES, [make_response(1, [json.loads(USER_JSON)] * 40)]), log
    )
    assert_rows(
        log.table.read().select("result_index", "msg_offset"),
        [(n, n) for n in range(40)],
    )


def test_publish_raises_when_log_is_not_writable(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)mkdirs|directory"):
        publish(
            make_df(spark, RESPONSES, [make_response(1, [{}])]),
            FolderLog(spark, tmp_path / "file" / "log"),
        )


def test_landed_files_match_response_bodies_byte_for_byte(spark, tmp_path):
    bodies = {
        1: '{\r\n "results": [{"name": "Zoé 😀"}, null, {}]\n}',
        -2: "<html>\n",
        3: '{"results": [{"a',
    }
    skipped = [
        make_response(4, "", 200),
        make_response(5, None, 200),
        make_response(6, [{}], 503),
        make_response(7, [{}], None),
    ]
    landing_dir = tmp_path / "landing zone"
    landing = ResponseFiles(spark, landing_dir)
    landing.land(
        make_df(
            spark,
            RESPONSES,
            [make_response(*item) for item in bodies.items()] * 2 + skipped,
        )
    )

    assert {file.name: file.read_bytes() for file in landing_dir.iterdir()} == {
        f"{response_id}.json": body.encode() for response_id, body in bodies.items()
    }
    assert_rows(
        compute_body_sizes(landing.read()),
        [(1, len(bodies[1].encode()), 2), (-2, 7, 0), (3, 16, 0)],
    )


def test_files_with_non_numeric_names_are_distinct_responses(spark, tmp_path):
    for name in ("first.json", "second.json"):
        (tmp_path / name).write_text(f'{{"results": [{USER_JSON}]}}')
    assert extract_fetched_users(ResponseFiles(spark, tmp_path).read()).count() == 2
