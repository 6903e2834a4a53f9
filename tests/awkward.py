"""Generate a small edge-case dataset with many ties, nulls, boundary values and malformed records.

All data is synthetic, including the passwords and the deliberately corrupted text.
"""

import random
from pathlib import Path

from rollcall.schemas import DOUBLE, INT, USER_LEAVES, to_flat_column_name
from tests.building import at_minute, message, make_response, write_tables

_EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "c@x.example",
    "d d@x",
    "@x",
    "e@@x",
    "",
    " ",
    None,
]
_LEAF_VALUES = {
    "gender": ["female", " Male ", "male", "", "other", None],
    "name.title": ["Ms", "Mr", None],
    "name.first": ["Zoé", "Zoé", "Al", None],
    "name.last": ["Ann", "Anna", "Anne", "nn", "An😀", "Ano", "", "a", "Nna", None],
    "location.street.number": [1, 2147483647, None],
    "location.street.name": ['Quote " and\nbreak', '{"looks": "like JSON"}', None],
    "location.city": ["X", "X", "X", "x", "", "Ｚ", "😀", "Y", "W", None],
    "location.country": [
        "A",
        "A",
        "A",
        "a",
        " A",
        "",
        "  ",
        "B/C",
        "é",
        "é",
        "..",
        "unknown",
        None,
    ],
    "dob.age": [30, 30, 30, 0, 9, 120, 121, -1, 2147483647, -2147483648, None],
    "email": _EMAILS,
    "login.username": ["u1", " U1", "u2", "", None],
    "login.password": ["fake-1", None],
    "phone": [0, 5550100, -5, None],
    "registered.date": [
        "2016-01-03T04:47Z",
        "2020-02-29",
        "2021-02-29",
        "0000-01-01",
        "2016-1-3",
        "",
        None,
    ],
    "registered.age": [3, 40, -2147483648, None],
    "coordinates.latitude": [0.0, 90.0, -90.0, -0.5, 90.5, 1e-7, 47.25, None],
    "coordinates.longitude": [0.0, 180.0, -180.0, -30.0, 181.0, 8.5, None],
}
_MISTYPED_VALUES = [
    "41",
    "1234",
    "-1",
    "1e3",
    "-12.5",
    "12\n",
    "(555) 01-00",
    41.5,
    41.0,
    5550100123,
    True,
    [1],
]
_INVALID_PAYLOADS = [
    b"",
    b" \n",
    b"null",
    b"probe ok",
    b"\x00\xff\xfe",
    b'[{"email": "a@x.example"}]',
    b'{"email": "a@',
    b"{}",
]
_MINUTES = [0, 5, 10, 30, 60, 90, 120, 150, 180, 1435, 1440, 4320, 4350]
_MICROSECOND_IN_MINUTES = 1 / 60e6


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    profiles = [_generate_leaves(rng) for _ in range(40)] + [dict.fromkeys(USER_LEAVES)]
    profiles.append(
        _generate_leaves(rng)
        | {"coordinates.latitude": float("nan"), "coordinates.longitude": 1.0}
    )
    detail_profiles = rng.choices(profiles, k=100) + _generate_linked_profiles(rng)
    messages = _generate_messages(rng)
    return write_tables(
        folder,
        user_messages=messages,
        api_responses=_generate_responses(rng),
        sink_positions=_positions(rng, messages),
        user_documents=[
            {"document_id": f"{index:024x}", **_build_nested_record(leaf_values, rng)}
            for index, leaf_values in enumerate(rng.choices(profiles, k=90))
        ],
        user_detail=[
            {
                "id": f"{rng.getrandbits(40):x}",
                **{
                    to_flat_column_name(path): value
                    for path, value in leaf_values.items()
                },
            }
            for leaf_values in detail_profiles
        ],
    )


def _generate_leaves(rng: random.Random) -> dict:
    return {path: rng.choice(values) for path, values in _LEAF_VALUES.items()}


def _generate_linked_profiles(rng: random.Random) -> list[dict]:
    """Generate profiles with the same location, first name and age, chained by shared usernames and phones."""
    shared_fields = {
        "location.country": "A",
        "location.city": "X",
        "name.first": "Al",
        "dob.age": 30,
    }
    return [
        _generate_leaves(rng)
        | shared_fields
        | {
            "email": f"n{n}@x.example",
            "login.username": f"n{n // 2}",
            "phone": 100 + (n + 1) // 2,
        }
        for n in range(30)
    ]


def _build_nested_record(leaf_values: dict, rng: random.Random) -> dict:
    record = {}
    for path, value in leaf_values.items():
        if value is None and rng.random() < 0.5:
            continue
        *parents, name = path.split(".")
        node = record
        for parent in parents:
            node = node.setdefault(parent, {})
        node[name] = value
    return record


def _generate_keyed_user(rng: random.Random) -> tuple[str, dict]:
    """Generate a message key and user record, skewed so one hot key accounts for over a third of the records."""
    account_id = 0 if rng.random() < 0.35 else rng.randrange(12)
    uuid = f"{account_id:036d}"
    email = _EMAILS[account_id % len(_EMAILS)]
    leaf_values = _generate_leaves(rng) | {"login.uuid": uuid, "email": email}
    for path, data_type in USER_LEAVES.items():
        if data_type in (INT, DOUBLE) and rng.random() < 0.2:
            leaf_values[path] = rng.choice(_MISTYPED_VALUES)
    if rng.random() < 0.3:
        leaf_values["location.coordinates.latitude"] = rng.choice(_MISTYPED_VALUES)
    schema_drift_cases = [
        {"location": "X, A"},
        {"Location": {"country": "A"}},
        {"a.b": 1, "a": {"b": 2, "c": {}}},
        {"dob": []},
    ]
    return uuid + (email or ""), _build_nested_record(leaf_values, rng) | rng.choice(
        schema_drift_cases + [{}] * 16
    )


def _generate_minute(rng: random.Random) -> float:
    return rng.choice(_MINUTES) + rng.choice(
        [0, 0, 0, _MICROSECOND_IN_MINUTES, -_MICROSECOND_IN_MINUTES]
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    next_offsets = {0: 0, 1: 17, 7: 5_000_000_000}
    rows = []
    for _ in range(300):
        key, record = _generate_keyed_user(rng)
        value = rng.choices([record, None, rng.choice(_INVALID_PAYLOADS)], [7, 2, 1])[0]
        row = message(
            value,
            rng.choices([key, None, "", key.upper()], [17, 1, 1, 1])[0],
            _generate_minute(rng),
        )
        for _ in range(rng.choice([1, 1, 1, 2])):
            partition = rng.choice([0, 0, 1, 7])
            rows.append(
                row
                | {"msg_partition": partition, "msg_offset": next_offsets[partition]}
            )
            next_offsets[partition] += rng.choice([1, 1, 1, 2, 11])
    return [*rows, message(None, "alone", 0, partition=9, msg_offset=3)]


def _generate_responses(rng: random.Random) -> list[dict]:
    invalid_bodies = [
        None,
        "",
        "<html>\n</html>",
        "[]",
        "{}",
        '{"results": "none"}',
        '{"results": [{"a": "cut',
    ]
    non_object_results = [None, 7, [{}], '{"email": "quoted@x.example"}']
    rows = []
    for response_id in range(60):
        results = [
            (
                _generate_keyed_user(rng)[1]
                if rng.random() < 0.8
                else rng.choice(non_object_results)
            )
            for _ in range(3)
        ]
        body = (
            results[: rng.randrange(4)]
            if rng.random() < 0.75
            else rng.choice(invalid_bodies)
        )
        status = rng.choice([200] * 6 + [399, 400, None])
        rows += [
            make_response(response_id, body, status, _generate_minute(rng))
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _positions(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate sink positions with out-of-order commit times, missing partitions and a sink that never commits."""
    rows = []
    for sink_name, partitions in {
        "summary_table": [0, 7],
        "detail_table": [0, 1, 5],
        "stuck": [1],
    }.items():
        for partition in partitions:
            offsets = [
                row["msg_offset"]
                for row in messages
                if row["msg_partition"] == partition
            ][:60] or [4]
            for batch_id in range(8):
                is_committed = sink_name != "stuck" and rng.random() < 0.7
                row = {
                    "sink_name": sink_name,
                    "batch_id": batch_id,
                    "msg_partition": partition,
                    "next_offset": rng.choice(offsets) + rng.randrange(2),
                    "planned_at": at_minute(0),
                    "committed_at": (
                        at_minute(_generate_minute(rng)) if is_committed else None
                    ),
                }
                rows += [row] * rng.choice([1, 1, 2])
    return rows
