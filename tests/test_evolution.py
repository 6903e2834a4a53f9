"""Tests that schema evolution adds detail table columns without losing data or breaking existing rows."""

import json
from functools import partial

import pytest

from rollcall.functions.ids import position_id
from rollcall.operators.evolution import UNMAPPED, UNMAPPED_MEMBERS
from rollcall.schemas import USER_LEAVES, to_flat_column_name
from rollcall.sinks.folder import FolderTable
from rollcall.sources.tables import DETAIL
from rollcall.streaming.widening import store_widening_detail
from tests.building import GrowingLog, message
from tests.comparing import assert_rows, collect_rows


def iter_leaves(fields: dict, parent_path=()):
    for name, value in fields.items():
        if isinstance(value, dict):
            yield from iter_leaves(value, (*parent_path, name))
        elif value is not None:
            yield (*parent_path, name), value


def assert_no_data_loss(detail_df, messages_df) -> None:
    """Assert that each non-null leaf is stored in a column or as an unmapped field, unless the raw payload was kept."""
    columns_by_path = {
        tuple(path.split(".")): [to_flat_column_name(path)] for path in USER_LEAVES
    }
    for field in detail_df.schema:
        columns_by_path.setdefault(tuple(field.metadata.get("path", ())), []).append(
            field.name
        )
    rows_by_id = {row["id"]: row for row in detail_df.toArrow().to_pylist()}
    for row_id, payload in collect_rows(messages_df.select(position_id(), "msg_value")):
        row = rows_by_id[row_id]
        if row["unmapped_value"] != payload:
            for path, leaf in iter_leaves(json.loads(payload)):
                unmapped = [
                    text
                    for path_json, text in row["unmapped_members"] or []
                    if tuple(json.loads(path_json)) == path
                ]
                (stored_value,) = [
                    row[name]
                    for name in columns_by_path.get(path, [])
                    if row[name] is not None
                ] + unmapped
                assert stored_value == leaf or json.loads(stored_value) == leaf


def test_schema_evolves_for_new_fields_and_type_changes_across_restarts(
    spark, tmp_path
):
    log = GrowingLog(spark, tmp_path)
    for payload in (
        {"score": 1, "ok": True},
        {"score": "high", "Score": 2.5, "id": 7, "tags": ["a"]},
    ):
        log.arrive(message(payload))
        log.catch_up(
            partial(
                store_widening_detail, target=FolderTable(spark, tmp_path / "table")
            )
        )
    new_columns_df = (
        FolderTable(spark, tmp_path / "table")
        .read()
        .drop(*DETAIL.schema.names, UNMAPPED, UNMAPPED_MEMBERS)
    )
    assert new_columns_df.dtypes == [
        ("ok", "boolean"),
        ("score", "bigint"),
        ("score_2", "double"),
        ("id_2", "bigint"),
        ("score_text", "string"),
        ("tags", "string"),
    ]
    assert_rows(
        new_columns_df,
        [(True, 1, None, None, None, None), (None, None, 2.5, 7, "high", '["a"]')],
    )


@pytest.mark.parametrize("max_columns", [21, 200])
def test_unmapped_data_is_preserved(spark, tmp_path, max_columns):
    log = GrowingLog(spark, tmp_path)
    table = FolderTable(spark, tmp_path / "table")
    log.arrive(
        message({"phone": 2**40, "n": 1}),
        message({"n": 10**30}),
        message('{"n": 1, "n": 2}'),
    )
    log.arrive(
        message({f"field {i}": i for i in range(10)}), message({"n": {"a.b": "c"}})
    )
    log.arrive(
        message({'say "hi"?': 1, "": 2, "`": 3}), message(b"\xff"), message(None)
    )
    log.catch_up(partial(store_widening_detail, target=table, max_columns=max_columns))
    assert len(table.read().columns) <= max_columns
    assert_no_data_loss(table.read(), log.source().read())


def test_message_exceeding_max_depth_does_not_affect_other_rows(spark, tmp_path):
    log = GrowingLog(spark, tmp_path)
    table = FolderTable(spark, tmp_path / "table")
    log.arrive(
        message({"n": 1}), message('{"n": 2, "a": ' + '{"a": ' * 8 + "true" + "}" * 9)
    )
    log.catch_up(partial(store_widening_detail, target=table))
    assert_rows(
        table.read().select("n", UNMAPPED, UNMAPPED_MEMBERS),
        [(1, None, None), (2, None, [(json.dumps(["a"] * 9), "true")])],
    )
