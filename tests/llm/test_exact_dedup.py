"""Test exact deduplication against reference SQL and hand-written expected rows."""

import re

import pytest

from rollcall.llm import jobs
from rollcall.llm.corpus import apply_dedup_decisions, with_doc_key
from rollcall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rollcall.llm.sql import load_sql
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    query_documents,
    get_physical_plan,
    with_clashing_columns,
)


def test_job_matches_reference_sql(spark, any_corpus_dir):
    result_df = jobs.exact_duplicate_groups(spark, any_corpus_dir)
    expected = query_documents(load_sql("exact_duplicate_groups"), any_corpus_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (1, "ab"),
            (3, "a b"),
            (2, "ab\n"),
            (None, "a\tb"),
            (4, "a\xa0b"),
            (5, None),
            (6, ""),
        ],
    )
    assert_rows(
        find_exact_duplicates(docs_df).drop("text_sha256"),
        [(1, 2, 4, False), (3, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False)]
        + [(4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False)],
    )


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (3, 3), (16, 1)])
def test_tree_aggregation_resolves_hash_collisions_at_every_level(
    spark, fan_in, rounds
):
    rows = [
        (doc_id, "common" if doc_id % 3 == 0 else f"text {doc_id % 30}")
        for doc_id in range(300)
    ]
    result_df = find_exact_duplicates(
        make_corpus_df(spark, rows, partitions=13), fan_in=fan_in, digest_bits=1
    )
    assert_rows(
        result_df.select("doc_id", "keep_id", "group_size"),
        [
            (doc_id, 0, 100) if text == "common" else (doc_id, doc_id % 30, 10)
            for doc_id, text in rows
        ],
    )
    plan = get_physical_plan(result_df)
    assert len(re.findall(r"SortAggregate.*partial_min", plan)) == rounds
    assert not re.search("Python|Pandas|Arrow", plan)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_corpus_df(
            spark, [(1, "a", "s"), (1, "a", "s"), (2, "a", "t"), (1, "b", None)]
        )
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df,
        [(1, "a", "s", *CLASHING_COLUMNS), (1, "b", None, *CLASHING_COLUMNS)],
    )


def test_dedup_falls_back_to_shuffle_join_above_broadcast_limit(spark, as_if_huge):
    docs_df = make_corpus_df(spark, [(doc_id, "text") for doc_id in range(6)])
    decisions_df = with_doc_key(docs_df).selectExpr("key", "key.doc_id < 2 AS kept")
    deduped_df = apply_dedup_decisions(docs_df, decisions_df, max_broadcast=3)
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert_rows(deduped_df.select("doc_id"), [(0,), (1,)])
