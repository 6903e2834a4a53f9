"""Test line deduplication against reference SQL and hand-written expected rows, and the sorted-run line index."""

import pytest

from rollcall.llm import jobs
from rollcall.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from rollcall.llm.sql import load_sql
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    query_documents,
    get_physical_plan,
    with_clashing_columns,
)


def test_job_matches_reference_sql(spark, any_corpus_dir):
    result_df = jobs.deduplicated_lines(spark, any_corpus_dir)
    expected = query_documents(load_sql("deduplicated_lines"), any_corpus_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


@pytest.mark.parametrize(
    "options", [{"batches": 1}, {"batches": 5, "fan_in": 2, "max_broadcast": 0}]
)
def test_keeps_common_line_only_in_document_with_largest_id(spark, as_if_huge, options):
    rows = [
        (1, "Footer\nown\n footer\r"),
        (2, "FOOTER"),
        (9, "footer\nfooter"),
        (None, "hi\nfooter\n"),
    ]
    rows += [
        (3, "éclair\nhi"),
        (3, "éclair\nhi"),
        (4, "Éclair\nhi"),
        (5, "éclair\nhi"),
        (6, None),
    ]
    deduped_df = drop_common_lines(
        with_clashing_columns(make_corpus_df(spark, rows)),
        min_chars=6,
        min_documents=3,
        **options,
    )
    assert_rows(
        deduped_df,
        [
            (1, "own", 3, 2),
            (2, "", 1, 1),
            (9, "footer\nfooter", 2, 0),
            (None, "hi\n", 3, 1),
            (6, "", 1, 0),
        ]
        + [(doc_id, text, 2, 0) for doc_id, text in rows[4:8]],
    )


def test_index_compacts_runs_by_level_and_persists_them(spark, tmp_path):
    def add_batch(index: LineIndex, batch_id: int) -> int:
        docs_df = make_corpus_df(
            spark, [(batch_id, f"everywhere\nline {batch_id}\nline {batch_id + 1}")]
        )
        return index.add(hash_lines(docs_df, min_chars=1)).count()

    index = LineIndex(spark, str(tmp_path), fan_in=2)
    assert [add_batch(index, batch_id) for batch_id in range(3)] == [3, 1, 1]
    assert [run[:3] for run in index.runs] == [(0, 1, 1), (2, 2, 0)]
    initial_run_names = {path.name for path in tmp_path.iterdir()}
    assert initial_run_names == {run.name for run in index.runs}
    assert "Exchange" not in get_physical_plan(index.counts())
    assert sorted(row.documents for row in index.counts().collect()) == [1, 1, 2, 2, 3]
    assert spark.read.parquet(str(tmp_path / index.runs[0].name)).count() == 4

    assert add_batch(LineIndex(spark, str(tmp_path), fan_in=2), 3) == 1
    reopened_index = LineIndex(spark, str(tmp_path), fan_in=2)
    assert [run[:3] for run in reopened_index.runs] == [(0, 3, 2)]
    assert initial_run_names < {path.name for path in tmp_path.iterdir()}
    assert sorted(row.documents for row in reopened_index.counts().collect()) == [
        1,
        1,
        2,
        2,
        2,
        4,
    ]
