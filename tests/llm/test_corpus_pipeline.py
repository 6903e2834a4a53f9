"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import jobs
from rollcall.workspace import materialize
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def collect_stage_results(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results[1:]


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, sample_dir):
    # Inject synthetic documents: a clean one, a corrupted one, an exact duplicate and a near duplicate.
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    high_quality_texts = [
        text
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
        if labels.get(doc_id)
    ]
    clean_text = " ".join(
        random.Random(0).sample(split_words(" ".join(high_quality_texts)), 300)
    )
    injected_texts = [
        f"{clean_text}\n",
        clean_text.upper().replace(" ", "!! "),
        clean_text,
        f"{generate_text(random.Random(1), 3)} {clean_text}",
    ]
    rows = [
        (-4 + i, text, "en", "src0", len(text)) for i, text in enumerate(injected_texts)
    ]
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    *filtered_dfs, mixed_df, encoded_df = collect_stage_results(
        spark, materialize(docs_df, "documents"), sample_dir
    )

    stage_ids = [
        {row[0] for row in collect_rows(df.select("doc_id"))} for df in filtered_dfs
    ]
    assert [
        sorted(doc_id for doc_id in doc_ids if doc_id < 0) for doc_ids in stage_ids
    ] == [[-4, -2, -1], [-4, -1], [-4]]
    assert {doc_id for doc_id, label in labels.items() if label} <= stage_ids[
        0
    ] and stage_ids[0] > stage_ids[1] > stage_ids[2]

    word_counts_before, word_counts_after = (
        [len(split_words(row[0])) for row in collect_rows(df.select("text"))]
        for df in (filtered_dfs[2], mixed_df)
    )
    assert sum(word_counts_after) == pytest.approx(
        1.5 * sum(word_counts_before), abs=10
    )
    assert set(Counter(collect_rows(mixed_df.select("doc_id"))).values()) == {1, 2}
    assert mixed_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
    decoded_df = jobs.load_bpe_codec().decode(encoded_df.filter("decodes_back"))
    assert_rows(
        decoded_df.select("doc_id", "text"),
        collect_rows(mixed_df.select("doc_id", "text")),
    )


def test_all_stages_handle_edge_case_rows_and_clashing_columns(spark, odd_corpus_dir):
    stage_dfs = collect_stage_results(
        spark,
        with_clashing_columns(make_corpus_df(spark, make_edge_case_rows())),
        odd_corpus_dir,
    )
    assert [df.count() for df in stage_dfs[:3]] == [19, 13, 13]
    assert {row[2:-3] for row in collect_rows(stage_dfs[-1])} == {
        tuple(CLASHING_COLUMNS)
    }


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    encoded_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        encoded_df.columns
        == ["doc_id", "source", "token_ids", "n_tokens", "decodes_back"]
        and encoded_df.isEmpty()
    )
