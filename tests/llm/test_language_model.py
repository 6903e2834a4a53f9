"""Test the n-gram automaton's scores against a textbook recursive implementation."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.language_model import score_documents
from tests.comparing import assert_rows
from tests.llm.corpora import (
    ascii_lower,
    make_corpus_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)

START, END = 0, 1


def compute_reference_scores(rows: list[tuple], is_held_out, order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [START, *split_words(ascii_lower(text)), END]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def estimate_prob(ngram: tuple) -> float:
        context = ngram[:-1]
        if not context:
            return (counts[ngram] + 0.1) / (
                len(train_ngrams) + 0.1 * (distinct_successors[()] + 1)
            )
        if not context_counts[context]:
            return estimate_prob(ngram[1:])
        discount = (count_of_counts[len(ngram), 1] + 1) / (
            count_of_counts[len(ngram), 1] + 2 * count_of_counts[len(ngram), 2] + 2
        )
        return (
            max(counts[ngram] - discount, 0)
            + discount * distinct_successors[context] * estimate_prob(ngram[1:])
        ) / context_counts[context]

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(doc_ngrams := extract_ngrams(text)),
            sum(ngram[-1:] in counts for ngram in doc_ngrams),
            len(train_ngrams),
            sum(math.log10(estimate_prob(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(estimate_prob(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, text in rows
    ]


def test_job_matches_reference_scores(spark, any_corpus_dir):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    rows = read_stored_rows(any_corpus_dir, "documents", "doc_id", "text")
    assert_rows(
        jobs.language_model_scores(spark, any_corpus_dir),
        compute_reference_scores(rows, is_held_out, order=3),
    )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_with_small_token_blocks(spark, order):
    rng = random.Random(order)
    rows = [
        (doc_id, generate_text(rng, rng.choice([0, 1, 2, 9, 300]), vocabulary=6))
        for doc_id in range(60)
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    scored_df = score_documents(
        docs_df, F.col("doc_id") % 4 == 0, order=order, tape_bytes=500
    )
    assert_rows(
        scored_df, compute_reference_scores(rows, lambda doc_id: doc_id % 4 == 0, order)
    )


def test_log_probability_is_zero_without_training_data(spark):
    assert_rows(
        score_documents(make_corpus_df(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, large_sample_dir
):
    held_out_df = jobs.language_model_scores(spark, large_sample_dir).filter("held_out")
    score, baseline_score, win_rate = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)", "avg(int(score > base_score))"
    ).first()
    assert score > baseline_score and win_rate > 0.5
