"""Test token counts against the Unigram model from the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rollcall.llm import jobs
from rollcall.llm.corpus import resolve_tokenizer_path
from rollcall.llm.token_counts import UnigramCounter, count_tokens, piece_scores
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    read_stored_rows,
    with_clashing_columns,
)


def build_reference_unigram(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved_pieces), *scores.items()],
        0,
        byte_fallback,
    )


def test_job_matches_reference_token_counts(spark, any_corpus_dir):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    model = build_reference_unigram(piece_scores(processor), byte_fallback=True)
    rows = read_stored_rows(any_corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert_rows(jobs.unigram_token_counts(spark, any_corpus_dir), expected)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é.", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁é.😀", max_size=90),
    st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    tokens = build_reference_unigram(scores, byte_fallback).tokenize(text)
    assert list(UnigramCounter(scores, byte_fallback).count_each([text])) == [
        len(tokens)
    ]


@pytest.mark.parametrize("score, tokens", [(-2.0, 1), (-2.5, 2)])
def test_breaks_score_ties_by_longest_last_piece(score, tokens):
    counter = UnigramCounter({"a": -1.0, "b": -1.0, "ab": score}, byte_fallback=False)
    assert list(counter.count_each(["ab"])) == [tokens]


def test_count_tokens_preserves_input_columns(spark):
    docs_df = with_clashing_columns(
        make_corpus_df(spark, [(1, "a", "s"), (None, None, None)])
    )
    result_df = count_tokens(
        docs_df, resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    assert_rows(
        result_df,
        [(1, "a", "s", *CLASHING_COLUMNS, 1), (None, None, None, *CLASHING_COLUMNS, 0)],
    )
