"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm import jobs
from rollcall.llm.bpe import BytePairCodec
from rollcall.llm.corpus import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)

# Synthetic fragments covering pre-tokenizer regex edge cases, overlapping pairs and recently added Unicode letters.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "a",
    "aaaa",
    "the",
]
FRAGMENTS += [
    "abab",
    "000",
    "----",
    "é",
    "«",
    "€",
    "梦",
    "😀",
    "<|endoftext|>",
    "<|",
    "\u088f",
    "\U00011de0",
    "\x00",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return jobs.load_bpe_codec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_reference_tokenizer(spark, library, any_corpus_dir):
    expected = []
    for doc_id, text in read_stored_rows(any_corpus_dir, "documents", "doc_id", "text"):
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert_rows(jobs.byte_pair_round_trip(spark, any_corpus_dir), expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    token_ids = pa.concat_arrays(codec.encode_blocks([pa.array(texts)], block_bytes=40))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode_block(token_ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(codec, library, token_ids):
    decoded = codec.decode_block(
        pa.array([token_ids, None, [None]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library.decode(token_ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_round_trip_preserves_edge_case_rows_and_columns(spark, codec):
    encoded_df = codec.encode(
        with_clashing_columns(make_corpus_df(spark, make_edge_case_rows())),
        block_bytes=300,
    )
    assert_rows(
        codec.decode(encoded_df).drop("token_ids"),
        [
            (doc_id, text or "", source, *CLASHING_COLUMNS)
            for doc_id, text, source in make_edge_case_rows()
        ],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
