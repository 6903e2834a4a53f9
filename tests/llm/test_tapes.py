"""Test corpus-wide token counts against a local count, for single-stage and multi-stage butterfly aggregation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from rollcall.llm.tapes import FAN_OUT, TokenBlockStore, plan_butterfly_stages
from tests.llm.corpora import make_corpus_df, generate_text, split_words


@pytest.mark.parametrize("fan_out", [2, FAN_OUT])
def test_blocks_receive_global_counts_with_one_elected_owner_per_word(spark, fan_out):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 30, vocabulary=3_000)} {'common ' * 15}"
        for _ in range(200)
    ]
    docs_df = make_corpus_df(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "tag"
    )
    store = TokenBlockStore(docs_df, pc.ascii_lower, tape_bytes=3_000, fan_out=fan_out)

    def count_words(block, _):
        keys, counts = np.unique(block.vocabulary[block.codes], return_counts=True)
        return keys, np.column_stack([counts, 3 * counts])

    def build_totals_table(block, totals):
        (counts, tripled_counts), is_owner = totals[0]
        word_hashes = np.sort(block.vocabulary).astype(str)
        return pa.table(
            {
                "word": word_hashes,
                "plain": counts,
                "tripled": tripled_counts,
                "elected": is_owner,
            }
        )

    counts_df = store.tally(count_words)
    actual = store.apply(
        build_totals_table,
        "word string, plain long, tripled long, elected boolean",
        counts_df,
    ).collect()

    expected = Counter(
        str(xxhash.xxh3_64_intdigest(word.encode()))
        for text in texts
        for word in split_words(text)
    )
    assert {row[:3] for row in actual} == {
        (word_hash, count, 3 * count) for word_hash, count in expected.items()
    }
    assert sorted(row.word for row in actual if row.elected) == sorted(expected)
    count_of_counts = Counter(expected.values())
    stats = counts_df.agg(*map(F.sum, ["total", "seen", "once", "twice"])).first()
    assert tuple(stats) == (
        expected.total(),
        len(expected),
        count_of_counts[1],
        count_of_counts[2],
    )


@pytest.mark.parametrize(
    "buckets, depth",
    [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (20_000_000, 2), (FAN_OUT**2, 2)],
)
def test_butterfly_stages_respect_fan_out_limit(buckets, depth):
    stages = plan_butterfly_stages(buckets, FAN_OUT)
    assert (
        len(stages) == depth and stages[0].ranges <= FAN_OUT and stages[-1].groups == 1
    )
    assert all(
        buckets <= stage.groups * stage.ranges <= 1.02 * buckets for stage in stages
    )
    for stage, next_stage in zip(stages, stages[1:]):
        assert (
            stage.groups // next_stage.groups
            == next_stage.ranges // stage.ranges
            <= FAN_OUT
        )
