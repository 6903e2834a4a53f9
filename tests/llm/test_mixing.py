"""Test data mixture targets against reference water-filling, and that blocks, documents and usage agree."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.mixing import DataMixture, permute_index
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def compute_reference_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * source_sizes.total() - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def numbered_rows() -> list[tuple]:
    """Return rows in which each word encodes its document ID and position."""
    rng = random.Random(0)
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(90))),
            "abc"[doc_id % 3],
        )
        for doc_id in range(150)
    ]


def test_job_meets_source_targets_to_nearest_word(spark, any_corpus_dir):
    rows = read_stored_rows(any_corpus_dir, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_reference_targets(source_sizes)
    usage_df = jobs.source_mix(spark, any_corpus_dir)
    actual = collect_rows(usage_df)
    assert_rows(
        [row[:4] for row in actual],
        [
            (doc_id, len(split_words(text)), source_sizes[source], targets[source])
            for doc_id, text, source in rows
        ],
    )
    for _, num_words, _, _, num_sampled, source in actual:
        assert 0 <= num_sampled <= 2 * num_words
        sampled_by_source[source] += num_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(usage_df))


def test_blocks_documents_and_usage_are_consistent(spark, numbered_rows):
    mixture = DataMixture(
        make_corpus_df(spark, numbered_rows),
        {"a": 3, "b": 1},
        budget=0.9,
        max_epochs=3,
        block_words=16,
        shard_blocks=40,
    )
    blocks = sorted(collect_rows(mixture.blocks()))
    assert [block[:2] for block in blocks] == [
        divmod(slot, 40) for slot in range(len(blocks))
    ]
    assert sum(len(block[3]) != 16 for block in blocks) <= 4
    assert all(
        list(dict.fromkeys(int(word.split(":")[0]) for word in block[3])) == block[4]
        for block in blocks
    )

    word_counts = Counter(word for block in blocks for word in block[3])
    assert word_counts == Counter(
        word
        for _, text, _ in collect_rows(mixture.documents())
        for word in text.split()
    )
    sampled_by_doc = Counter(
        dict(collect_rows(mixture.usage().select("doc_id", "taken")))
    )
    assert sampled_by_doc == Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )

    source_a_per_shard = [
        sum(block[2] == "a" for block in blocks[start : start + 40])
        for start in range(0, len(blocks) - 40, 40)
    ]
    assert {block[2] for block in blocks} == {"a", "b"}
    assert len(set(source_a_per_shard)) > 2 and all(
        20 < count < 39 for count in source_a_per_shard
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, numbered_rows):
    def collect_usage(partitions: int, seed: int) -> list[tuple]:
        mixture = DataMixture(
            make_corpus_df(spark, numbered_rows, partitions),
            [1],
            budget=0.5,
            block_words=16,
            seed=seed,
        )
        return sorted(collect_rows(mixture.usage()))

    assert (
        collect_usage(1, seed=0) == collect_usage(7, seed=0) != collect_usage(7, seed=1)
    )


def test_excess_budget_repeats_non_blank_rows_for_max_epochs(spark, as_if_huge):
    mixed_df = DataMixture(
        with_clashing_columns(make_corpus_df(spark, make_edge_case_rows())),
        [1, 4],
        budget=9,
        max_epochs=2,
    ).documents()
    assert_rows(
        mixed_df,
        2
        * [
            (*row, *CLASHING_COLUMNS)
            for row in make_edge_case_rows()
            if split_words(row[1])
        ],
    )


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_permute_index_is_bijective(spark, size):
    permuted = [
        row[0]
        for row in spark.range(size)
        .select(permute_index(F.col("id"), F.lit(size), F.lit(3)))
        .collect()
    ]
    assert sorted(permuted) == list(range(size))
    assert (
        size < 3
        or len({(b - a) % size for a, b in zip(permuted, permuted[1:])}) > size / 2
    )
