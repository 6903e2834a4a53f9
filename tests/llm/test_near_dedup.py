"""Test near-duplicate detection against all-pairs comparison, and the weighted MinHash collision probability."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rollcall.llm import jobs
from rollcall.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from rollcall.llm.weighted_minhash import WeightedSampler
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_corpus_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def brute_force_duplicate_classes(rows: list[tuple]) -> list[tuple]:
    shingle_counts = {}
    for text in {text or "" for _, text in rows}:
        words = split_words(text.lower())
        shingle_counts[text] = Counter(
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    smoothing = 1 + 0.01 * len(shingle_counts)
    idf = {
        shingle: 1 + math.log((len(shingle_counts) + smoothing) / (n + smoothing))
        for shingle, n in doc_freq.items()
    }
    vectors = {
        text: {
            shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()
        }
        for text, counts in shingle_counts.items()
    }
    total_weights = {text: sum(vector.values()) for text, vector in vectors.items()}
    shared_shingles = {
        text: {shingle for shingle in vector if doc_freq[shingle] > 1}
        for text, vector in vectors.items()
    }

    classes = {text: {text} for text in vectors}
    for a, b in combinations(vectors, 2):
        intersection = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in shared_shingles[a] & shared_shingles[b]
        )
        if (
            intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8
            and classes[a] is not classes[b]
        ):
            merged = classes[a] | classes[b]
            classes.update(dict.fromkeys(merged, merged))
    member_ids = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in classes[text or ""]
        ]
        for _, text in rows
    ]
    return [
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, member_ids)
    ]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, choices: int = 10**6
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 7)] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def test_job_matches_brute_force_duplicate_classes(spark, any_corpus_dir):
    actual = collect_rows(jobs.near_duplicate_classes(spark, any_corpus_dir))
    expected = brute_force_duplicate_classes(
        read_stored_rows(any_corpus_dir, "documents", "doc_id", "text")
    )
    assert_rows([row[:3] for row in actual], expected)
    representatives = [row for row in actual if row[3]]
    assert all(doc_id == class_id for doc_id, class_id, *_ in representatives) and sum(
        row[2] for row in representatives
    ) == len(actual)


def test_finds_all_duplicates_in_dense_clusters_edit_chains_and_boilerplate(spark):
    rng = random.Random(5)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 150)
    texts = [
        apply_random_edits(rng, original, rng.randrange(9), choices=4)
        for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(80)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-30:]] + [
        generate_text(rng, 200)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    rows = list(enumerate(texts + [original] * 100))
    small_block_settings = MinHashSettings(
        tape_bytes=20_000, block_shingles=2_000, block_visitors=10
    )
    expected = brute_force_duplicate_classes(rows)
    assert 20 < len({class_id for _, class_id, _ in expected}) < 200
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, rows), small_block_settings).drop(
            "kept"
        ),
        expected,
    )


def test_dedup_keeps_smallest_id_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 100)
    rows = [
        (7, text, "s"),
        (3, f"{text.upper()} more", "t"),
        (3, f"{text.upper()} more", "t"),
        (8, "alone", None),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_corpus_df(spark, rows))
    )
    assert_rows(deduped_df, [(*row, *CLASHING_COLUMNS) for row in rows[2:]])


@pytest.mark.parametrize("size", [3, 40, 900])
def test_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(1 << 64, size=size, dtype=np.uint64)
    weights_a = rng.uniform(0.2, 20, size)
    weights_b = weights_a * rng.uniform(0.4, 1.8, size)
    sampler = WeightedSampler(8_000)
    collision_rate = (
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[::-1], weights_b[::-1])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )
