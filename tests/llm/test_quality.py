"""Test the quality classifier's accuracy, FTRL updates and edge-case handling."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.quality import (
    FollowTheLeader,
    QualitySettings,
    extract_hashed_features,
    train_quality_model,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and labels. Every third document is corrupted with uppercase and exclamation marks."""
    rng = random.Random(4)
    texts = [generate_text(rng, 40) for _ in range(90)]
    rows = [
        (doc_id, text if doc_id % 3 else text.upper().replace(" ", "!! "))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(45)] + [
        (None, 1),
        (50, None),
        (1, 1),
        (51, 7),
    ]
    return rows, spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_recall_is_high_for_both_classes(spark, samples, size):
    labels = dict(read_stored_rows(samples / size, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(jobs.quality_scores(spark, str(samples / size)))
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in scored_rows
            if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= (0.9, 0.99)[label]


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    jobs.read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        jobs.quality_scores(spark, str(tmp_path)),
        collect_rows(jobs.quality_scores(spark, sample_dir)),
    )


def test_model_trained_on_capped_sharded_sample_keeps_high_quality_rows(
    spark, labelled
):
    rows, labels_df = labelled
    docs_df = with_clashing_columns(make_corpus_df(spark, rows)).withColumn(
        "score", F.lit("taken")
    )
    model = train_quality_model(
        docs_df, labels_df, settings=QualitySettings(max_examples=30, shard_examples=10)
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id, _ in rows if doc_id % 3]
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, labelled):
    model = train_quality_model(make_corpus_df(spark, labelled[0]), labelled[1])
    scored_rows = collect_rows(
        model.score(make_corpus_df(spark, make_edge_case_rows())).select(
            "text", "score"
        )
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for text, _ in scored_rows}
    )


def test_score_is_one_half_without_training_data(spark, labelled, empty_corpus_dir):
    model = train_quality_model(make_corpus_df(spark, []), labelled[1])
    assert_rows(
        model.score(make_corpus_df(spark, [(1, "text")])), [(1, "text", None, 0.5)]
    )
    assert jobs.quality_scores(spark, empty_corpus_dir).count() == 0


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["b a", "a a", "", "a"]
    batch_features = extract_hashed_features(
        pa.array(texts), QualitySettings(ngram_words=3)
    )
    per_doc_features = [
        extract_hashed_features(pa.array([text]), QualitySettings(ngram_words=3))
        for text in texts
    ]
    assert batch_features.indices.tolist() == [
        index for features in per_doc_features for index in features.indices
    ]
    assert batch_features.values.tolist() == [
        value for features in per_doc_features for value in features.values
    ]


def test_ftrl_update_matches_published_formula():
    optimizer = FollowTheLeader(
        QualitySettings(hash_bits=2, alpha=0.5, beta=1, l1=0.1, l2=2)
    )
    optimizer.learn(np.array([1, 2]), np.array([1.0, 0.1]), label=1)
    assert optimizer.weights(slice(None)).tolist() == pytest.approx([0, 0.08, 0, 0])
    optimizer.learn(np.array([1]), np.array([1.0]), label=1)
    gradient = 1 / (1 + math.exp(-0.08)) - 1
    assert optimizer.gradients[1] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) / 0.5 * 0.08
    )
