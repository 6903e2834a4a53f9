"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.centroids import CentroidGraph, fit_balanced_centroids
from rollcall.llm.neighbours import IndexSettings, VectorIndex
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns


def make_vectors_df(spark, rows: list[tuple]):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    embeddings = np.array([row[1] for row in rows], np.float64)
    neighbours = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(embeddings * embeddings[query_idx], axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        neighbours += [
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected (query, neighbour) pairs retrieved. Scores must match exactly."""
    return len(
        {(query_id, *hit) for query_id, _, *hit in actual}
        & {(query_id, *hit) for query_id, _, *hit in expected}
    ) / len(expected)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_job_ranks_top_20_per_query_with_high_recall(spark, samples, size):
    expected = sorted(
        brute_force_neighbours(
            read_stored_rows(samples / size, "embeddings", "vec_id", "embedding"), 20
        )
    )
    actual = sorted(collect_rows(jobs.nearest_neighbours(spark, str(samples / size))))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert recall(actual, expected) >= 0.93


def test_clustered_unnormalized_vectors_reach_high_recall_probing_few_balanced_lists(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6_000)] + rng.normal(
        0, 0.2, (6_000, 16)
    )
    rows = list(enumerate((points * rng.uniform(0.8, 1.2, (6_000, 1))).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = VectorIndex(vectors_df, IndexSettings(page_postings=1_000))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    list_sizes = index.list_sizes()
    assert (
        index.postings.count() == len(rows) < list_sizes.sum()
        and list_sizes.max() < 4 * list_sizes.mean()
    )
    assert index.calibrate(queries_df, 10).share_read < 0.25
    assert (
        recall(
            collect_rows(index.search(queries_df, 10)), brute_force_neighbours(rows, 10)
        )
        >= 0.9
    )


def test_search_handles_duplicate_vector_skew_and_breaks_ties_by_smallest_id(
    spark, as_if_huge
):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::3] = points[0] * 2
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = VectorIndex(vectors_df, IndexSettings(page_postings=50, page_queries=4))
    assert_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 7, ratio=1e6),
        brute_force_neighbours(rows, 7),
    )


def test_search_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (20, [-1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        (2, [9.0, 9.0]),
        (None, [7.0, 7.0]),
        *zip(range(40, 999, 20), invalid_vectors),
    ]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))
    assert_rows(
        VectorIndex(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"), 20),
        brute_force_neighbours(valid_rows, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_result_without_candidates(spark, rows):
    result_df = VectorIndex(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, [(0, [1.0])]), 3
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0


def test_centroid_graph_approximates_brute_force_search():
    points = np.random.default_rng(2).normal(size=(8_000, 6)).astype(np.float32)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 700))
    distances = np.linalg.norm(points[:200, None] - graph.centroids, axis=2)
    assert (
        graph.nearest(points[:200])[0][:, 0] == distances.argmin(axis=1)
    ).mean() > 0.99
    expected_mask = distances <= 2 * distances.min(axis=1, keepdims=True)
    assert (
        graph.within(points[:200], 2) != expected_mask
    ).sum() < 0.01 * expected_mask.sum()
