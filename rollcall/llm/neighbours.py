"""Approximate nearest neighbour search by inner product, over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample and stored in a graph that every task holds in memory. Each
vector is assigned to the posting list of its nearest centroid, and replicated to a few more if it lies
near a boundary. A query scans only the lists whose centroid is within a pruning ratio of the distance to
its nearest one. The ratio is calibrated against brute force to be as small as the target recall allows.

An extra coordinate gives all vectors the same norm (Bachrach et al., 2014), which reduces maximum inner
product search to nearest neighbour search. Scores are always computed from the original vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import arrays
from rollcall.llm.centroids import CentroidGraph, fit_balanced_centroids
from rollcall.operators.skew import counted_join, salt_by_counts
from rollcall.workspace import materialize, materialize_with_metric

_BATCH_ROWS = 256
_SAMPLE_ROWS_PER_LIST = (8, 64)
_MAX_PRUNING_RATIO = 1e5
# The loss is the negated score, so an ascending sort puts the nearest hit first and breaks ties by smaller id.
_HITS_SCHEMA = "hits array<struct<loss: double, vec_id: long>>"


class IndexSettings(NamedTuple):
    """Settings for building and searching an index.

    ``list_vectors`` is the target posting list size before replication. Centroids are fitted on a sample
    of at most ``sample_values`` scalars, with at least 8 vectors per centroid; past that limit, lists grow.
    Lists are packed or split into pages of about ``page_postings`` postings, and a task scores a page
    against up to about ``page_queries`` queries at a time. Calibration uses at most ``probe_queries`` queries.
    """

    list_vectors: int = 64
    replicas: int = 4
    closure_ratio: float = 1.1
    sample_values: int = 1 << 23
    page_postings: int = 8_192
    page_queries: int = 20_000
    probe_queries: int = 256
    seed: int = 0


class Calibration(NamedTuple):
    """A pruning ratio, its recall on the probe queries, and the fraction of posting lists they scan."""

    ratio: float
    recall: float
    share_read: float


class VectorIndex:
    """An index over rows with an integer ``vec_id`` and an ``embedding``, built eagerly on construction.

    Rows are dropped if their id is null, or if their vector is null, is zero, has a null or non-finite
    component or does not have the most common dimension. Duplicate ids keep the lexicographically smallest
    vector. Other columns are ignored, and searching an empty index returns no rows.
    """

    def __init__(self, rows: DataFrame, settings: IndexSettings = IndexSettings()):
        self._settings = settings
        valid_df = _filter_valid_vectors(rows)
        mode_row = (
            valid_df.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        self._dimensions = mode_row["size"] if mode_row else 0
        self._vectors = materialize(self._one_per_id(valid_df), "vectors")
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        self.size, self._radius = self._vectors.agg(
            F.count("*"), F.sqrt(F.max(squared_norm))
        ).first()
        if self.size:
            self.graph = self._fit()
            self.postings = materialize(self._post(), "postings")
            self._pages = _Pages.for_sizes(self.list_sizes(), settings.page_postings)

    def list_sizes(self) -> np.ndarray:
        """Return the number of postings in each list."""
        counts = (
            self.postings.select(F.explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .toArrow()
        )
        return np.bincount(
            counts["list"], counts["count"], len(self.graph.centroids)
        ).astype(np.int64)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema and validation rules as the indexed rows. A query's own id is excluded,
        and ties go to the smaller id. ``ratio`` defaults to the smallest value at which the probe queries
        reach ``recall``. A query scans more lists if the selected ones contain too few rows. Duplicate
        query vectors are searched only once.
        """
        if k < 1 or (ratio is not None and ratio < 1):
            raise ValueError("k and ratio must be at least 1")
        valid_queries = materialize(
            self._one_per_id(_filter_valid_vectors(queries)), "queries"
        )
        unique_queries, num_queries = materialize_with_metric(
            valid_queries.select("digest", "vector").distinct(),
            "questions",
            F.count("*"),
        )
        if not num_queries:
            return queries.sparkSession.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        # Fetch one extra hit, because a query may match itself.
        max_hits = k + 1
        ratio = (
            ratio
            or self._calibrate(unique_queries, num_queries, max_hits, recall).ratio
        )
        hits_df = self._scan(
            materialize(self._route(unique_queries, ratio, max_hits), "routes"),
            max_hits,
        )
        joined_df = counted_join(
            valid_queries.select(F.col("vec_id").alias("query_id"), "digest"),
            hits_df,
            ["digest"],
        )
        neighbours = F.slice(
            F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k
        )
        ranked_df = joined_df.select(
            "query_id", F.posexplode(neighbours).alias("place", "hit")
        )
        rank = F.col("place") + 1
        score = 0 - F.col("hit.loss")
        return ranked_df.select(
            "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.96
    ) -> Calibration:
        """Return the calibration ``search`` would use for these queries. At least one query must be valid."""
        unique_queries = (
            self._one_per_id(_filter_valid_vectors(queries))
            .select("digest", "vector")
            .distinct()
        )
        return self._calibrate(
            *materialize_with_metric(unique_queries, "questions", F.count("*")),
            k + 1,
            recall,
        )

    def _one_per_id(self, valid_df: DataFrame) -> DataFrame:
        """Drop vectors of the wrong dimension, deduplicate by id and add ``digest``, a 128-bit vector hash."""
        matching_df = valid_df.filter(F.size("vector") == self._dimensions)
        hash_parts = [
            F.lpad(F.hex(F.xxhash64(F.lit(seed), "vector")), 16, "0")
            for seed in range(2)
        ]
        deduplicated_df = matching_df.groupBy("vec_id").agg(
            F.min("vector").alias("vector")
        )
        return deduplicated_df.withColumn("digest", F.unhex(F.concat(*hash_parts)))

    def _fit(self) -> CentroidGraph:
        min_per_list, max_per_list = _SAMPLE_ROWS_PER_LIST
        num_lists = math.ceil(self.size / self._settings.list_vectors)
        sample_size = max(
            1,
            min(
                max_per_list * num_lists,
                self._settings.sample_values // self._dimensions,
            ),
        )
        points = _project_to_sphere(
            _to_matrix(
                _sample_vectors(self._vectors, self.size, sample_size)["vector"]
            ),
            self._radius,
        )
        num_lists = min(num_lists, math.ceil(len(points) / min_per_list))
        return CentroidGraph.over(
            fit_balanced_centroids(points, num_lists, self._settings.seed)
        )

    def _post(self) -> DataFrame:
        """Add a ``lists`` column with the posting lists each vector is assigned to."""
        graph = self.graph
        radius = self._radius
        settings = self._settings

        @F.arrow_udf("array<long>")
        def posting_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in _iter_matrix_blocks(batches):
                row_idx, list_ids = graph.closure(
                    _project_to_sphere(vectors, radius),
                    settings.closure_ratio,
                    settings.replicas,
                )
                yield arrays.to_list_array(list_ids, arrays.run_offsets(row_idx))

        return self._vectors.withColumn("lists", posting_lists("vector"))

    def _calibrate(
        self, queries: DataFrame, num_queries: int, max_hits: int, recall: float
    ) -> Calibration:
        probes = _to_matrix(
            _sample_vectors(queries, num_queries, self._settings.probe_queries)[
                "vector"
            ]
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _limit_duplicates(pa.table(batch), ["digest"], max_hits)
                ids = rows["vec_id"].to_numpy()
                vectors = _to_matrix(rows["vector"])
                hits = _top_k_hits(probes, ids, vectors, probes @ vectors.T, max_hits)
                yield pa.record_batch({"probe": np.arange(len(probes)), "hits": hits})

        ground_truth = _merge_hits(
            self._vectors.mapInArrow(brute_force_search, f"probe long, {_HITS_SCHEMA}"),
            "probe",
            max_hits,
            copies=1,
        )
        ground_truth = F.broadcast(
            ground_truth.select("probe", F.explode("hits.vec_id").alias("vec_id"))
        )
        ground_truth = (
            self.postings.join(ground_truth, "vec_id")
            .select("probe", "lists")
            .toArrow()
        )
        lengths = pc.list_value_length(ground_truth["lists"]).to_numpy()
        list_ids = pc.list_flatten(ground_truth["lists"]).to_numpy()
        probe_idx = np.repeat(ground_truth["probe"].to_numpy(), lengths)
        points = _normalize_queries(probes)

        def evaluate_ratio(ratio: float) -> Calibration:
            list_mask = self.graph.within(points, ratio)
            retrieved = np.logical_or.reduceat(
                list_mask[probe_idx, list_ids], arrays.lengths_to_offsets(lengths)[:-1]
            )
            return Calibration(ratio, float(retrieved.mean()), float(list_mask.mean()))

        lower_bound, best = 1.0, evaluate_ratio(1.01)
        while best.recall < recall and best.ratio < _MAX_PRUNING_RATIO:
            lower_bound = best.ratio
            best = evaluate_ratio(2 * best.ratio - 1)
        for _ in range(5):
            candidate = evaluate_ratio((lower_bound + best.ratio) / 2)
            lower_bound, best = (
                (lower_bound, candidate)
                if candidate.recall >= recall
                else (candidate.ratio, best)
            )
        return best

    def _route(self, queries: DataFrame, ratio: float, max_hits: int) -> DataFrame:
        """Add a ``visits`` column with the pages each query scans and the posting lists to read on each page."""
        graph, pages = self.graph, self._pages
        min_postings = min(max_hits * self._settings.replicas, pages.list_sizes.sum())

        @F.arrow_udf("array<struct<page: long, lists: array<long>>>")
        def page_visits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in _iter_matrix_blocks(batches):
                points = _normalize_queries(vectors)
                relaxed_ratio = ratio
                list_mask = graph.within(points, ratio)
                while (needs_more := list_mask @ pages.list_sizes < min_postings).any():
                    relaxed_ratio = 2 * relaxed_ratio - 0.99
                    list_mask[needs_more] = graph.within(
                        points[needs_more], relaxed_ratio
                    )
                yield pages.visits(list_mask)

        return queries.withColumn("visits", page_visits("vector"))

    def _scan(self, routes: DataFrame, max_hits: int) -> DataFrame:
        """Scan the routed posting lists and return the top ``hits`` for each query ``digest``."""
        _, first_page, page_counts = self._pages
        layout = pa.table(
            {
                "list": np.arange(len(first_page)),
                "first": first_page,
                "parts": page_counts,
            }
        )
        page = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")
        postings = (
            self.postings.withColumn("list", F.explode("lists"))
            .join(F.broadcast(routes.sparkSession.createDataFrame(layout)), "list")
            .select("list", "vec_id", "digest", "vector", page.alias("page"))
        )
        visits = routes.select("digest", "vector", F.inline("visits"))
        counts = (
            routes.select(F.explode("visits.page").alias("page"))
            .groupBy("page")
            .count()
        )
        visits, postings = salt_by_counts(
            visits, postings, ["page"], counts, self._settings.page_queries
        )
        groups = visits.unionByName(postings, allowMissingColumns=True).groupBy(
            "page", "_salt"
        )
        hits = groups.applyInArrow(
            lambda group: _scan_page(group, max_hits), f"digest binary, {_HITS_SCHEMA}"
        )
        return _merge_hits(hits, "digest", max_hits, self._settings.replicas)


class _Pages(NamedTuple):
    """The size, first page and page count of each posting list. Small lists share a page."""

    list_sizes: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    @classmethod
    def for_sizes(cls, sizes: np.ndarray, page_postings: int) -> "_Pages":
        first_page = np.zeros_like(sizes)
        page_counts = np.maximum(1, -(-sizes // page_postings))
        next_page = 0
        for list_slice in arrays.bounded_slices(sizes, page_postings):
            first_page[list_slice] = next_page
            next_page += page_counts[list_slice.start]
        return cls(sizes, first_page, page_counts)

    def visits(self, list_mask: np.ndarray) -> pa.ListArray:
        query_idx, list_ids = np.nonzero(list_mask)
        pages = arrays.ranges(self.first[list_ids], self.parts[list_ids])
        query_idx = np.repeat(query_idx, self.parts[list_ids])
        list_ids = np.repeat(list_ids, self.parts[list_ids])
        offsets = arrays.run_offsets(query_idx << 32 | pages)
        visits = pa.StructArray.from_arrays(
            [pages[offsets[:-1]], arrays.to_list_array(list_ids, offsets)],
            ["page", "lists"],
        )
        return arrays.to_list_array(visits, arrays.run_offsets(query_idx[offsets[:-1]]))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return rows.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _sample_vectors(rows: DataFrame, num_rows: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` distinct vectors by hash from a DataFrame of ``num_rows`` rows."""
    sampled_df = (
        rows.filter(F.pmod(F.xxhash64("digest"), F.lit(num_rows)) < sample_size)
        .select("digest", "vector")
        .distinct()
    )
    sample = sampled_df.orderBy("digest").limit(sample_size).toArrow()
    return sample if len(sample) else rows.orderBy("digest").limit(1).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _iter_matrix_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for vectors in batches:
        for start in range(0, len(vectors), _BATCH_ROWS):
            yield _to_matrix(vectors[start : start + _BATCH_ROWS])


def _project_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    ).astype(np.float32)


def _normalize_queries(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return _project_to_sphere(scaled, np.linalg.norm(scaled, axis=1, keepdims=True))


def _limit_duplicates(rows: pa.Table, keys: list[str], limit: int) -> pa.Table:
    """Keep the ``limit`` rows with the smallest ids per key, since identical vectors rank by id alone."""
    rows = rows.sort_by([(name, "ascending") for name in (*keys, "vec_id")])
    key_differs = [
        pc.not_equal(rows[key][limit:], rows[key][:-limit]).to_numpy(
            zero_copy_only=False
        )
        for key in keys
    ]
    return rows.filter(
        np.concatenate(
            [np.ones(min(limit, len(rows)), bool), np.any(key_differs, axis=0)]
        )
    )


def _scan_page(group: pa.Table, max_hits: int) -> pa.Table:
    visits = group.filter(group["vec_id"].is_null())
    postings = group.filter(group["vec_id"].is_valid())
    if not len(visits) or not len(postings):
        return pa.table({})
    postings = _limit_duplicates(postings, ["list", "digest"], max_hits)
    unique_idx, inverse_idx = arrays.distinct(postings["vec_id"].to_numpy())
    ids = postings["vec_id"].to_numpy()[unique_idx]
    vectors = _to_matrix(postings["vector"])[unique_idx]
    list_ids = postings["list"].to_numpy()
    offsets = arrays.run_offsets(list_ids)

    hits = []
    for batch in visits.combine_chunks().to_batches(_BATCH_ROWS):
        queries = _to_matrix(batch["vector"])
        requested_lists = batch["lists"].flatten().to_numpy()
        request_query_idx = arrays.segment_ids(
            pc.list_value_length(batch["lists"]).to_numpy()
        )
        scores = np.full((len(queries), len(ids)), -np.inf)
        for start, end in zip(offsets, offsets[1:]):
            query_idx = request_query_idx[requested_lists == list_ids[start]]
            vector_idx = inverse_idx[start:end]
            scores[np.ix_(query_idx, vector_idx)] = (
                queries[query_idx] @ vectors[vector_idx].T
            )
        hits.append(_top_k_hits(queries, ids, vectors, scores, max_hits))
    return pa.table({"digest": visits["digest"], "hits": pa.chunked_array(hits)})


def _top_k_hits(
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    scores: np.ndarray,
    max_hits: int,
) -> pa.ListArray:
    """Return the top ``max_hits`` hits for each row of ``scores``.

    Rounding in a matrix product depends on a row's position. Candidates in or near the top hits are
    therefore rescored term by term, so that a pair gets the same score in every task.
    """
    k = min(max_hits, len(ids))
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, vector_idx = np.nonzero(
        scores > (np.partition(scores, -k, axis=1)[:, -k] - tolerance)[:, None]
    )
    losses = np.zeros(len(query_idx))
    for query_values, vector_values in zip(queries.T, vectors.T):
        losses -= query_values[query_idx] * vector_values[vector_idx]
    counts = np.bincount(query_idx, minlength=len(queries))
    hit_counts = np.minimum(counts, max_hits)
    top_idx = np.lexsort((ids[vector_idx], losses, query_idx))[
        arrays.ranges(arrays.lengths_to_offsets(counts)[:-1], hit_counts)
    ]
    hits = pa.StructArray.from_arrays(
        [losses[top_idx], ids[vector_idx[top_idx]]], ["loss", "vec_id"]
    )
    return arrays.to_list_array(hits, arrays.lengths_to_offsets(hit_counts))


def _merge_hits(
    partial_hits: DataFrame, key: str, max_hits: int, copies: int
) -> DataFrame:
    """Merge partial results into the top ``max_hits`` distinct hits per key.

    Each hit may appear up to ``copies`` times. Two-stage aggregation keeps the collected lists short.
    """
    sorted_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, max_hits * copies
    )
    top_hits = F.slice(F.array_distinct(sorted_hits), 1, max_hits).alias("hits")
    return (
        partial_hits.groupBy(key, F.pmod(F.xxhash64("hits"), F.lit(256)))
        .agg(top_hits)
        .groupBy(key)
        .agg(top_hits)
    )
