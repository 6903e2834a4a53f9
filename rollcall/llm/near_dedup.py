"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles, with exact verification.

Two texts match if their signatures collide in an LSH band and their weighted Jaccard similarity meets
the threshold. Duplicate clusters are the connected components of the match graph. Pairs within a bucket
are never enumerated, so thousands of near duplicates cost no more than thousands of other texts:

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Prune texts with too much weight in *private* shingles, which occur in only one text and cannot match.
   Build a *profile* of shared shingles and a signature for each remaining text.
3. Pick the text with the lowest shingle rarity as each bucket's pivot. Verify each text against the pivot
   it shares the most bands with. The texts matching one pivot form a *star* cluster.
4. Only buckets spanning multiple stars can contain further matches. Verify their texts against the other
   stars there, block by block. Prefix filtering on rare shingles gives exact bounds to prune pairs that
   cannot meet the threshold, such as texts sharing only boilerplate and heavily edited copies.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import arrays
from rollcall.llm.corpus import (
    apply_dedup_decisions,
    with_doc_key,
    dedup_priority,
    sanitize_text,
)
from rollcall.llm.tapes import (
    TOKEN_BLOCK_BYTES,
    TokenBlock,
    TokenBlockStore,
    GlobalCounts,
)
from rollcall.llm.weighted_minhash import WeightedSampler, extract_shingles
from rollcall.operators.components import connected_components
from rollcall.operators.skew import counted_join, salt_by_counts
from rollcall.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metric,
)

_PROFILE_SCHEMA = (
    "digest binary, total double, private double, rarity double, "
    "shingles binary, weights binary, bands array<long>, rare array<long>, reach array<double>"
)
_VECTOR_COLUMNS = ("node", "total", "private", "shingles", "weights", "bands")
# Weights are float32. The tolerance keeps rounding errors from rejecting pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


class MinHashSettings(NamedTuple):
    """Similarity parameters and block sizes for near-duplicate detection.

    Text is split on ASCII whitespace and lowercased. Given n distinct texts, a shingle's weight is
    (1 + ln tf) (1 + ln((n + s) / (df + s))), where s = 1 + ``idf_smoothing`` n. This down-weights
    boilerplate, which appears in a sizeable fraction of all texts. Without smoothing, small edits
    to a text duplicated a thousand times would outweigh its shared content.

    With 32 bands of 5 samples, the LSH false negative rate at a similarity of 0.8 is 1 in 300,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 5
    idf_smoothing: float = 0.01
    seed: int = 0
    tape_bytes: int = TOKEN_BLOCK_BYTES
    block_shingles: int = 250_000
    block_visitors: int = 1_000


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept``.

    Null, empty and blank texts form one cluster. A text shorter than one shingle matches only texts with
    the same words, and long texts are not truncated. Null ids sort last. Duplicate rows are counted
    individually, and exactly one row per cluster is ``kept``. Other columns only break ties between equal
    ids, and empty input produces empty output.
    """
    return _mark_duplicates(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    return apply_dedup_decisions(docs, _mark_duplicates(docs, settings))


def _mark_duplicates(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    if (
        not 0 < settings.threshold <= 1
        or min(settings.shingle_words, settings.bands, settings.band_samples) < 1
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles and bands must not be empty"
        )
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    texts = (
        docs.select(sanitize_text().alias("text")).distinct().withColumn("tag", digest)
    )
    profiles = materialize_with_cleanup(
        docs.sparkSession, "profiles", lambda: _build_profiles(texts, settings)
    )
    components = _find_components(profiles, settings)

    keyed_docs = with_doc_key(docs).select(
        "key", sanitize_text("doc.text").alias("text")
    )
    keyed_docs = materialize(
        keyed_docs.select(
            "key", digest.alias("digest"), F.monotonically_increasing_id().alias("row")
        ),
        "rows",
    )
    # A text with no component forms its own cluster, keyed by digest.
    cluster_key = F.struct(
        "component", F.when(F.isnull("component"), F.col("digest")).alias("digest")
    ).alias("class")
    members = materialize(
        counted_join(keyed_docs, components, ["digest"], "left").select(
            "key", "row", cluster_key
        ),
        "members",
    )
    clusters = members.groupBy("class").agg(
        F.min(dedup_priority()).alias("first"), F.count("*").alias("class_size")
    )
    return counted_join(members, clusters, ["class"]).select(
        "key",
        "key.doc_id",
        F.col("first.key.doc_id").alias("class_id"),
        "class_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
    )


def _build_profiles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build a profile with a unique ``node`` id for each text with enough shared weight to match another."""

    def count_doc_frequencies(
        tape: TokenBlock, _: list[GlobalCounts]
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles = extract_shingles(tape, settings.shingle_words)
        return shingles.hashes, np.bincount(shingles.shingle)

    store = TokenBlockStore(texts, pc.utf8_lower, settings.tape_bytes)
    profiles = store.apply(
        partial(_build_block_profiles, settings, store.texts),
        _PROFILE_SCHEMA,
        store.tally(count_doc_frequencies),
    )
    return profiles.withColumn("node", F.monotonically_increasing_id())


def _find_components(profiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the connected ``component`` for each profile's ``digest``."""
    pivots = materialize(_assign_pivots(profiles), "pivots")
    targets = pivots.select("host").distinct().withColumn("node", F.col("host"))
    pivot_matches = _verify_candidates(pivots, targets, ["host"], profiles, settings)
    stars = profiles.join(pivot_matches, "node", "left").select(
        "node",
        "digest",
        F.coalesce("host", "node").alias("star"),
        (F.octet_length("shingles") / 8).alias("size"),
    )
    stars = materialize(stars, "stars")

    # A pivot can itself belong to another star.
    edges = (
        stars.select("star")
        .distinct()
        .select(F.col("star").alias("node"), F.col("star").alias("host"))
    )
    boundary_nodes = materialize(
        _find_boundary_nodes(profiles, stars, settings), "contested"
    )
    probes, probe_count = materialize_with_metric(
        _find_candidate_blocks(boundary_nodes), "visits", F.count("*")
    )
    if probe_count:
        block_keys = ["host", "block"]
        targets = boundary_nodes.select("node", F.col("star").alias("host"), "block")
        targets = targets.join(probes.select(*block_keys).distinct(), block_keys)
        edges = edges.union(
            _verify_candidates(probes, targets, block_keys, profiles, settings)
        )
    components = connected_components(
        edges.join(stars, "node").select(
            F.col("star").alias("a"), F.col("host").alias("b")
        )
    )
    labelled_nodes = counted_join(
        stars, components.withColumnRenamed("node", "star"), ["star"], "left"
    )
    return labelled_nodes.select(
        "digest", F.coalesce("component", "star").alias("component")
    )


def _assign_pivots(profiles: DataFrame) -> DataFrame:
    """Return each ``node``'s most frequent pivot other than itself as ``host``, omitting nodes with none."""
    entries = profiles.select("node", "rarity", F.explode("bands").alias("band"))
    min_rarity_node = F.min(F.struct("rarity", "node"))["node"]
    buckets = entries.groupBy("band").agg(
        min_rarity_node.alias("pivot"), F.count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"), "buckets")
    node_pivots = counted_join(
        entries.drop("rarity"), buckets.drop("count"), ["band"], counts=buckets
    )
    return (
        node_pivots.filter("node != pivot")
        .groupBy("node")
        .agg(F.mode("pivot", deterministic=True).alias("host"))
    )


def _find_boundary_nodes(
    profiles: DataFrame, stars: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return nodes sharing a bucket with another star, with their prefix shingles and ``block`` in their own star."""
    node_bands = profiles.select("node", "bands").join(stars, "node")
    entries = node_bands.select("node", "star", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        (F.min("star") < F.max("star")).alias("mixed"), F.count("*").alias("count")
    )
    mixed_buckets = materialize(buckets.filter("mixed"), "mixed-buckets")
    nodes = (
        counted_join(entries, mixed_buckets, ["band"], "left_semi", mixed_buckets)
        .select("node")
        .distinct()
    )
    block_counts = stars.groupBy("star").agg(
        F.ceil(F.sum("size") / settings.block_shingles).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("node"), "blocks").alias("block")
    node_blocks = counted_join(stars, block_counts, ["star"]).select(
        "node", "star", block_id
    )
    return node_blocks.join(nodes, "node").join(
        profiles.select("node", "total", "rare", "reach"), "node"
    )


def _find_candidate_blocks(boundary_nodes: DataFrame) -> DataFrame:
    """Return the blocks of other stars that may contain a match for each ``node``, as ``host`` and ``block``.

    Uses prefix filtering (Xiao et al., WWW 2008): the rarest shingle shared by two matching texts is in
    both prefixes (``rare``), and each text's weight is within the other's upper bound (``reach``) there.
    For each shingle, the largest star is only a probe target, so its members are not compared with each
    other again. Among the rest, the lower-weight text is the target, so it must be within its own bound.
    """
    prefix = F.inline(F.arrays_zip(F.col("rare").alias("shingle"), "reach"))
    entries = boundary_nodes.select("star", "block", "node", "total", prefix)
    weight_bounds = F.min("total").alias("lightest"), F.max("reach").alias("widest")
    within_bounds = (F.col("reach") >= F.col("lightest")) & (
        F.col("total") <= F.col("widest")
    )

    star_stats = entries.groupBy("shingle", "star").agg(
        F.count("*").alias("count"),
        F.min("total").alias("total"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = star_stats.groupBy("shingle").agg(
        F.count("*").alias("stars"),
        F.max_by("star", "count").alias("largest"),
        F.sum("count").alias("count"),
        *weight_bounds,
    )
    shingle_stats = materialize(
        shingle_stats.filter("stars > 1").drop("stars"), "meeting-places"
    )
    eligible_entries = counted_join(
        entries, shingle_stats.drop("count"), ["shingle"], counts=shingle_stats
    ).filter(within_bounds)
    eligible_entries = materialize(
        eligible_entries.select(*entries.columns, "largest"), "meetings"
    )

    targets = eligible_entries.filter("star = largest OR total <= reach").groupBy(
        "shingle", F.col("star").alias("host"), "block"
    )
    candidates = counted_join(
        eligible_entries.filter("star != largest").drop("block"),
        targets.agg(*weight_bounds),
        ["shingle"],
    )
    return (
        candidates.filter(within_bounds)
        .filter("star != host")
        .select("node", "host", "block")
        .distinct()
    )


def _verify_candidates(
    probes: DataFrame,
    targets: DataFrame,
    block_keys: list[str],
    profiles: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return the ``node`` and ``host`` of each probe that matches a target with the same ``block_keys``."""
    counts = probes.groupBy(*block_keys).count()
    probes, targets = salt_by_counts(
        probes, targets, block_keys, counts, settings.block_visitors
    )
    combined_df = probes.withColumn("visiting", F.lit(True)).unionByName(
        targets.withColumn("visiting", F.lit(False))
    )
    groups = combined_df.join(profiles.select(*_VECTOR_COLUMNS), "node").groupBy(
        *block_keys, "_salt"
    )
    return groups.applyInArrow(
        lambda group: _verify_block(group, settings.threshold), "node long, host long"
    )


def _build_block_profiles(
    settings: MinHashSettings, texts: int, tape: TokenBlock, totals: list[GlobalCounts]
) -> pa.Table:
    """Build a token block's profiles, with shared ``shingles`` rarest first and ``total`` and ``private`` weights."""
    entries = extract_shingles(tape, settings.shingle_words)
    doc_freq = totals[0].sums[0][entries.shingle]
    smoothing = 1 + settings.idf_smoothing * texts
    idf = 1 + np.log((texts + smoothing) / (doc_freq + smoothing))
    tfidf = ((1 + np.log(entries.frequency)) * idf).astype(np.float32)
    total_weight = np.bincount(entries.text, tfidf)
    private_weight = np.bincount(entries.text, tfidf * (doc_freq == 1))
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    eligible = np.flatnonzero(total_weight - private_weight >= threshold * total_weight)

    sampler = WeightedSampler(settings.bands * settings.band_samples, settings.seed)
    offsets = arrays.run_offsets(entries.text)
    digests = tape.tags.take(eligible)
    columns = {
        name: [] for name in ("rarity", "shingles", "weights", "bands", "rare", "reach")
    }
    for text_idx, digest in zip(eligible, digests.to_pylist()):
        entry_indices = np.arange(offsets[text_idx], offsets[text_idx + 1])
        shared_indices = entry_indices[doc_freq[entry_indices] > 1]
        shared_indices = shared_indices[
            np.argsort(doc_freq[shared_indices], kind="stable")
        ]
        hashes = entries.hashes[entries.shingle[shared_indices]]
        weights = tfidf[shared_indices]
        # A candidate with none of the rarer shingles overlaps by at most the suffix weight, which bounds its total.
        suffix_weights = np.cumsum(weights[::-1], dtype=np.float64)[::-1]
        suffix_weights = suffix_weights[
            suffix_weights >= threshold * total_weight[text_idx]
        ]
        columns["rarity"].append(-np.log(doc_freq[entry_indices]).mean())
        columns["shingles"].append(hashes.tobytes())
        columns["weights"].append(weights.tobytes())
        columns["rare"].append(hashes[: len(suffix_weights)].view(np.int64))
        columns["reach"].append(
            suffix_weights * (1 + threshold) / threshold - total_weight[text_idx]
        )
        if private_weight[text_idx]:
            # Collapse all private shingles into one element. This does not affect similarity to other texts.
            hashes = np.append(hashes, np.frombuffer(digest, np.uint64, 1))
            weights = np.append(weights, private_weight[text_idx])
        columns["bands"].append(sampler.bands(hashes, weights, settings.bands))

    types = (
        pa.float64(),
        pa.binary(),
        pa.binary(),
        *map(pa.list_, [pa.int64(), pa.int64(), pa.float64()]),
    )
    arrow_columns = {
        name: pa.array(values, dtype)
        for (name, values), dtype in zip(columns.items(), types)
    }
    return pa.table(
        {
            "digest": digests,
            "total": total_weight[eligible],
            "private": private_weight[eligible],
            **arrow_columns,
        }
    )


def _verify_block(group: pa.Table, threshold: float) -> pa.Table:
    """Return the probes that share an LSH band and meet the similarity threshold with at least one target."""
    probes = group.filter(group["visiting"])
    targets = group.filter(pc.invert(group["visiting"]))
    threshold -= _ROUNDING_TOLERANCE
    totals = targets["total"].to_numpy()
    max_overlap = totals - targets["private"].to_numpy()
    bands = pc.list_flatten(targets["bands"]).to_numpy().reshape(len(targets), -1)
    vocabulary, target_vocab_ids = np.unique(
        arrays.from_blobs(targets["shingles"], np.uint64), return_inverse=True
    )
    target_weights = arrays.from_blobs(targets["weights"], np.float32)
    lengths = arrays.blob_lengths(targets["weights"], np.float32)
    offsets = arrays.lengths_to_offsets(lengths)

    def has_match(probe: dict) -> bool:
        min_overlap = threshold / (1 + threshold) * (totals + probe["total"])
        can_match = (
            np.minimum(max_overlap, probe["total"] - probe["private"]) >= min_overlap
        )
        candidates = np.flatnonzero(can_match & (bands == probe["bands"]).any(axis=1))
        if not len(candidates):
            return False
        shingles = np.frombuffer(probe["shingles"], np.uint64)
        probe_vocab_ids = np.minimum(
            np.searchsorted(vocabulary, shingles), len(vocabulary) - 1
        )
        in_vocab = vocabulary[probe_vocab_ids] == shingles
        probe_weights = np.zeros(len(vocabulary))
        probe_weights[probe_vocab_ids[in_vocab]] = np.frombuffer(
            probe["weights"], np.float32
        )[in_vocab]
        entry_indices = arrays.ranges(offsets[candidates], lengths[candidates])
        overlap = np.minimum(
            target_weights[entry_indices],
            probe_weights[target_vocab_ids[entry_indices]],
        )
        return bool(
            (
                np.add.reduceat(
                    overlap, arrays.lengths_to_offsets(lengths[candidates])[:-1]
                )
                >= min_overlap[candidates]
            ).any()
        )

    match_mask = pa.array(
        map(has_match, probes.select(list(_VECTOR_COLUMNS)).to_pylist()), pa.bool_()
    )
    return probes.select(["node", "host"]).filter(match_mask)
