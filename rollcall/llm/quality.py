"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013), with per-feature learning rates and L1 regularization
to keep the weights sparse. Shards of examples are trained in parallel Spark tasks, and their optimizer
states are averaged after every round. Scoring is a single sparse dot product.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm import arrays
from rollcall.llm.corpus import sanitize_text
from rollcall.workspace import materialize_with_metric, removing_intermediates

_BLOCK_BYTES = 1 << 20
_MIN_STEPS_PER_ROUND = 2_000
_BIAS_INDEX = 0
# A word's shape consists of these predicates, plus its last character if that is not alphanumeric.
_WORD_SHAPE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_upper",
    "utf8_is_alpha",
    "utf8_is_digit",
)


class QualitySettings(NamedTuple):
    """Feature extraction settings and training hyperparameters.

    The model is fitted on the rows of at most ``max_examples`` labelled ids, sampled by hash. It has
    2 ** ``hash_bits`` weights. ``alpha`` and ``beta`` set the learning rates.
    """

    ngram_words: int = 2
    hash_bits: int = 18
    max_examples: int = 20_000
    shard_examples: int = 2_000
    rounds: int = 3
    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray


class QualityModel(NamedTuple):
    """A trained classifier, stored as its non-zero weights. A score depends only on a row's text.

    Null or empty texts are scored by the bias alone, and long texts are not truncated. Duplicate rows get
    equal scores, other columns are passed through, and empty input produces empty output.
    """

    indices: np.ndarray
    weights: np.ndarray
    settings: QualitySettings

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the predicted probability of label 1, without a shuffle."""
        return docs.withColumn(column, self._probability())

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``."""
        return docs.filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(1 << self.settings.hash_bits)
            weights[self.indices] = self.weights
            for texts in batches:
                for offsets, indices, values in _iter_feature_batches(
                    texts, self.settings
                ):
                    yield pa.array(
                        _sigmoid(
                            np.add.reduceat(weights[indices] * values, offsets[:-1])
                        )
                    )

        return quality_score(sanitize_text())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model to predict the ``label`` column of ``labels`` from document text, joining on ``doc_id``.

    Only labels of 0 or 1 with a non-null id are used, and multiple labels for an id are averaged. The
    model does not depend on how the input is partitioned. With no training examples, every score is 0.5.
    """
    if not 0 < settings.hash_bits <= 24:
        raise ValueError(
            "hash_bits must be from 1 to 24, because the weights are sent to every task"
        )
    valid_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sample = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = examples.select(
        F.xxhash64("doc_id", "text").alias("place"), "label", "text"
    ).distinct()

    state = FollowTheLeader(settings)
    with removing_intermediates(docs.sparkSession):
        examples, num_examples = materialize_with_metric(
            examples, "quality-examples", F.count("*")
        )
        num_shards = math.ceil(num_examples / settings.shard_examples)
        for _ in range(settings.rounds if num_examples else 0):
            shards = examples.withColumn(
                "shard", F.pmod("place", F.lit(num_shards))
            ).groupBy("shard")
            deltas = shards.applyInArrow(
                _make_shard_trainer(state),
                "feature long, gradients double, squares double",
            )
            state = state.advanced(_average_weight_deltas(deltas, num_shards).toArrow())
    weights = state.weights(slice(None))
    return QualityModel(np.flatnonzero(weights), weights[weights != 0], settings)


class FollowTheLeader:
    """FTRL-Proximal state: per-feature sums of adjusted and squared gradients, from which weights are derived."""

    def __init__(self, settings: QualitySettings):
        self.settings = settings
        self.gradients = np.zeros(1 << settings.hash_bits)
        self.squares = np.zeros(1 << settings.hash_bits)

    def weights(self, indices: np.ndarray | slice) -> np.ndarray:
        gradients = self.gradients[indices]
        settings = self.settings
        denominator = (
            settings.beta + np.sqrt(self.squares[indices])
        ) / settings.alpha + settings.l2
        return (np.clip(gradients, -settings.l1, settings.l1) - gradients) / denominator

    def learn(self, indices: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(indices)
        squares = self.squares[indices]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_squares = squares + gradient * gradient
        self.gradients[indices] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.settings.alpha * weights
        )
        self.squares[indices] = new_squares

    def advanced(self, deltas: pa.Table | None = None) -> "FollowTheLeader":
        """Return a copy of the state with any per-feature ``deltas`` applied."""
        state = FollowTheLeader(self.settings)
        state.gradients, state.squares = self.gradients.copy(), self.squares.copy()
        if deltas:
            features = deltas["feature"].to_numpy()
            state.gradients[features] += deltas["gradients"].to_numpy()
            state.squares[features] += deltas["squares"].to_numpy()
        return state


def extract_hashed_features(
    texts: pa.Array, settings: QualitySettings
) -> SparseFeatures:
    """Extract hashed n-grams of lowercased words and of word shapes, plus a constant bias feature.

    Shape features help a small training set generalize to unseen words. A word that repeats the
    previous word gets a distinct shape. Each value is the square root of the feature's relative
    frequency in its text, so texts of any length have the same norm.
    """
    vocabulary, codes, lengths = arrays.split_words(texts)
    text_prefix = arrays.segment_ids(lengths).astype(np.uint64) << np.uint64(32)
    position = arrays.ranges(0, lengths)
    word_hashes = arrays.hash_strings(pc.utf8_lower(vocabulary))[codes]
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (position > 0)
    shape_hashes = arrays.combine_hashes(_word_shapes(vocabulary)[codes], is_repeat)

    entries = [
        np.arange(len(texts), dtype=np.uint64) << np.uint64(32) | np.uint64(_BIAS_INDEX)
    ]
    for tokens in (word_hashes, shape_hashes):
        ngrams = tokens
        for shift in range(settings.ngram_words):
            if shift:
                ngrams = arrays.combine_hashes(ngrams[:-1], tokens[shift:])
            features = np.maximum(
                ngrams >> np.uint64(64 - settings.hash_bits), _BIAS_INDEX + 1
            )
            entries.append((text_prefix[shift:] | features)[position[shift:] >= shift])
    entries = np.sort(np.concatenate(entries))
    runs = arrays.run_offsets(entries)
    entries = entries[runs[:-1]].view(np.int64)
    counts = np.diff(runs)
    offsets = arrays.run_offsets(entries >> 32)
    values = np.sqrt(counts / np.repeat(np.diff(runs[offsets]), np.diff(offsets)))
    values[offsets[:-1]] = 1
    return SparseFeatures(offsets, entries & 0xFFFFFFFF, values)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    punctuation = pc.if_else(
        pc.utf8_is_alnum(last_chars.dictionary), "", last_chars.dictionary
    )
    shapes = arrays.hash_strings(punctuation)[last_chars.indices.to_numpy()]
    for predicate in _WORD_SHAPE_PREDICATES:
        shapes = shapes * np.uint64(2) + pc.call_function(
            predicate, [vocabulary]
        ).to_numpy(zero_copy_only=False)
    return shapes


def _iter_feature_batches(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[SparseFeatures]:
    return (
        extract_hashed_features(texts[chunk], settings)
        for chunk in arrays.text_slices(texts, _BLOCK_BYTES)
    )


def _make_shard_trainer(
    initial_state: FollowTheLeader,
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that trains on a shard's examples in hash order and returns the state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
        examples = [
            (indices[start:end], values[start:end])
            for offsets, indices, values in _iter_feature_batches(
                shard["text"].combine_chunks(), initial_state.settings
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        state = initial_state.advanced()
        for _ in range(max(1, _MIN_STEPS_PER_ROUND // len(examples))):
            for (indices, values), label in zip(examples, shard["label"].to_numpy()):
                state.learn(indices, values, label)
        changed = np.flatnonzero(state.squares != initial_state.squares)
        gradients = (state.gradients - initial_state.gradients)[changed]
        squares = (state.squares - initial_state.squares)[changed]
        return pa.table(
            {"feature": changed, "gradients": gradients, "squares": squares}
        )

    return train_shard


def _average_weight_deltas(deltas: DataFrame, num_shards: int) -> DataFrame:
    """Average per-feature deltas across shards, summing as decimals so the result is order-independent."""

    def mean(name: str) -> Column:
        return (
            F.sum(F.col(name).cast("decimal(18, 12)")).cast("double") / num_shards
        ).alias(name)

    return deltas.groupBy("feature").agg(mean("gradients"), mean("squares"))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
