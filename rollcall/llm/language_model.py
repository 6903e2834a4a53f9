"""Document scoring with an n-gram model trained on the corpus and evaluated as a weighted backoff automaton.

The smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994) over an additively
smoothed unigram model. In the automaton (Allauzen, Mohri and Roark, 2003) every observed history is a
state, every observed n-gram is an arc, and a failure arc leads to the history without its oldest word.

N-grams are not pruned, so the model grows with the corpus and stays distributed. Each token block
receives the global counts of its own n-grams and builds only the part of the automaton it can reach.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm import arrays
from rollcall.llm.corpus import sanitize_text
from rollcall.llm.tapes import (
    TOKEN_BLOCK_BYTES,
    TokenBlock,
    TokenBlockStore,
    GlobalCounts,
)

# The end-of-text token also serves as the history of a first word. Its hash of 0 gives it token id 0.
_BOUNDARY_TOKEN = 0
_ROOT_STATE = 0
_LANE_TOKENS = 128
# Indices of the values summed per n-gram: occurrence count and number of distinct following tokens.
_COUNT, _FOLLOWERS = 0, 1


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    order: int = 3,
    pseudo_count: float = 0.1,
    tape_bytes: int = TOKEN_BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and each row's log10 probability under the unigram model (``base_score``) and the
    model of the given ``order`` (``score``). The unigram probability is (c + p) / (N + p (V + 1)),
    where p is ``pseudo_count``; the extra class covers all out-of-vocabulary words.

    Null or empty text produces only the end-of-text token, and long text is not truncated. Duplicate
    rows are each trained on and scored. With no training rows, every token has probability 1. Ids are
    passed through and other columns are ignored. Empty input produces empty output.
    """
    if order < 1 or pseudo_count <= 0:
        raise ValueError("order and pseudo_count must be positive")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    tagged_df = docs.select(
        F.struct("doc_id", is_held_out.alias("held_out")).alias("tag"),
        sanitize_text().alias("text"),
    )
    block_store = TokenBlockStore(tagged_df, pc.ascii_lower, tape_bytes)

    # Count the highest order first, because each order supplies the distinct follower counts for the one below.
    count_dfs: list[DataFrame] = []
    for length in range(order, 0, -1):
        count_dfs.insert(0, block_store.tally(partial(_count, length), *count_dfs[:1]))
    num_tokens, vocab_size = _sum_columns(count_dfs[0], "total", "seen")
    counts_of_counts = [
        _sum_columns(count_df, "once", "twice") for count_df in count_dfs[1:]
    ]
    discounts = [(n1 + 1) / (n1 + 2 * n2 + 2) for n1, n2 in counts_of_counts]

    schema = (
        f"doc_id {block_store.tag_type['doc_id'].dataType.simpleString()}, held_out boolean, "
        "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return block_store.apply(
        partial(
            _score_block, _Smoothing(num_tokens, vocab_size, pseudo_count, discounts)
        ),
        schema,
        *count_dfs,
    )


class _Smoothing(NamedTuple):
    tokens: int
    words: int
    pseudo_count: float
    discounts: Sequence[float]  # one per order, starting with bigrams


class _NGrams(NamedTuple):
    """The distinct n-grams of one length in a token block, with ids assigned in hash order."""

    hashes: np.ndarray  # hash of the n-gram ending at each token position
    ends: np.ndarray  # end position of one occurrence of each distinct n-gram
    numbers: np.ndarray  # id of the n-gram ending at each token position


class _TokenSequence:
    """A block's tokens as a circular sequence, so the final boundary token also precedes the first document."""

    def __init__(self, tape: TokenBlock):
        self._hashes = np.insert(
            tape.vocabulary[tape.codes], np.cumsum(tape.lengths), _BOUNDARY_TOKEN
        )
        self._positions = arrays.ranges(0, tape.lengths + 1)
        self._ending = [self._hashes]

    def reach(self, length: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram of this length within their own document."""
        return self._positions >= length - 2

    def grams(self, length: int) -> _NGrams:
        """Return the n-grams of this length. Those spanning documents share one hash and must not be counted."""
        while len(self._ending) < length:
            self._ending.append(
                arrays.combine_hashes(np.roll(self._ending[-1], 1), self._hashes)
            )
        hashes = self._ending[length - 1] * self.reach(length)
        return _NGrams(hashes, *arrays.distinct(hashes))


class _NGramAutomaton:
    """The backoff automaton's states and arcs reachable from one token block. Weights are log10 probabilities."""

    def __init__(
        self, levels: list[_NGrams], totals: list[GlobalCounts], smoothing: _Smoothing
    ):
        tokens = levels[0].numbers
        self._width = len(levels[0].ends)
        self._memory = len(levels) - 1
        state_offsets = 1 + arrays.lengths_to_offsets(
            [len(level.ends) for level in levels[:-1]]
        )
        self._failure_target = np.full(state_offsets[-1], _ROOT_STATE, np.int32)
        self._failure_weight = np.zeros(state_offsets[-1])

        denominator = smoothing.tokens + smoothing.pseudo_count * (smoothing.words + 1)
        probs = (totals[0].sums[_COUNT] + smoothing.pseudo_count) / denominator
        self.root_weights = np.log10(probs)
        label = self._label(_ROOT_STATE, np.arange(self._width))
        target = np.full(self._width, _ROOT_STATE, np.int32)
        has_arc, arcs = np.ones(self._width, bool), []
        for depth, level in enumerate(levels):
            if depth:
                history = levels[depth - 1].numbers[level.ends - 1]
                suffix = levels[depth - 1].numbers[level.ends]
                discount = smoothing.discounts[depth - 1]
                counts = totals[depth].sums[_COUNT]
                history_counts = np.maximum(totals[depth - 1].sums[_COUNT], 1)
                follower_counts = totals[depth - 1].sums[_FOLLOWERS]
                backoff_weights = np.where(
                    follower_counts > 0, discount * follower_counts / history_counts, 1
                )
                self._failure_weight[
                    state_offsets[depth - 1] : state_offsets[depth]
                ] = np.log10(backoff_weights)
                probs = (
                    np.maximum(counts - discount, 0) / history_counts[history]
                    + backoff_weights[history] * probs[suffix]
                )
                label = self._label(
                    state_offsets[depth - 1] + history, tokens[level.ends]
                )
                target, has_arc = target[suffix], counts > 0
            if depth < self._memory:
                # Each n-gram with a follower is a state. Its failure arc points to its suffix's target state.
                start, end = state_offsets[depth : depth + 2]
                self._failure_target[start:end] = target
                target = np.where(
                    totals[depth].sums[_FOLLOWERS] > 0,
                    np.arange(start, end, dtype=np.int32),
                    target,
                )
            arcs.append((label[has_arc], target[has_arc], np.log10(probs[has_arc])))

        labels, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(labels)

    def weigh(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability from a left-to-right traversal.

        Tokens are split into fixed-size lanes for vectorization. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to reach the correct initial state.
        """
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self._memory, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=_BOUNDARY_TOKEN,
        )
        weights = np.zeros((self._memory + _LANE_TOKENS, num_lanes))
        states = np.full(num_lanes, _ROOT_STATE)
        for step, weight in enumerate(weights):
            token = padded[step::_LANE_TOKENS]
            pending_lanes = np.arange(num_lanes)
            while len(pending_lanes):
                state = states[pending_lanes]
                arcs = self._arcs.get_indexer(self._label(state, token[pending_lanes]))
                has_arc = arcs >= 0
                weight[pending_lanes] += np.where(
                    has_arc, self._weights[arcs], self._failure_weight[state]
                )
                states[pending_lanes] = np.where(
                    has_arc, self._targets[arcs], self._failure_target[state]
                )
                pending_lanes = pending_lanes[~has_arc]
        return weights[self._memory :].T.ravel()[: len(tokens)]

    def _label(self, state: np.ndarray | int, token: np.ndarray) -> np.ndarray:
        return state * self._width + token


def _count(
    length: int, tape: TokenBlock, longer: list[GlobalCounts]
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes with this block's partial counts of training occurrences and distinct followers."""
    sequence = _TokenSequence(tape)
    hashes, ends, ngram_ids = sequence.grams(length)
    is_training = np.repeat(
        ~tape.tags.field("held_out").to_numpy(zero_copy_only=False), tape.lengths + 1
    )
    counts = [
        np.bincount(
            ngram_ids[is_training & sequence.reach(length)], minlength=len(ends)
        )
    ]
    for totals in longer:
        follower_positions = sequence.grams(length + 1).ends[
            totals.elected & (totals.sums[_COUNT] > 0)
        ]
        counts.append(
            np.bincount(ngram_ids[follower_positions - 1], minlength=len(ends))
        )
    return hashes[ends], np.column_stack(counts)


def _score_block(
    smoothing: _Smoothing, tape: TokenBlock, totals: list[GlobalCounts]
) -> pa.Table:
    levels = list(map(_TokenSequence(tape).grams, range(1, len(totals) + 1)))
    tokens = levels[0].numbers
    automaton = _NGramAutomaton(levels, totals, smoothing)
    doc_starts = arrays.lengths_to_offsets(tape.lengths + 1)[:-1]
    in_vocab = (totals[0].sums[_COUNT] > 0).astype(np.int64)
    return pa.table(
        {
            "doc_id": tape.tags.field("doc_id"),
            "held_out": tape.tags.field("held_out"),
            "n_tokens": tape.lengths + 1,
            "n_known": np.add.reduceat(in_vocab[tokens], doc_starts),
            "train_tokens": np.full(len(doc_starts), smoothing.tokens),
            "base_score": np.add.reduceat(automaton.root_weights[tokens], doc_starts),
            "score": np.add.reduceat(automaton.weigh(tokens), doc_starts),
        }
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]
