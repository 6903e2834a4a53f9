"""Corpus-wide n-gram counts, joined back to the texts that contain the n-grams.

A corpus has nearly as many distinct n-grams as words, so the counts are too large to broadcast or to
join word by word. Instead, texts are tokenized once and stored as *token blocks* of a few megabytes,
identified by the ``tape`` column. Each block pre-aggregates its n-grams and sends the partial counts to
hash buckets. Each bucket sums them and responds with the totals. An n-gram is thus shuffled once per
block however frequent it is, the blocks themselves are not shuffled, and no task holds more than one
block or one bucket at a time.

With millions of blocks and buckets, each message would contain a single n-gram, and a hot key's bucket
would receive a request from every block. Counts are therefore routed through a butterfly network with
enough stages to bound the fan-in and fan-out. On the forward pass, a bucket aggregates a group of senders
and forwards the sums as a block would. On the return pass, it distributes the totals to those senders.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rollcall.buckets import Buckets
from rollcall.llm import arrays
from rollcall.session import changed_settings, get_shuffle_partitions
from rollcall.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    new_intermediate_folder,
    materialize,
)

TOKEN_BLOCK_BYTES = 5 << 20
# Maximum number of buckets one sender writes to. Two stages are enough for a quadrillion words.
FAN_OUT = 1 << 15
_KEYS_PER_BUCKET = 1 << 20

# Nearly all counts are small, so each is encoded as one byte. This sentinel marks a count stored separately.
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = "small binary, large binary"
_REQUEST_SCHEMA = f"bucket long, sender long, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"bucket long, sender long, width long, {_COUNTS_SCHEMA}, total long, seen long, once long, twice long"

# Parquet options for multi-megabyte rows: small row groups, with a size check after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


class TokenBlock(NamedTuple):
    """A block of complete texts, tokenized and dictionary-encoded."""

    tags: pa.Array  # caller-supplied identifier of each text
    lengths: np.ndarray  # word count of each text
    vocabulary: np.ndarray  # hashes of the distinct words
    codes: np.ndarray  # vocabulary index of each word


class GlobalCounts(NamedTuple):
    """The corpus-wide counts returned to one block, in the order of the keys it sent."""

    sums: list[np.ndarray]  # one array per count column, summed over all blocks
    elected: np.ndarray  # true in exactly one of the blocks that sent a key


class ShuffleStage(NamedTuple):
    """A butterfly stage with ``groups`` * ``ranges`` buckets, one per sender group and hash range."""

    groups: int
    ranges: int

    def requests(
        self, sender: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Partition ascending keys and their rows of counts into one request per bucket."""
        range_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        ).astype(np.int64)
        offsets = arrays.run_offsets(range_ids)
        return pa.table(
            {
                "bucket": group % self.groups * self.ranges + range_ids[offsets[:-1]],
                "sender": np.full(len(offsets) - 1, sender),
                "keys": arrays.to_blobs(keys, offsets),
                **_packed(counts, offsets),
            }
        )


def plan_butterfly_stages(min_buckets: int, fan_out: int) -> list[ShuffleStage]:
    """Plan the fewest stages that give at least ``min_buckets`` buckets per stage.

    Each stage has fewer sender groups and finer hash ranges than the previous one.
    """
    depth = 1
    while fan_out**depth < min_buckets:
        depth += 1
    width = min(fan_out, math.ceil(min_buckets ** (1 / depth)))
    return [
        ShuffleStage(groups=width ** (depth - stage), ranges=width**stage)
        for stage in range(1, depth + 1)
    ]


class TokenBlockStore:
    """Stores each row's ``text`` and ``tag`` in token blocks. ``normalize_case`` is applied before tokenizing."""

    def __init__(
        self,
        rows: DataFrame,
        normalize_case: Callable[[pa.Array], pa.Array],
        tape_bytes: int = TOKEN_BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrays.text_slices(batch["text"], tape_bytes):
                    words = arrays.split_words(normalize_case(batch["text"][chunk]))
                    numeric_fields = (
                        words.lengths,
                        arrays.hash_strings(words.vocabulary),
                        words.codes,
                    )
                    tags = arrays.to_list_array(
                        batch["tag"][chunk], [0, len(words.lengths)]
                    )
                    blobs = [
                        arrays.to_blobs(values, [0, len(values)])
                        for values in numeric_fields
                    ]
                    sizes = [[len(words.lengths)], [len(words.codes)]]
                    yield pa.record_batch(
                        [tags, *blobs, *sizes], [*TokenBlock._fields, "texts", "words"]
                    )

        spark = rows.sparkSession
        self.tag_type: DataType = rows.schema["tag"].dataType
        schema = (
            f"tags array<{self.tag_type.simpleString()}>, lengths binary, vocabulary binary, codes binary, "
            "texts long, words long"
        )
        blocks = rows.select("tag", "text").mapInArrow(encode_blocks, schema)
        blocks = blocks.withColumn("tape", F.monotonically_increasing_id())
        layout = Buckets.like_shuffles(spark, "tape")
        folder = new_intermediate_folder(spark, "tapes")
        with changed_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            layout.write(blocks, folder, **_LARGE_ROW_WRITE_OPTIONS)
        self._tapes = layout.read(spark, folder, blocks.schema)
        self.texts, num_words = (
            total or 0
            for total in self._tapes.agg(F.sum("texts"), F.sum("words")).first()
        )
        self._hops = plan_butterfly_stages(
            max(
                get_shuffle_partitions(spark),
                (num_words + self.texts) // _KEYS_PER_BUCKET,
            ),
            fan_out,
        )

    def apply(
        self,
        func: Callable[[TokenBlock, list[GlobalCounts]], pa.Table],
        schema: str,
        *count_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block and its global counts from each ``tally`` result in ``count_dfs``."""
        return self._each(
            lambda _, block, totals: func(block, totals), schema, count_dfs
        )

    def tally(
        self,
        count_func: Callable[
            [TokenBlock, list[GlobalCounts]], tuple[np.ndarray, np.ndarray]
        ],
        *count_dfs: DataFrame,
    ) -> DataFrame:
        """Sum counts by key across all blocks, and materialize the responses for ``apply`` or a later ``tally``.

        ``count_func`` receives a block and its global counts from the earlier results in ``count_dfs``.
        It returns distinct 64-bit hashes in ascending order, and a row of counts for each. In the result,
        ``total`` sums to the grand total of the first count column, while ``seen``, ``once`` and ``twice``
        sum to the number of keys whose total in that column is positive, 1 and 2 respectively.
        """
        first_stage = self._hops[0]

        def build_requests(
            block_id: int, block: TokenBlock, totals: list[GlobalCounts]
        ) -> pa.Table:
            return first_stage.requests(
                block_id,
                xxhash.xxh3_64_intdigest(str(block_id).encode()),
                *count_func(block, totals),
            )

        return _aggregate_requests(
            self._each(build_requests, _REQUEST_SCHEMA, count_dfs), self._hops
        )

    def _each(
        self,
        func: Callable[[int, TokenBlock, list[GlobalCounts]], pa.Table],
        schema: str,
        count_dfs: tuple[DataFrame, ...],
    ) -> DataFrame:
        num_count_dfs = len(count_dfs)

        def process_block(row: pa.Table, responses: pa.Table | None) -> pa.Table:
            totals = [
                _decode_global_counts(
                    responses.filter(responses["tally"].to_numpy() == i)
                )
                for i in range(num_count_dfs)
            ]
            return func(row["tape"][0].as_py(), _decode_token_block(row), totals)

        blocks = self._tapes.groupBy("tape")
        if not count_dfs:
            return blocks.applyInArrow(lambda row: process_block(row, None), schema)
        responses_df, *other_dfs = (
            df.select(
                "sender", "bucket", "width", "small", "large", F.lit(i).alias("tally")
            )
            for i, df in enumerate(count_dfs)
        )
        for other_df in other_dfs:
            responses_df = responses_df.union(other_df)
        return blocks.cogroup(responses_df.groupBy("sender")).applyInArrow(
            process_block, schema
        )


def _decode_token_block(row: pa.Table) -> TokenBlock:
    return TokenBlock(
        row["tags"][0].values,
        arrays.from_blobs(row["lengths"], np.int64),
        arrays.from_blobs(row["vocabulary"], np.uint64),
        arrays.from_blobs(row["codes"], np.int32),
    )


def _packed(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment of count rows as one-byte values in ``small`` and overflow values in ``large``."""
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    overflow_offsets = np.searchsorted(
        overflow_idx, offsets * (counts.size // len(counts))
    )
    return {
        "small": arrays.to_blobs(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": arrays.to_blobs(
            counts.ravel()[overflow_idx].astype(np.int64), overflow_offsets
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = arrays.from_blobs(rows["small"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = arrays.from_blobs(rows["large"], np.int64)
    return counts


def _aggregate_requests(
    requests_df: DataFrame, stages: list[ShuffleStage]
) -> DataFrame:
    """Aggregate requests addressed to the first of ``stages`` and return the materialized responses."""
    stage, *next_stages = stages

    def aggregate_final_stage(requests: pa.Table) -> pa.Table:
        bucket = _RequestBucket(requests)
        sums = bucket.sums()
        return bucket.answers(GlobalCounts(sums, elected=np.ones(len(sums[0]), bool)))

    def forward_partial_sums(requests: pa.Table) -> pa.Table:
        bucket = _RequestBucket(requests)
        bucket_id = requests["bucket"][0].as_py()
        return next_stages[0].requests(
            bucket_id,
            bucket_id // stage.ranges,
            bucket.keys(),
            np.column_stack(bucket.sums()),
        )

    def distribute_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestBucket(requests).answers(_decode_global_counts(responses))

    if next_stages:
        buckets = materialize(
            requests_df, "requests", **_LARGE_ROW_WRITE_OPTIONS
        ).groupBy("bucket")
        totals_df = _aggregate_requests(
            buckets.applyInArrow(forward_partial_sums, _REQUEST_SCHEMA), next_stages
        )
        responses_df = buckets.cogroup(totals_df.groupBy("sender")).applyInArrow(
            distribute_totals, _RESPONSE_SCHEMA
        )
    else:
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            aggregate_final_stage, _RESPONSE_SCHEMA
        )
    return materialize(responses_df, "totals", **_LARGE_ROW_WRITE_OPTIONS)


class _RequestBucket:
    """The requests received by one bucket."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        self._keys = arrays.from_blobs(requests["keys"], np.uint64)
        self._chosen, self._places = arrays.distinct(self._keys)

    def keys(self) -> np.ndarray:
        return self._keys[self._chosen]

    def sums(self) -> list[np.ndarray]:
        columns = _unpack_counts(self._requests).reshape(len(self._keys), -1).T
        return [
            np.bincount(self._places, column).astype(np.int64) for column in columns
        ]

    def answers(self, totals: GlobalCounts) -> pa.Table:
        """Build one response row per request. The lowest bit of a key's first sum encodes the ``elected`` flag."""
        counts, *other_sums = totals.sums
        sums = np.column_stack([counts * 2, *other_sums]).take(self._places, axis=0)
        sums[self._chosen[totals.elected], 0] += 1

        requests = self._requests
        owned_counts = counts[totals.elected]
        is_first_row = np.arange(len(requests)) == 0
        stats = {
            "total": owned_counts,
            "seen": owned_counts > 0,
            "once": owned_counts == 1,
            "twice": owned_counts == 2,
        }
        return pa.table(
            {
                "bucket": requests["bucket"],
                "sender": requests["sender"],
                "width": np.full(len(requests), len(totals.sums)),
                **_packed(
                    sums,
                    arrays.lengths_to_offsets(
                        arrays.blob_lengths(requests["keys"], np.uint64)
                    ),
                ),
                **{
                    name: is_first_row * int(values.sum())
                    for name, values in stats.items()
                },
            }
        )


def _decode_global_counts(responses: pa.Table) -> GlobalCounts:
    sums = (
        _unpack_counts(responses.sort_by("bucket"))
        .reshape(-1, responses["width"][0].as_py())
        .T
    )
    return GlobalCounts([sums[0] >> 1, *sums[1:]], sums[0] & 1 == 1)
