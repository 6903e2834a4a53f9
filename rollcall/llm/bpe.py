"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Merges are vectorized across words. A task concatenates the distinct words from a few megabytes of its
partition into one linked sequence of symbols and indexes every mergeable pair by rank. It then pops
the lowest active rank, merges all occurrences at once, and adds the resulting pairs to the index.
Each rank therefore costs a few array operations, regardless of how often its pair occurs.
"""

import heapq
import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm import arrays
from rollcall.llm.corpus import sanitize_text

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

BLOCK_BYTES = 4 << 20
_NO_SYMBOL = -1


class BytePairCodec(NamedTuple):
    """A BPE vocabulary with Spark functions for encoding and decoding.

    Null or empty text produces no tokens, and long text is not truncated. Added tokens such as
    ``<|endoftext|>`` are recognised in the text but never inserted. Rows are processed independently,
    so document ids, duplicates and other columns have no effect. Empty input produces empty output.
    """

    byte_ids: np.ndarray
    pairs: (
        np.ndarray
    )  # mergeable pairs, encoded as left id * vocabulary size + right id, sorted ascending
    ranks: np.ndarray  # merge rank of each entry in pairs
    merges: np.ndarray  # (left id, right id, merged id), indexed by rank
    spellings: pa.Array  # token bytes, indexed by token id
    added: dict[str, int]
    unassigned: (
        str  # letters and digits that are newer than the tokenizer's Unicode tables
    )

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a tokenizer JSON file on the driver. Its lookup tables are serialized with the tasks."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = [b""] * (max([*vocab.values(), *added_tokens.values()]) + 1)
        for token, token_id in (vocab | added_tokens).items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            np.int32,
        )
        pair_keys = merges[:, 0].astype(np.int64) * len(token_bytes) + merges[:, 1]
        ranks = np.argsort(pair_keys).astype(np.int32)
        byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        return cls(
            byte_ids,
            pair_keys[ranks],
            ranks,
            merges,
            pa.array(token_bytes, pa.binary()),
            added_tokens,
            _find_unassigned_chars(),
        )

    def encode(
        self, docs: DataFrame, column: str = "token_ids", block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Add or replace ``column`` with the token ids of each row's ``text``."""

        @F.arrow_udf("array<int>")
        def encode_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode_blocks(batches, block_bytes)

        return docs.withColumn(column, encode_bpe(sanitize_text()))

    def decode(
        self, df: DataFrame, ids: Column | str = "token_ids", column: str = "text"
    ) -> DataFrame:
        """Add or replace ``column`` with the text decoded from each row's ``ids``.

        Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
        """

        @F.arrow_udf("string")
        def decode_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                for block_slice in arrays.bounded_slices(lengths + 1, BLOCK_BYTES // 4):
                    yield self.decode_block(id_lists[block_slice])

        return df.withColumn(column, decode_bpe(ids))

    def round_trip(self) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``token_ids`` and ``decoded``."""

        @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
        def round_trip_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self.encode_blocks(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_block(ids)], ["token_ids", "decoded"]
                )

        return round_trip_bpe(sanitize_text())

    def encode_blocks(
        self, batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
    ) -> Iterator[pa.ListArray]:
        """Yield token ids for each block of non-null texts, caching the encoded words of recent blocks."""
        blocks = (
            texts[block_slice]
            for texts in batches
            for block_slice in arrays.text_slices(texts, block_bytes)
        )
        cached_words = cached_ids = None
        for block in blocks:
            if cached_words is None or cached_words.nbytes > 2 * block_bytes:
                cached_words = pa.array([], pa.large_string())
                cached_ids = pa.array([], pa.list_(pa.int32()))
            words, word_offsets = _split_before_spaces(block)
            dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    self._encode_words(dict_encoded.dictionary[len(cached_words) :]),
                ]
            )
            ids = cached_ids.take(dict_encoded.indices[len(cached_words) :])
            cached_words = dict_encoded.dictionary
            yield arrays.to_list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

    def decode_block(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            arrays.to_list_array(
                self.spellings.take(valid_ids).fill_null(b""), offsets
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize words, concatenate their bytes and apply merges within each pre-token."""
        pretokens = pa.array(
            map(self._splitter(), words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        data, offsets = _bytes_and_offsets(pretokens.values)
        symbols = self.byte_ids[data]
        added_indices = (
            pc.index_in(pretokens.values, pa.array(self.added, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        added_ids = list(self.added.values())
        for i in np.flatnonzero(added_indices >= 0):
            symbols[offsets[i] : offsets[i + 1]] = _NO_SYMBOL
            symbols[offsets[i]] = added_ids[added_indices[i]]
        symbols = _PairIndex(self, symbols, offsets).merge_all()
        token_positions = np.flatnonzero(symbols != _NO_SYMBOL)
        return arrays.to_list_array(
            symbols[token_positions],
            np.searchsorted(token_positions, offsets[pretokens.offsets.to_numpy()]),
        )

    def _splitter(self) -> Callable[[str], list[str]]:
        """Build a function that splits a word into added tokens and the pre-tokens between them."""
        pretokenize = regex.compile(PRETOKENIZE_PATTERN).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        split_on_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        unassigned_table = dict.fromkeys(map(ord, self.unassigned), "?")
        special_chars = {token[0] for token in self.added} | set(self.unassigned)

        def split_word(word: str) -> list[str]:
            if special_chars.isdisjoint(word):
                return [word] if word.removeprefix(" ").isalpha() else pretokenize(word)
            pretokens = []
            for segment in split_on_added(word):
                start = 0
                for pretoken in (
                    [segment]
                    if segment in self.added
                    else pretokenize(segment.translate(unassigned_table))
                ):
                    pretokens.append(segment[start : start + len(pretoken)])
                    start += len(pretoken)
            return pretokens

        return split_word


class _PairIndex:
    """One linked list of symbols per pre-token, with an index of pair positions by active merge rank.

    Entries are invalidated lazily: stale positions stay in the index and are skipped when their rank is popped.
    """

    def __init__(self, codec: BytePairCodec, symbols: np.ndarray, offsets: np.ndarray):
        self._codec = codec
        # A sentinel position represents the missing neighbour at either end of a pre-token.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        self._next = np.arange(1, sentinel + 2)
        self._previous = self._next - 2
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active: list[int] = []
        self._add_pairs(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols. Those merged into their left neighbour become ``_NO_SYMBOL``."""
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged_id = self._codec.merges[rank]
            positions = np.concatenate(self._occurrences.pop(rank))
            positions = positions[
                (self._symbols[positions] == left)
                & (self._symbols[self._next[positions]] == right)
            ]
            if left == right:
                positions = self._without_overlaps(np.sort(positions))
            if len(positions):
                self._merge(positions, merged_id)
        return self._symbols[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.zeros(len(positions), bool)
        overlaps_previous[1:] = self._next[positions[:-1]] == positions[1:]
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged_id, _NO_SYMBOL
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self._previous[positions]
        pair_positions = np.concatenate([prev_positions, positions])
        if (self._symbols[prev_positions] == merged_id).any():
            # Deduplicate, since two adjacent merges both emit the pair between them.
            pair_positions.sort()
            pair_positions = pair_positions[arrays.run_offsets(pair_positions)[:-1]]
        self._add_pairs(pair_positions)

    def _add_pairs(self, positions: np.ndarray) -> None:
        codec = self._codec
        left = self._symbols[positions]
        right = self._symbols[self._next[positions]]
        pair_keys = left.astype(np.int64) * len(codec.spellings) + right
        pair_indices = np.minimum(
            codec.pairs.searchsorted(pair_keys), len(codec.pairs) - 1
        )
        is_mergeable = (codec.pairs[pair_indices] == pair_keys) & (right != _NO_SYMBOL)
        entries = np.sort(
            codec.ranks[pair_indices[is_mergeable]].astype(np.int64) << 32
            | positions[is_mergeable]
        )
        ranks = entries >> 32
        sorted_positions = entries & 0xFFFFFFFF
        offsets = arrays.run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self._occurrences:
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(sorted_positions[start:end])


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset into that array.

    A space followed by non-whitespace always starts a pre-token, so splitting there does not affect tokenization.
    """
    data, offsets = _bytes_and_offsets(texts)
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[_UNICODE_SPACE_LEAD_BYTES] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[is_non_space[data[spaces + 1]]]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets)


def _find_unassigned_chars() -> str:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    letters_and_digits = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    return tokenizers.normalizers.Replace(
        tokenizers.Regex(r"[\p{L}\p{N}]+"), ""
    ).normalize_str(letters_and_digits)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [*map(model.get, options), spec["normalizer"]]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE without normalizers, affixes or spaces in added tokens is supported"
        )
