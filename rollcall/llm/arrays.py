"""Shared NumPy and Arrow helpers that operators use inside Spark tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, flattened in input order."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word
    lengths: np.ndarray  # Word count of each text


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one element, using the SplitMix64 constants."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_hashes
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes, returning the sort indices and the sorted values.

    ``sort`` is much faster than ``argsort``, so each index is packed into the low bits of its hash. A
    corrective sort is needed only if two hashes differ solely in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes.view(np.uint64) & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return order[correction], sorted_hashes[correction]
    return order, sorted_hashes


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct hash, in ascending hash order, and the inverse indices."""
    order, sorted_hashes = sort_hashes(hashes)
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse_indices = np.empty(len(order), np.int32)
    inverse_indices[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], inverse_indices


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a batch by byte size to bound task memory usage, without splitting individual texts."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of rows to a blob, which Spark transfers far more cheaply than a numeric array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(np.asarray(offsets) * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a column produced by ``to_blobs`` into a single flat array."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)


def blob_lengths(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
