"""Shingle extraction and weighted MinHash signatures, computed one token block at a time."""

from typing import NamedTuple

import numpy as np

from rollcall.llm import arrays
from rollcall.llm.tapes import TokenBlock

_BATCH_ELEMENTS = 256


class Shingles(NamedTuple):
    """A token block's distinct shingle hashes and a sparse text-by-shingle frequency matrix in COO format."""

    hashes: np.ndarray  # sorted ascending
    text: np.ndarray  # text index of each entry, sorted ascending
    shingle: np.ndarray  # each entry's index into hashes
    frequency: np.ndarray


def extract_shingles(block: TokenBlock, width: int) -> Shingles:
    """Extract shingles of ``width`` consecutive words. Shorter texts, even empty ones, are padded to one shingle."""
    padded_lengths = np.maximum(block.lengths, width)
    text_offsets = arrays.lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(text_offsets[-1], np.uint64)
    word_hashes[arrays.ranges(text_offsets[:-1], block.lengths)] = block.vocabulary[
        block.codes
    ]
    window_hashes = word_hashes[: len(word_hashes) - width + 1]
    for shift in range(1, width):
        window_hashes = arrays.combine_hashes(
            window_hashes, word_hashes[shift : shift + len(window_hashes)]
        )

    shingles_per_text = padded_lengths - width + 1
    hashes = window_hashes[arrays.ranges(text_offsets[:-1], shingles_per_text)]
    unique_indices, inverse_indices = arrays.distinct(hashes)
    entries = np.sort(arrays.segment_ids(shingles_per_text) << 32 | inverse_indices)
    run_offsets = arrays.run_offsets(entries)
    entries = entries[run_offsets[:-1]]
    return Shingles(
        hashes[unique_indices],
        entries >> 32,
        entries & 0xFFFFFFFF,
        np.diff(run_offsets),
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two weighted sets produce the same sample with probability equal to their weighted Jaccard
    similarity. Random values are derived from each element's hash, so no lookup table is needed.
    """

    def __init__(self, num_samples: int, seed: int = 0):
        self._factors = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(5, num_samples, 1), dtype=np.uint32
            )
            | 1
        )

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its quantized log weight."""
        rows = np.arange(self._factors.shape[1])
        min_ranks = np.full(len(rows), np.inf)
        selected = np.zeros(len(rows), np.uint64)
        selected_bins = np.zeros(len(rows), np.int64)
        for start in range(0, len(elements), _BATCH_ELEMENTS):
            batch = slice(start, start + _BATCH_ELEMENTS)
            bin_width, log_scale, offset = self._draws(elements[batch])
            bins = np.floor(
                np.log(weights[batch], dtype=np.float32) / bin_width + offset
            )
            ranks = log_scale - bin_width * (bins - offset + 1)
            argmin = ranks.argmin(axis=1)
            improved = ranks[rows, argmin] < min_ranks
            min_ranks[improved] = ranks[rows, argmin][improved]
            selected[improved], selected_bins[improved] = (
                elements[batch][argmin[improved]],
                bins[rows, argmin][improved],
            )
        return arrays.combine_hashes(selected, selected_bins.view(np.uint64))

    def bands(
        self, elements: np.ndarray, weights: np.ndarray, num_bands: int
    ) -> np.ndarray:
        """Split the signature into ``num_bands`` LSH bands and hash each together with its band number."""
        band_hashes = np.arange(1, num_bands + 1, dtype=np.uint64)
        for samples in self.sample(elements, weights).reshape(-1, num_bands):
            band_hashes = arrays.combine_hashes(band_hashes, samples)
        return band_hashes.view(np.int64)

    def _draws(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a Gamma(2, 1) draw, the log of a second one, and a uniform draw for each sample and element."""
        low = elements.astype(np.uint32)
        high = (elements >> np.uint64(32)).astype(np.uint32)
        bits = (
            self._factors
            * np.stack([low, high, low + high, low ^ high, low - high])[:, None, :]
        )
        # A random mantissa with the exponent of 1.0 gives a float in [1, 2). The subtraction excludes both 0 and 1.
        bits >>= 9
        bits |= 0x3F800000
        uniform = bits.view(np.float32)
        uniform -= np.float32(1 - 2**-24)
        return (
            -np.log(uniform[0] * uniform[1]),
            np.log(-np.log(uniform[2] * uniform[3])),
            uniform[4],
        )
