"""Shingling and MinHash signatures using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into equal bins, and the signature holds the
minimum hash in each (Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its
own random probe sequence (Shrivastava, 2017), so even for very small sets, the probability that
two signatures match in a given bin equals the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosstab_metrics.llm.arrays import RaggedArray, hash_uint64, deduplicate_sorted
from crosstab_metrics.llm.words import split_words


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Only ASCII letters are lowercased. A text with at least one but fewer than ``width`` words
    produces a single shingle containing all of them.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )

    lengths = words.codes.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    pad_positions = np.repeat(words.codes.offsets[1:], pad_lengths)
    padded = np.insert(word_hashes[words.codes.values], pad_positions, 0)
    shingles = padded
    for offset in range(1, width):
        shingles = hash_uint64(shingles) + np.roll(padded, -offset)
    shingles_by_text = RaggedArray.of_lengths(shingles, lengths + pad_lengths)
    return [deduplicate_sorted(row[: len(row) - width + 1]) for row in shingles_by_text]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest for identifying identical shingle sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


class BandedHasher:
    """MinHash LSH banding. Sets share a band's bucket if all ``band_rows`` of its bins match."""

    def __init__(self, bands: int, band_rows: int):
        n_bins = bands * band_rows
        self._band_rows = band_rows
        self._bin_starts = np.array(
            [idx * 2**64 // n_bins for idx in range(n_bins)], np.uint64
        )
        random_keys = hash_uint64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)
        # Entry [i, j] is the position of bin j in the probe sequence of empty bin i.
        self._turn = random_keys.argsort(axis=1).astype(np.min_scalar_type(n_bins))
        self._salts = random_keys[0]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one hash per bin. The set must be sorted and non-empty."""
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_empty = min_indices == np.append(min_indices[1:], len(shingles))
        if is_empty.any():
            filled = np.flatnonzero(~is_empty)
            min_indices[is_empty] = min_indices[
                filled[self._turn[is_empty].take(filled, axis=1).argmin(axis=1)]
            ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's LSH bucket for each band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        band_hashes = hash_uint64(self.signature(shingles) + self._salts).reshape(
            -1, self._band_rows
        )
        return band_hashes.sum(axis=1).view(np.int64)
