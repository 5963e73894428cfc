"""Deterministic random sampling that any task can reproduce independently for any part of a dataset."""

from __future__ import annotations

import numpy as np

from crosstab_metrics.llm.arrays import hash_uint64

_FEISTEL_ROUNDS = 6


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index to its position in a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, reapplied to out-of-range results (cycle
    walking). The permutation is never materialized in memory.
    """
    permuted = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        shift, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = permuted[pending] >> shift
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = hash_uint64(key + np.uint64(1))
            left, right = right, left ^ (hash_uint64(right + key) & mask)
        permuted[pending] = left << shift | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def shard_counts(
    quotas: np.ndarray, shard_size: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's total slot count before ``shard`` and its slot count within it.

    The counts are multinomial samples that sum exactly to ``quotas``. The shard range is bisected
    repeatedly: the left half is sampled in proportion to the range's totals, and the right half
    gets the remainder. Each shard therefore needs only the few samples along its bisection path.
    """
    offsets, counts = np.zeros_like(quotas), quotas
    start = 0
    end = -(-int(quotas.sum()) // shard_size)
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = _sample_capped_multinomial(
            counts, (mid - start) * shard_size, rng
        )
        if shard < mid:
            counts, end = left_counts, mid
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            start = mid
    return offsets, counts


def _sample_capped_multinomial(
    limits: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts in proportion to ``limits``, resampling slots that exceed a source's limit.

    Fixed totals reduce variance: by the finite population correction, a sample of half of all slots
    has the variance of a multinomial sample of a quarter. Only that reduced number is sampled, and
    the remaining slots are allocated proportionally.
    """
    counts = np.floor(limits * (num_slots / limits.sum()) ** 2).astype(limits.dtype)
    while remaining := num_slots - counts.sum():
        capacity = limits - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts
