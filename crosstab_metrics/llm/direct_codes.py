"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, and each later level stores the next chunk of the values that need one. A continuation
bitmap marks those values; a value's rank (the number of set bits before its own) is its index in
the next level. A rank directory precomputes the rank every 512 bits, so random access takes a few
small reads and decodes no other values.

The encoded data is a sequence of little-endian 64-bit words::

    header: number of levels, then each level's chunk width in bits and chunk count
    per level: bit-packed chunks, then the bitmap and rank directory (omitted for the last level)
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_RANK_WORDS = 8
_CONTINUATION_BITS = 1 + 1 / _RANK_WORDS


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as 64-bit words, using the chunk widths that minimize the encoded size."""
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    remaining = values.astype(np.uint32)
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        sections.append(_pack_bits(remaining & np.uint32(2**width - 1), width))
        if level < len(widths):
            remaining >>= np.uint32(width)
            has_next = remaining > 0
            block_starts = np.arange(0, len(remaining), 64 * _RANK_WORDS)
            popcounts = np.add.reduceat(has_next, block_starts, dtype=np.uint16).astype(
                WORD_DTYPE
            )
            bitmap = np.packbits(has_next, bitorder="little")
            sections += [
                np.pad(bitmap, (0, -len(bitmap) % 8)).view(WORD_DTYPE),
                np.cumsum(popcounts) - popcounts,
            ]
            remaining = remaining.compress(has_next)
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimize the encoded size, by dynamic programming."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    best_by_start_bit = {n_bits: (0.0, [])}
    for start_bit in reversed(range(n_bits)):
        n_chunks = (
            np.count_nonzero(values >= 2**start_bit) if start_bit else len(values)
        )
        candidates = []
        for width in range(1, n_bits - start_bit + 1):
            cost, widths = best_by_start_bit[start_bit + width]
            bits_per_chunk = 64 / (64 // width) + (_CONTINUATION_BITS if widths else 0)
            candidates.append((cost + n_chunks * bits_per_chunk, [width, *widths]))
        best_by_start_bit[start_bit] = min(candidates)
    return best_by_start_bit[0][1]


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DirectCode:
    """Random-access decoder. ``read(offset, count)`` must return ``count`` words from ``offset``."""

    def __init__(self, read: Callable[[int, int], np.ndarray]):
        self._read = read
        self._levels = []
        n_levels = int(read(0, 1)[0])
        chunks_offset = 1 + 2 * n_levels
        for width, size in read(1, 2 * n_levels).reshape(n_levels, 2).tolist():
            bitmap_offset = chunks_offset + _groups(size, 64 // width)
            ranks_offset = bitmap_offset + _groups(size, 64)
            self._levels.append(
                _Level(width, size, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + _groups(size, 64 * _RANK_WORDS)

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, place: int) -> int:
        """Decode the value at index ``place``, reading at most ten words per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            word_idx, lane = divmod(place, 64 // level.width)
            chunks = int(self._read(level.chunks_at + word_idx, 1)[0])
            value |= (chunks >> lane * level.width) % 2**level.width << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(place, 64 * _RANK_WORDS)
            words = self._read(level.bitmap_at + block * _RANK_WORDS, bit // 64 + 1)
            bitmap = int.from_bytes(words.tobytes(), "little")
            if not bitmap >> bit & 1:
                break
            place = (
                int(self._read(level.ranks_at + block, 1)[0])
                + (bitmap % 2**bit).bit_count()
            )
            shift += level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all values."""
        high_bits = None
        for level in reversed(self._levels):
            words = self._read(level.chunks_at, level.bitmap_at - level.chunks_at)
            values = _unpack_bits(words, level.width)[: level.size]
            if high_bits is not None:
                bitmap = self._read(level.bitmap_at, level.ranks_at - level.bitmap_at)
                has_next = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(
                    bool
                )
                values[np.flatnonzero(has_next)] |= high_bits << np.uint32(level.width)
            high_bits = values
        return high_bits


def _groups(size: int, group_size: int) -> int:
    return -(-size // group_size)


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    n_lanes = 64 // width
    words = np.zeros(_groups(len(chunks), n_lanes), WORD_DTYPE)
    for lane in range(n_lanes):
        lane_chunks = chunks[lane::n_lanes].astype(WORD_DTYPE)
        words[: len(lane_chunks)] |= lane_chunks << np.uint64(lane * width)
    return words


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    n_lanes = 64 // width
    chunks = np.empty(len(words) * n_lanes, "<u4")
    for lane in range(n_lanes):
        chunks[lane::n_lanes] = words >> np.uint64(lane * width) & np.uint64(
            2**width - 1
        )
    return chunks
