"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """From Arrow lists without null elements. A null list gives an empty row."""
        lengths = lists.value_lengths().fill_null(0)
        return cls.of_lengths(lists.flatten().to_numpy(), lengths.to_numpy())

    @classmethod
    def concat(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """For each value, the row that it is in."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - offsets[:-1], lengths)
        places += np.arange(len(places))
        return RaggedArray(self.values[places], offsets)

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value by the whole row of ``table`` that has that number."""
        taken = table.take(self.values)
        return RaggedArray(taken.values, taken.offsets[self.offsets])

    def ended_with(self, value: int) -> RaggedArray:
        """The rows with ``value`` appended to each."""
        return RaggedArray.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self, dtype: type) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self._arrow_offsets(1), self.values.astype(dtype)
        )

    def to_binary(self) -> pa.BinaryArray:
        """The raw bytes of each row."""
        offsets = self._arrow_offsets(self.values.itemsize).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def _arrow_offsets(self, scale: int) -> pa.Int32Array:
        return pa.array(self.offsets * scale).cast(pa.int32())


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each string of an Arrow array without nulls. They are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value, and for each that differs from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def bounded_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` add up to at most ``most``; a larger row goes alone."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        )
        yield slice(first, end)
        first = end
