"""Pack documents into training sequences of several allowed lengths to reduce padding.

Uses best-fit decreasing with variable bin sizes and costs (Crainic et al., 2011). A document is
split only if it exceeds the maximum sequence length. Chunks are hash-partitioned into bounded-size
groups in the job's only shuffle, and each group is packed independently. With thousands of chunks
per group, the efficiency loss relative to global packing is negligible.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray, bounded_slices, utf8_bytes
from crosstab_metrics.llm.rows import MAX_TASKS
from crosstab_metrics.llm.tasks import (
    SLICE_BYTES,
    BroadcastModel,
    batch_by_size,
    select_id_and_text,
    map_texts,
)
from crosstab_metrics.llm.tokenizing import TokenEncoder

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Maximum distinct rows tracked per task. Above this, the least frequent half is evicted.
_ROWS_REMEMBERED = 100_000

_PIECE_SCHEMA = "doc_id long, start long, copy long, tokens binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, starts array<long>, "
    "lengths array<int>, token_ids array<int>"
)


class Bin(NamedTuple):
    capacity: int
    items: list[int]


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    crossover_length: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    Every sequence has a fixed ``overhead``, and attention adds a quadratic term that equals the
    linear term at ``crossover_length``.
    """
    return {
        length: overhead + length + length**2 / crossover_length for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    tokenizer: str | None = None,
    eos_id: int = 0,
    group_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Pack documents into sequences, one per row, with every input token appearing exactly once.

    ``costs`` maps each allowed sequence length to its cost; see ``training_costs``. Each packing
    group covers about ``group_bytes`` of text. Output rows have a ``sequence_id``, a ``capacity``,
    and ``n_tokens`` unpadded ``token_ids``. The parallel arrays ``doc_ids``, ``starts`` and
    ``lengths`` give each chunk's source document and token range.

    ``eos_id`` is appended to every text, so a null or empty text uses one token. Rows with a null
    or duplicate id are packed normally. Equal-length chunks are ordered by id. Unless there are
    duplicate rows, the result is independent of input order and partitioning. Other columns are
    ignored. Empty input produces no sequences.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Give at least one sequence length; lengths and costs must be positive"
        )
    local_encoder = TokenEncoder(tokenizer)
    encoder = BroadcastModel(documents.sparkSession, local_encoder)
    dtype = local_encoder.dtype

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for batch in batches:
            tokens = encoder.get().encode(batch["text"]).ended_with(eos_id)
            salts = _deterministic_salts(batch["doc_id"], tokens, row_counts)
            yield _split_into_pieces(batch["doc_id"], salts, tokens, max(costs))

    def pack_group(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = key[0].as_py() << 32
        # Pack heavily oversized groups in multiple batches.
        for buffered in batch_by_size(
            batches, lambda batch: batch["tokens"].nbytes, 8 * group_bytes
        ):
            for batch in _build_sequences(
                pa.concat_batches(buffered), costs, dtype, sequence_id
            ):
                sequence_id += len(batch)
                yield batch

    texts = select_id_and_text(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + F.lit(32))).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)
    group_id = F.pmod(
        F.xxhash64("doc_id", "start", "copy", "tokens"), F.lit(num_groups)
    )
    chunks = map_texts(texts, tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "group", group_id
    )
    partitioned = chunks.repartition(min(num_groups, MAX_TASKS), "group")
    return partitioned.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def best_fit_decreasing(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack items into bins. No value in ``sizes`` may exceed the largest capacity.

    In descending size order, assign each item to the open bin with the tightest fit, regardless of
    capacity. If none fits, open a large enough bin with the lowest cost per token. Finally, resize
    each bin to the cheapest capacity that fits its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bin_items: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = _smallest_fitting_capacity(sizes[item], by_unit_cost)
            bin_index = len(bin_items)
            bin_items.append([])
        bin_items[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return [
        Bin(
            _smallest_fitting_capacity(sum(sizes[item] for item in items), by_cost),
            items,
        )
        for items in bin_items
    ]


def _smallest_fitting_capacity(size: int, capacities: Sequence[int]) -> int:
    return next(capacity for capacity in capacities if capacity >= size)


def _deterministic_salts(
    doc_ids: pa.Array, tokens: RaggedArray, row_counts: Counter
) -> np.ndarray:
    """Salt duplicates to avoid skew: 0 for a row's first occurrence in a task, then distinct values.

    Unlike random salts, these are reproducible when a task is retried.
    """
    partition_offset = TaskContext.get().partitionId() << 32
    salts = []
    for row_key in zip(doc_ids.to_pylist(), map(zlib.crc32, tokens)):
        salts.append(
            partition_offset + row_counts[row_key] if row_counts[row_key] else 0
        )
        row_counts[row_key] += 1
        if len(row_counts) > _ROWS_REMEMBERED:
            for evicted_key, _ in row_counts.most_common()[_ROWS_REMEMBERED // 2 :]:
                del row_counts[evicted_key]
    return np.array(salts, np.int64)


def _split_into_pieces(
    doc_ids: pa.Array, salts: np.ndarray, tokens: RaggedArray, max_length: int
) -> pa.RecordBatch:
    counts = -(-tokens.lengths // max_length)
    row_indices = np.repeat(np.arange(len(tokens)), counts)
    starts = (
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices]
    ) * max_length
    chunks = RaggedArray(
        tokens.values,
        np.append(tokens.offsets[row_indices] + starts, len(tokens.values)),
    )
    columns = [
        doc_ids.take(row_indices),
        starts,
        salts[row_indices],
        chunks.to_binary(),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "copy", "tokens"])


def _build_sequences(
    chunks: pa.RecordBatch, costs: Mapping[int, float], dtype: np.dtype, first_id: int
) -> Iterator[pa.RecordBatch]:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "tokens")]
    )
    sizes = pc.binary_length(chunks["tokens"]).to_numpy() // dtype.itemsize
    bins = best_fit_decreasing(sizes.tolist(), costs)
    capacities = np.array([packed.capacity for packed in bins], np.int32)
    for bin_slice in bounded_slices(capacities, SLICE_BYTES // 4):
        bin_items = RaggedArray.of_lists(
            pa.array([packed.items for packed in bins[bin_slice]])
        )
        packed_chunks = chunks.take(bin_items.values)
        lengths = sizes[bin_items.values].astype(np.int32)
        token_counts = np.add.reduceat(lengths, bin_items.offsets[:-1], dtype=np.int32)
        tokens = RaggedArray.of_lengths(
            utf8_bytes(packed_chunks["tokens"]).values.view(dtype), token_counts
        )
        yield pa.record_batch(
            {
                "sequence_id": first_id + np.arange(bin_slice.start, bin_slice.stop),
                "capacity": capacities[bin_slice],
                "n_tokens": token_counts,
                "doc_ids": pa.ListArray.from_arrays(
                    bin_items.offsets, packed_chunks["doc_id"]
                ),
                "starts": pa.ListArray.from_arrays(
                    bin_items.offsets, packed_chunks["start"]
                ),
                "lengths": pa.ListArray.from_arrays(bin_items.offsets, lengths),
                "token_ids": tokens.to_lists(np.int32),
            }
        )
