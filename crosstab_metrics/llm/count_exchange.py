"""Aggregate per-block key counts into exact corpus-wide totals and return them to each block.

A block sends its distinct keys and their counts to the shards that own them, in one compressed
message per shard. Each shard sums the counts and responds with the totals for each message's keys.

If every block wrote to every shard, the message count would be quadratic in the corpus size.
Instead, a shard id is treated as base-``fan_out`` digits, and each hop sets one digit to match the
key's hash. Intermediate shards aggregate their input, forward it as a block would, and relay the
responses back. No task exchanges data with more than a few thousand others, even for a hot key
that appears in every block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from crosstab_metrics.llm.arrays import RaggedArray, hash_uint64, run_start_mask
from crosstab_metrics.llm.rows import MAX_TASKS
from crosstab_metrics.sources.scratch import materialize

MESSAGE_SCHEMA = "shard long, sender long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asked_by long, shard long, counts binary"


@dataclass(frozen=True)
class CountExchange:
    """A multi-hop count aggregation over ``fan_out ** hops`` shards.

    Keys are 64-bit integers in ascending order. Count arrays have one row per kind of count.
    """

    fan_out: int
    hops: int

    @classmethod
    def over(cls, min_shards: int, max_fan_out: int) -> CountExchange:
        """Build an exchange over at least ``min_shards``, in the fewest hops ``max_fan_out`` allows."""
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2")
        hops = 1
        while max_fan_out**hops < min_shards:
            hops += 1
        return cls(min(math.ceil(min_shards ** (1 / hops)), max_fan_out), hops)

    def messages(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Build the per-shard count messages sent by a block, or by a shard after the first hop."""
        origin = sender if hop else int(hash_uint64(np.array([sender], np.uint64))[0])
        origin = origin % self.fan_out**self.hops
        stride = self.fan_out**hop
        digits, key_indices = self._by_digit(keys, hop)
        key_deltas = (
            np.diff(keys[indices], prepend=np.uint64(0)) for indices in key_indices
        )
        return pa.record_batch(
            {
                "shard": origin + (digits - origin // stride % self.fan_out) * stride,
                "sender": np.full(len(digits), sender),
                "keys": [_compress(deltas) for deltas in key_deltas],
                "counts": [
                    _compress(counts[:, indices].ravel()) for indices in key_indices
                ],
            }
        )

    def answers(self, messages: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per message, with the message's sender in ``asked_by``."""

        def aggregate_counts(received: pa.Table) -> pa.Table:
            merged = _ShardCounts(received)
            return merged.answers(merged.counts)

        def forward_counts(received: pa.Table) -> pa.Table:
            merged = _ShardCounts(received)
            shard = received["shard"][0].as_py()
            order = np.argsort(merged.keys)
            outgoing = self.messages(
                shard, merged.keys[order], merged.counts[:, order], hop + 1
            )
            return pa.Table.from_batches([outgoing])

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            merged = _ShardCounts(received)
            order = np.argsort(merged.keys)
            totals = np.empty_like(merged.counts)
            totals[:, order] = self.totals(
                merged.keys[order], responses, len(totals), hop + 1
            )
            return merged.answers(totals)

        if hop == self.hops - 1:
            return self._grouped(messages, "shard").applyInArrow(
                aggregate_counts, _RESPONSE_SCHEMA
            )
        by_shard = self._grouped(materialize(messages, "counts"), "shard")
        next_hop_responses = self.answers(
            by_shard.applyInArrow(forward_counts, MESSAGE_SCHEMA), hop + 1
        )
        return by_shard.cogroup(
            self._grouped(next_hop_responses, "asked_by")
        ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)

    def totals(
        self, keys: np.ndarray, responses: pa.Table, kinds: int, hop: int = 0
    ) -> np.ndarray:
        """Decode the totals for one sender's ``keys`` from all the ``responses`` it received."""
        totals = np.empty((kinds, len(keys)))
        payloads = responses.sort_by("shard")["counts"].to_pylist()
        for indices, payload in zip(
            self._by_digit(keys, hop)[1], payloads, strict=True
        ):
            totals[:, indices] = _decompress(payload).reshape(kinds, -1)
        return totals

    def _by_digit(self, keys: np.ndarray, hop: int) -> tuple[np.ndarray, RaggedArray]:
        """Group keys by this hop's hash digit; return the distinct digits and their key indices."""
        digits = (
            hash_uint64(keys) // np.uint64(self.fan_out**hop) % np.uint64(self.fan_out)
        )
        digits = digits.astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(digits, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(digits[order]))
        distinct_digits = digits[order[group_starts]].astype(np.int64)
        return distinct_digits, RaggedArray(order, np.append(group_starts, len(order)))

    def _grouped(self, df: DataFrame, shard_column: str) -> GroupedData:
        return df.repartition(
            min(self.fan_out**self.hops, MAX_TASKS), shard_column
        ).groupBy(shard_column)


class _ShardCounts:
    """One shard's messages, aggregated into distinct, unsorted ``keys`` and summed ``counts``."""

    def __init__(self, received: pa.Table):
        self._received = received
        message_keys = [
            np.cumsum(_decompress(deltas), dtype=np.uint64)
            for deltas in received["keys"].to_pylist()
        ]
        sizes = [len(keys) for keys in message_keys]
        encoded = pa.array(np.concatenate(message_keys)).dictionary_encode()
        self._slots = RaggedArray.of_lengths(encoded.indices.to_numpy(), sizes)
        sized_payloads = zip(received["counts"].to_pylist(), sizes)
        counts_by_kind = np.hstack(
            [_decompress(payload).reshape(-1, size) for payload, size in sized_payloads]
        )
        self.keys = encoded.dictionary.to_numpy()
        self.counts = np.array(
            [np.bincount(self._slots.values, counts) for counts in counts_by_kind],
            np.int64,
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response per message, containing the ``totals`` for its keys."""
        counts = [_compress(totals[:, indices].ravel()) for indices in self._slots]
        senders = self._received["sender"]
        shard = self._received["shard"]
        return pa.table({"asked_by": senders, "shard": shard, "counts": counts})


def _compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance for a much better ratio."""
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{payload[0]}").ravel()
