from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from crosstab_metrics.llm.count_exchange import CountExchange


@pytest.mark.parametrize(
    ("shards", "expected"),
    [
        (1, (1, 1)),
        (4096, (4096, 1)),
        (4097, (65, 2)),
        (10**7, (3163, 2)),
        (2**36, (4096, 3)),
    ],
)
def test_uses_minimum_hops_to_reach_all_shards(shards, expected):
    assert CountExchange.over(shards, 4096) == CountExchange(*expected)


@pytest.mark.parametrize("exchange", [CountExchange(9, 1), CountExchange(3, 3)])
def test_each_block_receives_global_counts_for_its_keys(spark, exchange):
    rng = np.random.default_rng(5)
    keys = np.append(np.arange(299, dtype=np.uint64), np.uint64(2**64 - 1))
    key_mask = rng.random((40, 300)) < np.linspace(0, 0.5, 40)[:, None]
    key_mask[:, -1] = True
    counts = rng.integers(0, 70_000, (40, 2, 300)) * key_mask[:, None]
    messages = [
        exchange.messages(n << 32, keys[key_mask[n]], counts[n][:, key_mask[n]])
        for n in range(40)
    ]

    responses = exchange.answers(
        spark.createDataFrame(pa.Table.from_batches(messages))
    ).toArrow()
    for n in range(40):
        totals = exchange.totals(
            keys[key_mask[n]], responses.filter(pc.field("asked_by") == n << 32), 2
        )
        assert totals.tolist() == counts.sum(axis=0)[:, key_mask[n]].tolist()


def test_hot_key_is_distributed_across_shards():
    exchange = CountExchange(20, 2)
    key = np.array([7], np.uint64)
    count = np.array([[1]])
    messages_per_shard = Counter(
        exchange.messages(n << 32, key, count)["shard"][0] for n in range(800)
    )
    assert len(messages_per_shard) == 20 and max(messages_per_shard.values()) < 80
