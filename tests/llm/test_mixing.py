from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from crosstab_metrics.llm.mixing import MixConfig, capped_targets, mix_sources
from crosstab_metrics.llm.queries import source_mix
from crosstab_metrics.llm.sampling import permute, shard_counts
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_table,
    split_on_whitespace,
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 64, 1000])
def test_permutations_are_bijective_and_depend_on_key(size):
    def get_permutation(key: int) -> list[int]:
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(get_permutation(1)) == sorted(get_permutation(2)) == list(range(size))
    assert size < 10 or get_permutation(1) not in (
        get_permutation(2),
        list(range(size)),
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 0, 30_000, 10_000, 3])
    offsets, counts = map(
        np.array, zip(*(shard_counts(quotas, 100, n, 7) for n in range(1001)))
    )
    assert counts.sum(axis=1).tolist() == [100] * 1000 + [3] and counts.min() >= 0
    assert (counts.sum(axis=0) == quotas).all() and (
        counts.cumsum(axis=0) - counts == offsets
    ).all()
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.15)


def test_redistributes_excess_budget_from_capped_sources():
    assert capped_targets([10, 30, 160, 0], [5, 2, 1, 5], 1.5, 2) == [20, 60, 220, 0]
    assert capped_targets([100, 100, 100], [3, 1, 0], 0.4, 2) == [90, 30, 0]
    assert capped_targets([10, 90], [1, 0], 1, 2) == [20, 0]


def test_blocks_documents_and_usage_are_consistent(spark):
    texts = [
        " \n".join(f"{n}:{position}" for position in range(n % 23)) for n in range(300)
    ]
    rows = [
        (n, text, [None, "small", *["hot"] * 4][n % 6]) for n, text in enumerate(texts)
    ]
    documents_df = make_df(spark, rows, "doc_id long, text string, source string")
    weights = {"hot": 2, "small": 1, None: 9}
    config = MixConfig(budget=1.0, max_epochs=2, block_words=16, shard_blocks=10)
    mix = mix_sources(documents_df, weights, config)

    usage = mix.usage().toPandas().fillna({"source": "none"})
    source_stats = usage.groupby("source").agg(
        {"taken": "sum", "target": "max", "source_size": "max"}
    )
    assert (source_stats.taken == source_stats.target.round()).all()
    assert source_stats.taken["none"] == 2 * source_stats.source_size["none"]
    assert source_stats.target["hot"] == pytest.approx(2 * source_stats.target["small"])

    blocks = collect_rows(mix.blocks())
    assert sorted(shard * 10 + slot for shard, slot, *_ in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block[-1]) != 16 for block in blocks) <= 5
    word_counts = Counter(word for block in blocks for word in block[-1])
    assert (
        Counter(
            w
            for row in collect_rows(mix.documents())
            for w in split_on_whitespace(row[1])
        )
        == word_counts
    )
    words_per_document = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_document == Counter(dict(zip(usage.doc_id, usage.taken)))
    for source, expected_counts in {"hot": {0, 1}, "small": {1, 2}, None: {2}}.items():
        assert {
            word_counts[w]
            for row in rows
            if row[2] == source
            for w in split_on_whitespace(row[1])
        } == expected_counts


def test_mix_is_independent_of_partitioning(spark, request):
    documents_df = make_documents_df(spark, ["word " * (n % 50) for n in range(200)])
    config = MixConfig(budget=0.5, block_words=32, shard_blocks=8)
    expected = collect_rows(mix_sources(documents_df, {"web": 1}, config).segments)
    request.getfixturevalue("tiny_limits")
    assert_rows_equal(
        mix_sources(documents_df.repartition(5), {"web": 1}, config).segments, expected
    )


def test_sample_corpus_meets_source_targets(spark, data_root):
    usage = source_mix(spark, f"{data_root}/sf0.01").toPandas().sort_values("doc_id")
    documents = read_sample_table(data_root, "documents").sort_values("doc_id")
    assert usage["size"].tolist() == [
        len(split_on_whitespace(text)) for text in documents.text
    ]
    source_stats = usage.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_stats.taken - source_stats.target).abs().max() <= 0.5
    assert source_stats.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    assert (usage.taken <= 2 * usage["size"]).all()


def test_preserves_text_and_columns_for_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    mixed_df = mix_sources(
        edge_case_df, lambda sources: [1] * len(sources), MixConfig(budget=2)
    ).documents()
    eligible_df = edge_case_df.distinct().where(edge_case_df.doc_id.isin(-2, 9, 2**40))
    assert mixed_df.columns == edge_case_df.columns
    assert_rows_equal(mixed_df, eligible_df.union(eligible_df))


def test_handles_empty_input(spark):
    mix = mix_sources(make_documents_df(spark, []), {})
    assert (
        mix.usage().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )
