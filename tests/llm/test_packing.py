from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstab_metrics.llm import tables
from crosstab_metrics.llm.packing import (
    Bin,
    best_fit_decreasing,
    pack_documents,
    training_costs,
)
from crosstab_metrics.llm.queries import packed_sequences
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    make_edge_case_documents_df,
    read_sample_table,
)

# A capacity of 10 has the lowest cost per token.
COSTS = {4: 6, 10: 10, 16: 20}


def assert_documents_intact(
    sequences: list[tuple], ids, texts, max_seq_length: int
) -> None:
    """Assert that each token is packed once and only documents over ``max_seq_length`` are split."""
    chunk_counts = Counter()
    for _, capacity, n_tokens, doc_ids, starts, lengths, tokens in sequences:
        assert sum(lengths) == len(tokens) == n_tokens <= capacity
        for doc_id, start, length, end in zip(
            doc_ids, starts, lengths, accumulate(lengths)
        ):
            chunk_counts[doc_id, start, *tokens[end - length : end]] += 1
    assert chunk_counts == Counter(
        (doc_id, start, *[*tokens, 0][start : start + max_seq_length])
        for doc_id, tokens in zip(ids, reference_token_ids(texts))
        for start in range(0, len(tokens) + 1, max_seq_length)
    )
    assert len({row[0] for row in sequences}) == len(sequences)


def test_best_fit_opens_cheapest_bins_and_shrinks_them_after_packing():
    assert best_fit_decreasing([3, 12, 7, 4, 6, 2, 2, 2], COSTS) == [
        Bin(16, [1, 3]),
        Bin(10, [2, 0]),
        Bin(10, [4, 5, 6]),
        Bin(4, [7]),
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [b for b in bins if b["room"] >= size]
        if not candidate_bins:
            bins.append({"room": 10 if size <= 10 else 16, "sizes": []})
        best_bin = min(candidate_bins or bins[-1:], key=lambda b: b["room"])
        best_bin["room"] -= size
        best_bin["sizes"].append(size)
    expected = [
        (min(c for c in COSTS if c >= sum(b["sizes"])), b["sizes"]) for b in bins
    ]
    assert [
        (b.capacity, [sizes[i] for i in b.items])
        for b in best_fit_decreasing(sizes, COSTS)
    ] == expected


def test_packs_sample_corpus_intact_with_little_padding(spark, data_root):
    documents = read_sample_table(data_root, "documents")
    sequences = collect_rows(packed_sequences(spark, f"{data_root}/sf0.01"))
    assert_documents_intact(sequences, documents.doc_id, documents.text, 8192)
    assert sum(row[2] for row in sequences) > 0.99 * sum(row[1] for row in sequences)
    costs = training_costs()
    fixed_length_cost = sum(row[2] for row in sequences) / 8192 * costs[8192]
    assert sum(costs[row[1]] for row in sequences) < fixed_length_cost


def test_groups_are_independent_of_partitioning(spark, data_root):
    documents_df = tables.documents(spark, f"{data_root}/sf0.001")
    input_dfs = (documents_df, documents_df.repartition(3))
    assert_rows_equal(*(pack_documents(df, group_bytes=100_000) for df in input_dfs))


def test_packs_all_edge_case_rows(spark):
    ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    sequences = collect_rows(
        pack_documents(make_edge_case_documents_df(spark), {64: 80, 512: 512})
    )
    assert_documents_intact(sequences, ids, texts, 512)


def test_distributes_duplicate_rows_across_groups(spark):
    duplicates_df = make_df(
        spark, [(1, "again and again")] * 2000, "doc_id int, text string"
    ).coalesce(2)
    sequences = collect_rows(pack_documents(duplicates_df, COSTS, group_bytes=20_000))
    assert_documents_intact(sequences, [1] * 2000, ["again and again"] * 2000, 16)
    assert max(Counter(row[0] >> 32 for row in sequences).values()) < 0.3 * len(
        sequences
    )


def test_distributes_duplicates_when_task_exceeds_row_tracking_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("crosstab_metrics.llm.packing._ROWS_REMEMBERED", 20)
    ids = [n if n % 3 else -1 for n in range(3000)]
    texts = ["again and again"] * 3000
    documents_df = make_df(spark, zip(ids, texts), "doc_id int, text string").coalesce(
        1
    )
    sequences = collect_rows(pack_documents(documents_df, COSTS, group_bytes=20_000))
    assert_documents_intact(sequences, ids, texts, 16)
    duplicates_per_group = Counter(
        row[0] >> 32 for row in sequences for doc_id in row[3] if doc_id == -1
    )
    assert max(duplicates_per_group.values()) < 200


def test_handles_empty_input_and_rejects_empty_capacities(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), {})
