from __future__ import annotations

from math import inf, nan
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosstab_metrics.llm import maxscore
from crosstab_metrics.llm.maxscore import (
    ShardIndex,
    SparseVectors,
    quantize_vectors,
    top_k,
)
from tests.helpers import assert_rows_equal, make_df

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"
vectors = st.dictionaries(st.integers(0, 12), st.integers(-4, 6), max_size=6)


def make_vector_row(vector_id: int, vector: dict) -> tuple:
    return vector_id, list(vector), list(vector.values())


def build_shard_index(documents: list[tuple[int, dict]]) -> ShardIndex:
    ids, *array_columns = zip(*(make_vector_row(*document) for document in documents))
    columns = [
        pa.array(ids),
        *(pa.array(values, pa.list_(pa.int64())) for values in array_columns),
    ]
    return ShardIndex(SparseVectors.of(pa.table(columns, ["id", "terms", "weights"])))


def search_index(
    index: ShardIndex, query: dict, k: int, excluded_id=None
) -> list[tuple]:
    terms, weights = (
        np.array(values, np.int64) for values in make_vector_row(0, query)[1:]
    )
    return list(zip(*index.search(terms, weights, k, excluded_id)))


def brute_force_top_k(query: dict, documents, k: int, excluded_id=None) -> list[tuple]:
    best_scores = {}
    for doc_id, vector in documents:
        score = sum(weight * vector.get(term, 0) for term, weight in query.items())
        best_scores[doc_id] = max(score, best_scores.get(doc_id, score))
    best_scores.pop(excluded_id, None)
    return sorted(best_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    vectors,
    st.lists(st.tuples(st.integers(0, 40), vectors), min_size=1),
    st.integers(1, 6),
)
def test_shard_search_is_exact_with_ties_negative_weights_and_duplicate_ids(
    query, documents, k
):
    for excluded_id in (None, documents[0][0]):
        expected = brute_force_top_k(query, documents, k, excluded_id)
        assert (
            search_index(build_shard_index(documents), query, k, excluded_id)
            == expected
        )


def test_frequent_low_weight_term_is_probed_without_traversing_postings(monkeypatch):
    documents = [
        (n, {0: 1 + n % 3} | ({1: 50 + n} if n % 100 == 0 else {})) for n in range(2000)
    ]
    original_traverse = maxscore._Postings.traverse
    traversed_lengths = []

    def record_traversal(postings, factor, scores):
        traversed_lengths.append(len(postings.weights))
        original_traverse(postings, factor, scores)

    monkeypatch.setattr(maxscore._Postings, "traverse", record_traversal)
    query = {0: 1, 1: 1}
    assert search_index(build_shard_index(documents), query, 5) == brute_force_top_k(
        query, documents, 5
    )
    assert traversed_lengths == [20]


def test_top_k_across_blocks_and_shards_matches_brute_force(spark):
    rng = Random(4)
    documents = [
        (n, {int(rng.paretovariate(0.7)): rng.randint(-3, 9) for _ in range(n % 7)})
        for n in range(400)
    ]
    vectors_df = make_df(
        spark,
        [make_vector_row(*document) for document in documents],
        SPARSE_VECTOR_SCHEMA,
    )
    result_df = top_k(
        vectors_df.where("id < 40"), vectors_df, 7, shard_postings=250, block_terms=30
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in documents[:40]
        for rank, hit in enumerate(brute_force_top_k(query, documents, 7), 1)
    ]
    assert_rows_equal(result_df, expected)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0] * 50_000),
    ]
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [nan]), (8, [-inf]), (None, [9.0])]
    dense_df = make_df(spark, valid_rows + invalid_rows, "key long, terms array<float>")
    vectors_df = quantize_vectors(dense_df, "key", "terms", 4).withColumns(
        {"shard": F.lit(1), "rank": F.lit(1)}
    )
    result_df = top_k(vectors_df.where("id = 1"), vectors_df, 20, skip_same_id=True)
    assert_rows_equal(result_df, [(1, 1, 2, 8), (1, 2, 3, 0), (1, 3, 4, -12)])


def test_sums_duplicate_terms_and_ignores_malformed_rows(spark):
    vectors_df = make_df(
        spark,
        [(1, [7, 3, 7], [1, 1, 2]), (2, [7], [1, 1]), (3, [None], [1])],
        SPARSE_VECTOR_SCHEMA,
    )
    assert_rows_equal(top_k(vectors_df, vectors_df, 2), [(1, 1, 1, 10)])
    assert (
        top_k(vectors_df.limit(0), vectors_df, 1).collect()
        == top_k(vectors_df, vectors_df.limit(0), 1).collect()
    )


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        search_index(build_shard_index([(1, {0: 2**40})]), {0: 2**40}, 1)
