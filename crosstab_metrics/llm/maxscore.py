"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Documents and queries are sparse vectors: ``terms`` with signed integer ``weights``. Documents are
hash-partitioned into shards of bounded size, and queries into blocks. Each (block, shard) pair is
searched independently using the shard's inverted index, and the per-shard results are then merged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray, run_start_mask
from crosstab_metrics.llm.rows import MAX_TASKS, get_shuffle_partitions

_HIT_SCHEMA = "query_id long, id long, score long"

# Store a term's postings as a dense array if it occurs in at least 1/N of the shard's documents.
_DENSE_THRESHOLD_DIVISOR = 4


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Quantize dense vectors to ``id``, ``terms`` and ``weights``, using floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.where(is_finite).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, idx: idx).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    *,
    skip_same_id: bool = False,
    shard_postings: int = 2_000_000,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id, rank, id, score``.

    Both inputs need ``id``, ``terms`` and ``weights`` columns; others are ignored. Ties are broken
    by id, and a document that shares no terms with a query scores 0. A shard holds at most about
    ``shard_postings`` weights, and a query block about ``block_terms``. Both are replicated to every
    task that needs them, so equal sizes minimize shuffle volume for a given amount of work per task.

    Rows with a null anywhere in those columns, or with mismatched array lengths, are dropped.
    Weights of duplicate terms are summed. For duplicate ids, the highest score is kept. If either
    input is empty, so is the result. The job fails if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    documents = _filter_valid_vectors(documents)
    min_splits = math.ceil(math.sqrt(get_shuffle_partitions(documents.sparkSession)))
    n_blocks = max(min_splits, math.ceil(_postings(queries) / block_terms))
    n_shards = max(min_splits, math.ceil(_postings(documents) / shard_postings))

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), F.lit(n_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.expr(f"sequence(0L, {n_replicas - 1}L)"))
        )
        partitioned_df = replicated_df.repartition(
            min(n_blocks * n_shards, MAX_TASKS), "block", "shard"
        )
        return partitioned_df.groupBy("block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            index = ShardIndex(SparseVectors.of(shard))
            query_vectors = SparseVectors.of(block)
            for query_id, terms, weights in zip(*query_vectors):
                ids, scores = index.search(
                    terms, weights, k, query_id if skip_same_id else None
                )
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), ["query_id", "id", "score"])

    cogrouped = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).cogroup(partition_and_replicate(documents, "shard", n_shards, "block", n_blocks))
    hits_df = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA).repartition("query_id")
    deduplicated_df = hits_df.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return deduplicated_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


class SparseVectors(NamedTuple):
    """Sparse vectors in ascending order of id, each with distinct terms."""

    ids: np.ndarray
    terms: RaggedArray
    weights: RaggedArray

    @classmethod
    def of(cls, table: pa.Table) -> SparseVectors:
        table = table.sort_by("id")
        terms, weights = (
            RaggedArray.of_lists(table[name].combine_chunks())
            for name in ("terms", "weights")
        )
        row_indices = terms.row_numbers()
        order = np.lexsort((terms.values, row_indices))
        run_starts = np.flatnonzero(
            run_start_mask(terms.values[order]) | run_start_mask(row_indices)
        )
        offsets = np.searchsorted(run_starts, terms.offsets)
        return cls(
            table["id"].to_numpy(),
            RaggedArray(terms.values[order][run_starts], offsets),
            RaggedArray(np.add.reduceat(weights.values[order], run_starts), offsets),
        )


class _Postings(NamedTuple):
    """One term's posting list: sorted ``rows`` and their ``weights``. Dense if ``rows`` is None."""

    rows: np.ndarray | None
    weights: np.ndarray

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        if self.rows is None:
            scores += query_weight * self.weights
        else:
            scores[self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class ShardIndex:
    """Inverted index for one shard, with lower and upper bounds on each term's weight."""

    def __init__(self, documents: SparseVectors):
        self._ids = documents.ids
        self._spare_rows = len(self._ids) - np.count_nonzero(run_start_mask(self._ids))
        order = np.argsort(documents.terms.values, kind="stable")
        terms = documents.terms.values[order]
        weights = documents.weights.values[order]
        term_starts = np.flatnonzero(run_start_mask(terms))
        offsets = np.append(term_starts, len(terms))
        rows = RaggedArray(
            documents.terms.row_numbers()[order].astype(np.intp), offsets
        )
        self._terms = terms[term_starts]
        self._postings = list(map(self._stored, rows, RaggedArray(weights, offsets)))
        self._lowest = np.minimum.reduceat(weights, term_starts).clip(max=0)
        self._highest = np.maximum.reduceat(weights, term_starts).clip(min=0)

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents, by descending score."""
        # Over-fetch so that k ids remain after deduplicating and dropping the excluded id.
        n_candidates = min(
            k + self._spare_rows + (excluded_id is not None), len(self._ids)
        )
        rows, scores = self._competitive_rows(
            *self._by_bound(terms, weights), n_candidates
        )
        order = np.argsort(-scores, kind="stable")
        ids = self._ids[rows[order]]
        scores = scores[order]
        first_indices = np.sort(np.unique(ids, return_index=True)[1])
        top_indices = first_indices[ids[first_indices] != excluded_id][:k]
        return ids[top_indices], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, list[int]]:
        """Return the query's (weight, postings) pairs, sorted by descending score upper bound.

        Also returns the suffix sums of those bounds, with a trailing 0.
        """
        term_indices = np.searchsorted(self._terms, terms)
        is_active = (term_indices < np.searchsorted(self._terms, terms, "right")) & (
            weights != 0
        )
        term_indices, weights = term_indices[is_active], weights[is_active]
        weight_bounds = np.stack(
            [self._lowest[term_indices], self._highest[term_indices]]
        )
        if np.abs(weight_bounds * weights.astype(float)).max(axis=0).sum() >= 2**62:
            raise OverflowError("The weights are too large for 64-bit scores")
        upper_bounds = (weight_bounds * weights).max(axis=0)
        order = np.argsort(-upper_bounds)
        posting_lists = [self._postings[idx] for idx in term_indices[order].tolist()]
        suffix_bounds = np.cumsum(upper_bounds[order][::-1])[::-1]
        return list(zip(weights[order].tolist(), posting_lists)), [
            *suffix_bounds.tolist(),
            0,
        ]

    def _competitive_rows(
        self,
        terms: list[tuple[int, _Postings]],
        suffix_bounds: list[int],
        n_candidates: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows and their exact scores, including the top ``n_candidates`` and all ties."""
        scores = np.zeros(len(self._ids), np.int64)
        term_idx = 0

        # Score the highest-impact terms, then fully score the top rows to set the pruning threshold.
        while 2 * suffix_bounds[term_idx] > suffix_bounds[0]:
            terms[term_idx][1].traverse(terms[term_idx][0], scores)
            term_idx += 1
        top_rows = np.argpartition(scores, -n_candidates)[-n_candidates:]
        remaining_scores = sum(
            weight * postings.probe(top_rows) for weight, postings in terms[term_idx:]
        )
        threshold = int((scores[top_rows] + remaining_scores).min())

        # A term is essential if an unseen row could reach the threshold from it and later terms.
        while term_idx < len(terms) and suffix_bounds[term_idx] >= threshold:
            terms[term_idx][1].traverse(terms[term_idx][0], scores)
            term_idx += 1

        # Probe non-essential terms only for rows that can still reach the threshold.
        rows = np.flatnonzero(scores >= threshold - suffix_bounds[term_idx])
        scores = scores[rows]
        for (weight, postings), remaining_bound in zip(
            terms[term_idx:], suffix_bounds[term_idx + 1 :]
        ):
            scores += weight * postings.probe(rows)
            competitive = (scores >= threshold - remaining_bound).nonzero()
            rows = rows[competitive]
            scores = scores[competitive]
        return rows, scores

    def _stored(self, rows: np.ndarray, weights: np.ndarray) -> _Postings:
        if _DENSE_THRESHOLD_DIVISOR * len(rows) < len(self._ids):
            return _Postings(rows, weights)
        dense = np.zeros(len(self._ids), np.int64)
        dense[rows] = weights
        return _Postings(None, dense)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def has_no_nulls(name: str) -> Column:
        return F.forall(name, lambda value: value.isNotNull())

    typed_df = vectors.select(
        F.col("id").cast("long").alias("id"),
        *(F.col(name).cast("array<long>").alias(name) for name in ("terms", "weights")),
    )
    lengths_match = F.array_size("terms") == F.array_size("weights")
    return typed_df.where(
        F.col("id").isNotNull()
        & lengths_match
        & has_no_nulls("terms")
        & has_no_nulls("weights")
    )


def _postings(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.array_size("terms") + F.lit(1))).first()[0] or 0
