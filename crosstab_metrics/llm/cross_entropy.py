"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the documents flagged as the target, and a
background model on all documents. So that they differ only in their training data, both use the
same vocabulary, order and smoothing, and the background counts are scaled to the size of the
target, as if they came from a sample of that size.

N-gram counts are exact, and the models exist only as shuffle data. Each block of documents sends
its distinct n-grams and their counts to hash-partitioned shards, which aggregate them and return
the global counts for that block's n-grams; see ``count_exchange``. Each n-gram is sent once per
block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import (
    RaggedArray,
    bounded_slices,
    deduplicate_sorted,
    run_start_mask,
)
from crosstab_metrics.llm.count_exchange import MESSAGE_SCHEMA, CountExchange
from crosstab_metrics.llm.rows import MAX_TASKS, get_shuffle_partitions
from crosstab_metrics.llm.tasks import (
    BroadcastModel,
    batch_by_size,
    select_id_and_text,
    map_texts,
)
from crosstab_metrics.llm.tokenizing import TokenEncoder
from crosstab_metrics.sources.scratch import materialize

_ID_BITS = 16
_TOKENS_PER_BLOCK = 1_500_000
_TOKENS_PER_SHARD = 3_000_000
_TOKENS_AT_ONCE = 30_000

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, in_target array<boolean>, "
    "tokens binary, all_tokens long, target_tokens long"
)
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    *,
    order: int = 3,
    prior: float = 50.0,
    tokenizer: str | None = None,
    fan_out: int = 4096,
) -> DataFrame:
    """Score each document by its cross-entropy difference between the two models.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``. Losses are
    in bits per token, and the score is ``target_loss - background_loss``. A lower score means the
    document is more similar to the rows where ``in_target`` is true.

    Each n-gram order is interpolated with the next lower order, weighted as ``prior`` pseudo-counts.
    Scoring is leave-one-out: a row's own n-grams are excluded from the counts, so it gains no
    advantage from being in the target. Each task sends counts to at most ``fan_out`` other tasks;
    this affects the query plan but not the scores.

    The end-of-text (EOS) token is counted, so null and empty texts are also scored. A null
    ``in_target`` is treated as false. Rows with null or duplicate ids are counted and scored
    normally. If there are no target rows, all scores are 0. Other columns are ignored. Empty input
    returns an empty result.
    """
    spark = documents.sparkSession
    encoder = TokenEncoder(tokenizer)
    if not 1 <= order <= 64 // _ID_BITS or encoder.vocabulary_size + 1 >= 2**_ID_BITS:
        raise ValueError(
            "An n-gram must fit in 64 bits: orders 1 to 4, and under 65,535 ids"
        )
    if prior <= 0:
        raise ValueError("The prior must be positive")

    flagged_df = select_id_and_text(
        documents, F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    blocks_df = materialize(_build_token_blocks(flagged_df, encoder), "token-blocks")
    sizes = blocks_df.agg(
        F.count("*"), F.sum("target_tokens"), F.sum("all_tokens")
    ).first()
    n_blocks, target_tokens, all_tokens = (size or 0 for size in sizes)
    n_shards = max(
        math.ceil(all_tokens / _TOKENS_PER_SHARD), get_shuffle_partitions(spark)
    )
    exchange = CountExchange.over(n_shards, fan_out)
    models = _NgramModels(
        order, prior, encoder.vocabulary_size, target_tokens, all_tokens, exchange
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return models.losses(block, responses)

    totals_df = exchange.answers(blocks_df.mapInArrow(models.count, MESSAGE_SCHEMA))
    n_partitions = min(max(1, n_blocks), MAX_TASKS)
    grouped_blocks = blocks_df.repartition(n_partitions, "block").groupBy("block")
    grouped_responses = totals_df.repartition(n_partitions, "asked_by").groupBy(
        "asked_by"
    )
    losses_df = grouped_blocks.cogroup(grouped_responses).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    return losses_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


def _build_token_blocks(
    flagged_df: DataFrame, local_encoder: TokenEncoder
) -> DataFrame:
    """Tokenize documents into blocks of a few megabytes, using the vocabulary size as the EOS id."""
    encoder = BroadcastModel(flagged_df.sparkSession, local_encoder)
    end_id = local_encoder.vocabulary_size

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (rows, encoder.get().encode(rows["text"]).ended_with(end_id))
            for rows in batches
        )
        blocks = batch_by_size(
            parts, lambda part: len(part[1].values), _TOKENS_PER_BLOCK
        )
        for block_idx, block in enumerate(blocks):
            rows, tokens = zip(*block)
            rows, tokens = pa.concat_batches(rows), RaggedArray.concat(tokens)
            in_target = rows["in_target"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId() << 32 | block_idx],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": [tokens.lengths],
                    "in_target": [in_target],
                    "tokens": [
                        zstandard.compress(tokens.values.astype("<u2").tobytes(), 7)
                    ],
                    "all_tokens": [len(tokens.values)],
                    "target_tokens": [tokens.lengths[in_target].sum()],
                }
            )

    return map_texts(flagged_df, encode_partition, _BLOCK_SCHEMA)


@dataclass(frozen=True)
class _NgramModels:
    """Parameters of both models, sent to tasks. Count arrays have two rows: target, background."""

    order: int
    prior: float
    end_id: int
    target_tokens: int
    all_tokens: int
    exchange: CountExchange

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield exchange messages containing each block's distinct n-grams and their counts."""
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens, in_target = _read_block(block)
            target_mask = np.repeat(in_target, tokens.lengths)
            counts_by_order = [
                _count_ngrams(ngrams, target_mask) for ngrams in self._ngrams(tokens)
            ]
            distinct, counts = (
                np.concatenate(parts, axis=-1) for parts in zip(*counts_by_order)
            )
            yield self.exchange.messages(block["block"][0].as_py(), distinct, counts)

    def losses(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the mean loss of each document in a block under both models."""
        tokens, in_target = _read_block(block)
        totals = self._totals(tokens, responses)
        ngram_indices, doc_counts = self._occurrences(tokens)
        models = [
            (in_target, self.target_tokens),
            (np.ones_like(in_target), self.all_tokens),
        ]
        losses = np.empty((2, len(tokens)))
        for rows in bounded_slices(tokens.lengths, _TOKENS_AT_ONCE):
            lengths = tokens.lengths[rows]
            token_slice = slice(*tokens.offsets[[rows.start, rows.stop]])
            for model_idx, (train_mask, corpus_size) in enumerate(models):
                held_out_counts = doc_counts[:, token_slice] * np.repeat(
                    train_mask[rows], lengths
                )
                counts = (
                    totals[model_idx][ngram_indices[:, token_slice]] - held_out_counts
                )
                train_sizes = corpus_size - train_mask[rows] * lengths
                scale = self.target_tokens / max(corpus_size, 1)
                losses[model_idx, rows] = self._mean_losses(
                    scale * counts, scale * train_sizes, lengths
                )
        columns = [block["doc_ids"][0].values, tokens.lengths, *losses]
        return pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss"]
        )

    def _mean_losses(
        self, ngram_counts: np.ndarray, train_sizes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute mean losses from n-gram counts (order by token) and per-document training sizes."""
        ends = np.cumsum(lengths)
        probs = 1 / (self.end_id + 1)
        context_counts = np.repeat(train_sizes, lengths)
        for counts in ngram_counts:
            probs = (counts + self.prior * probs) / (context_counts + self.prior)
            # Each n-gram is the context of the next token. The first token's context occurs once
            # per document, so its count equals that of the EOS token.
            context_counts = np.roll(counts, 1)
            context_counts[ends - lengths] = ngram_counts[0][ends - 1]
        return np.add.reduceat(-np.log2(probs), ends - lengths) / lengths

    def _earlier_ids(self, tokens: RaggedArray) -> Iterator[np.ndarray]:
        """Yield token ids plus one at lags 0, 1, 2, ..., left-padding each document with EOS."""
        ids = tokens.values.astype(np.uint16) + np.uint16(1)
        for _ in range(self.order):
            yield ids
            ids = np.roll(ids, 1)
            ids[tokens.offsets[:-1]] = self.end_id + 1

    def _ngrams(self, tokens: RaggedArray) -> Iterator[np.ndarray]:
        """Yield the bit-packed n-gram ending at each token, per order. Higher orders sort later."""
        ngrams = np.uint64(0)
        for lag, ids in enumerate(self._earlier_ids(tokens)):
            ngrams = ngrams | ids.astype(np.uint64) << np.uint64(lag * _ID_BITS)
            yield ngrams

    def _occurrences(self, tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each order and token, the n-gram's index among the block's distinct n-grams
        and its count within the token's document.
        """
        rows = tokens.row_numbers()
        ngram_indices, doc_counts = np.zeros((2, self.order, len(rows)), np.int32)
        sort_order, index_offset = np.arange(len(rows)), 0
        for lag, ids in enumerate(self._earlier_ids(tokens)):
            # One radix sort pass per order. It is stable, so equal n-grams stay in document order.
            sort_order = sort_order[np.argsort(ids[sort_order], kind="stable")]
            is_new_ngram = run_start_mask(ids[sort_order])
            if lag:
                is_new_ngram |= run_start_mask(ngram_indices[lag - 1][sort_order])
            run_starts = np.flatnonzero(is_new_ngram | run_start_mask(rows[sort_order]))
            run_lengths = np.diff(run_starts, append=len(rows))
            ngram_indices[lag][sort_order] = np.cumsum(is_new_ngram, dtype=np.int32) + (
                index_offset - 1
            )
            doc_counts[lag][sort_order] = np.repeat(
                run_lengths.astype(np.int32), run_lengths
            )
            index_offset += int(np.count_nonzero(is_new_ngram))
        return ngram_indices, doc_counts

    def _totals(self, tokens: RaggedArray, responses: pa.Table) -> np.ndarray:
        """Return the corpus counts of a block's distinct n-grams, sorted by n-gram."""
        distinct = np.concatenate(
            [deduplicate_sorted(ngrams) for ngrams in self._ngrams(tokens)]
        )
        return self.exchange.totals(distinct, responses, kinds=2)


def _count_ngrams(
    ngrams: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, background_counts = np.unique(ngrams, return_counts=True)
    target_ngrams, target_counts = np.unique(ngrams[in_target], return_counts=True)
    counts = np.stack([np.zeros_like(background_counts), background_counts])
    counts[0, np.searchsorted(distinct, target_ngrams)] = target_counts
    return distinct, counts


def _read_block(block: pa.Table | pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    lengths, in_target = (
        np.array(block[name][0].values) for name in ("lengths", "in_target")
    )
    ids = np.frombuffer(zstandard.decompress(block["tokens"][0].as_py()), "<u2")
    return RaggedArray.of_lengths(ids, lengths), in_target
