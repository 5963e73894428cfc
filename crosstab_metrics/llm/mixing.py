"""Mix sources according to target weights, producing shuffled shards of fixed-length blocks.

Each source's words are concatenated in ``doc_id`` order and split into blocks. Each output shard
samples its per-source slot counts from a multinomial distribution. A source's n-th slot overall
maps to a block through a pseudorandom permutation that changes every epoch, so blocks are sampled
without replacement within an epoch. Slots are then joined to blocks on source and block index.

Planning uses only word counts. Text is reread only for outputs that include it, and a source that
dominates the corpus is distributed across tasks like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import let
from crosstab_metrics.llm.arrays import hash_uint64
from crosstab_metrics.llm.rows import (
    deduplicate_by_id,
    get_shuffle_partitions,
    with_offsets,
)
from crosstab_metrics.llm.sampling import permute, shard_counts
from crosstab_metrics.llm.tasks import select_id_and_text
from crosstab_metrics.llm.words import WHITESPACE_CHARS, WORD_PATTERN, extract_words
from crosstab_metrics.operators.joins import null_safe_join
from crosstab_metrics.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# The source table is built on the driver and broadcast, so its size is capped.
MAX_SOURCES = 100_000

_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, n_words long"
)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The output is ``budget`` times the corpus size, with at most ``max_epochs``
    epochs per source. Each shard has ``shard_blocks`` blocks of ``block_words`` words.
    """

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and the counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document segments to output shards and slots.

    ``segments`` has one row per contiguous range of a document's words in the output, with columns
    ``shard``, ``slot``, ``source``, zero-based ``epoch``, ``doc_id``, ``first_word``, ``n_words``.
    """

    segments: DataFrame
    _sizes: DataFrame
    _documents: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's word count (``size``), its ``source`` with ``source_size`` and
        ``target``, and the number of words sampled from it, including repeats (``taken``).
        """
        sampled_counts = self.segments.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self._sizes.join(sampled_counts, "doc_id", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the ``source``, ``doc_ids`` and ``words`` for each ``shard`` and ``slot``."""
        segment = F.struct("first_word", "n_words", "shard", "slot", "source")
        doc_segments = self.segments.groupBy("doc_id").agg(
            F.collect_list(segment).alias("runs")
        )

        def slice_segments(words: Column) -> Column:
            return F.transform(
                "runs", lambda seg: seg.withField("words", _slice_words(words, seg))
            )

        segment_words = doc_segments.join(
            select_id_and_text(self._documents), "doc_id"
        ).select("doc_id", F.inline(let(extract_words(F.col("text")), slice_segments)))
        sorted_segments = F.array_sort(
            F.collect_list(F.struct("doc_id", "words"))
        ).alias("pieces")
        block_keys = ["shard", "slot", "source"]
        content_exprs = ["pieces.doc_id AS doc_ids", "flatten(pieces.words) AS words"]
        return (
            segment_words.groupBy(*block_keys)
            .agg(sorted_segments)
            .selectExpr(*block_keys, *content_exprs)
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        Partially sampled texts are trimmed to the sampled words, preserving their whitespace.
        """
        segment = F.struct("first_word", "n_words")
        doc_epochs = self.segments.groupBy("doc_id", "epoch").agg(
            F.array_sort(F.collect_list(segment)).alias("runs"),
            F.sum("n_words").alias("taken"),
        )
        rows = select_id_and_text(self._documents, F.struct("*").alias("row"))

        def build_excerpt(spaced_words: Column) -> Column:
            word_slices = F.transform(
                "runs", lambda seg: _slice_words(spaced_words, seg)
            )
            return F.concat_ws("", F.flatten(word_slices))

        excerpt = let(
            F.regexp_extract_all(
                "text", F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
            ),
            build_excerpt,
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("text")).otherwise(excerpt)
        joined = doc_epochs.join(self._sizes.select("doc_id", "size"), "doc_id").join(
            rows, "doc_id"
        )
        return joined.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix in which each ``source`` contributes words in proportion to its weight.

    ``weights`` is a mapping from source to weight (default 0), or a function of the sorted source
    list (nulls last). Targets come from ``capped_targets`` and are met to the nearest word; only a
    source's last block in each epoch can be partial. The result is deterministic.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled.
    Rows with a null id are dropped, and the rest are deduplicated with ``deduplicate_by_id``.
    Other columns are preserved only in ``MixPlan.documents``. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents.where(F.col("doc_id").isNotNull()))
    texts = select_id_and_text(
        documents, F.col("source").cast("string").alias("source")
    )
    word_count = F.size(extract_words(F.col("text"))).cast("long").alias("size")
    doc_sizes = materialize(texts.select("doc_id", "source", word_count), "sizes")

    sources = _plan_sources(doc_sizes, weights, config)
    doc_sizes = null_safe_join(
        doc_sizes, F.broadcast(spark.createDataFrame(sources)), ["source"]
    )
    doc_offsets = with_offsets(
        doc_sizes.where("size > 0"), ["source_no"], ["doc_id"], "size", "offset"
    )
    block_size = config.block_words
    block_range = F.expr(
        f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
    )
    doc_blocks = doc_offsets.withColumn("block", F.explode(block_range))

    block_start = F.col("block") * block_size - F.col("offset")
    start = F.greatest(block_start, F.lit(0))
    end = F.least(block_start + F.col("n_words"), "size")
    assigned = _slots(spark, sources, config).join(doc_blocks, ["source_no", "block"])
    range_cols = [start.alias("first_word"), (end - start).alias("n_words")]
    segments = assigned.where(end > start).select(
        "shard", "slot", "source", "epoch", "doc_id", *range_cols
    )
    return MixPlan(segments, doc_sizes, documents)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate ``budget * sum(sizes)`` by weight, capped at ``max_epochs`` times each source's size.

    Any excess over a source's cap is redistributed to the remaining sources by weight.
    """
    if len(weights) != len(sizes) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Each source needs a finite weight that is not negative")
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    allocation_order = sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in allocation_order][::-1]
    )[::-1]
    targets = [0.0] * len(sizes)
    remaining_budget = budget * sum(sizes)
    for source, remaining_weight in zip(allocation_order, remaining_weights.tolist()):
        share = remaining_budget * weights[source] / remaining_weight
        targets[source] = float(min(share, max_epochs * sizes[source]))
        remaining_budget -= targets[source]
    return targets


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> pa.Table:
    size_by_source = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources: group them before weighting them"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    totals = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(totals, source_weights, config.budget, config.max_epochs)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names), dtype=np.int64),
            "source_size": np.array(totals, np.int64),
            "target": np.array(targets, np.float64),
        }
    )


def _slots(spark: SparkSession, sources: pa.Table, config: MixConfig) -> DataFrame:
    """Assign a source, block and word count to every slot in every shard."""
    block_size = config.block_words
    sizes = sources["source_size"].to_numpy()
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    full_blocks = sizes // block_size
    total_blocks = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(targets, sizes.clip(min=1))
    quotas = full_epochs * total_blocks - (-remainder // block_size)

    def build_shard_slots(shard: int) -> pa.RecordBatch:
        prior_counts, counts = shard_counts(
            quotas, config.shard_blocks, shard, config.seed
        )
        source = np.repeat(np.arange(len(counts)), counts)
        sample_index = (
            np.arange(len(source)) + (prior_counts + counts - np.cumsum(counts))[source]
        )
        epoch, position = np.divmod(sample_index, total_blocks[source])
        epoch_words = np.minimum(targets[source] - epoch * sizes[source], sizes[source])

        # A source's trailing partial block is not shuffled, so it stays last in every epoch.
        block = position.copy()
        is_full = position < full_blocks[source]
        keys = hash_uint64((source << 32 | epoch).astype(np.uint64)) + np.uint64(
            config.seed
        )
        block[is_full] = permute(
            position[is_full], full_blocks[source][is_full], keys[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([config.seed, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "n_words": np.minimum(epoch_words - position * block_size, block_size),
            }
        )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_shard_slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    num_shards = math.ceil(quotas.sum() / config.shard_blocks)
    num_partitions = max(1, min(num_shards, get_shuffle_partitions(spark)))
    return spark.range(num_shards, numPartitions=num_partitions).mapInArrow(
        generate_slots, _SLOT_SCHEMA
    )


def _slice_words(words: Column, segment: Column) -> Column:
    return F.slice(
        words, (segment["first_word"] + 1).cast("int"), segment["n_words"].cast("int")
    )
