"""Grouped operations that choose an execution strategy based on group size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.operators.joins import Lookup, key_hash
from crosstab_metrics.settings import MAX_GROUP_ROWS, TASK_ROWS
from crosstab_metrics.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Rows are counted per hash bucket. A bucket above ``_SKEW_FACTOR`` times the average is skewed.
_NUM_BUCKETS = 1024
_SKEW_FACTOR = 4


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to the groups that fit in one task and ``large_fn`` to the rest.

    Both must return the same columns. Group sizes are counted first, so ``small_fn`` may sort or
    collect each of its groups; ``large_fn`` must not. Counting by key hash keeps the shuffle small,
    and a collision at worst routes a small group to ``large_fn``. Large groups are materialized,
    so ``large_fn`` can read them repeatedly without rescanning the full input.
    """
    keyed_df = df.withColumn("_key", key_hash(keys))
    is_large = F.col("count") > MAX_GROUP_ROWS.of(df.sparkSession)
    large_keys = Lookup(
        keyed_df.groupBy("_key").count().where(is_large).select("_key"), ["_key"]
    )
    if large_keys.is_empty:
        return small_fn(df)
    small_groups_df = large_keys.join(keyed_df, "left_anti").drop("_key")
    large_groups_df = materialize(
        large_keys.join(keyed_df, "left_semi").drop("_key"), "large-groups"
    )
    return small_fn(small_groups_df).unionByName(large_fn(large_groups_df))


class GroupLookup(Lookup):
    """A ``Lookup`` of per-group statistics, including ``count``, for the DataFrame it is joined to.

    A long tail of small groups can make the table too large to broadcast. The entries for large
    groups can usually still be broadcast, so only the long-tail rows need to be shuffled.
    ``also`` lists additional join keys within a group.
    """

    def __init__(
        self,
        table: DataFrame,
        group_keys: Sequence[str],
        also: Sequence[str] = (),
        **measures: Column,
    ):
        super().__init__(table, [*group_keys, *also], **measures)
        self._groups = group_keys

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return super().join(df, how)
        is_large = F.col("count") > MAX_GROUP_ROWS.of(df.sparkSession)
        large_group_lookup = Lookup(self.table.where(is_large), self.keys)
        if large_group_lookup.is_empty or not large_group_lookup.is_small:
            return super().join(df, how)
        large_keys = Lookup(
            large_group_lookup.table.select(*self._groups).distinct(), self._groups
        )
        tail_df = super().join(large_keys.join(df, "left_anti"), how)
        return large_group_lookup.join(
            large_keys.join(df, "left_semi"), how
        ).unionByName(tail_df)


def collect_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` for collect-style aggregates over many small groups.

    Spark sorts by the keys for these aggregates, which is a third faster with a leading hash key.
    """
    return df.groupBy(key_hash(keys).alias("_key"), *keys).agg(*aggregates).drop("_key")


def aggregate_sparse_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` for high-cardinality, nearly unique keys.

    Map-side partial aggregation would hold each input split in memory without reducing the shuffle.
    Instead, rows are counted and repartitioned so that each task stays small. Only skewed keys are
    aggregated map-side, to avoid shuffling all their rows to a single task.
    """
    spark = df.sparkSession
    bucket = F.pmod(key_hash(keys), _NUM_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    rows_per_task = TASK_ROWS.of(spark)
    skew_threshold = max(rows_per_task, _SKEW_FACTOR * total_rows / _NUM_BUCKETS)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    num_partitions = max(
        math.ceil(total_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*aggregates)

    if not skewed_buckets:
        return aggregate(df.repartition(num_partitions, *keys))
    non_skewed_df = df.where(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *keys
    )
    return aggregate(non_skewed_df).union(
        aggregate(df.where(bucket.isin(skewed_buckets)))
    )
