"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstab_metrics.operators.joins import Lookup, null_safe_join
from crosstab_metrics.operators.ordered import PIECE_COLUMN, split_by_range
from crosstab_metrics.settings import MAX_GROUP_ROWS

# Cap the task count to limit scheduler overhead. Beyond it, groups share tasks and run sequentially.
MAX_TASKS = 200_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row with the highest hash of its values.

    Rows with a null id are all kept. Only the ids and the rows with duplicate ids are shuffled.
    """
    counts_df = documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = Lookup(
        counts_df.where(F.col("count") > 1).select("doc_id"), ["doc_id"]
    )
    if duplicate_ids.is_empty:
        return documents
    wrapped_df = with_row_struct(documents)
    max_hash_row = F.max_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    deduplicated_df = (
        duplicate_ids.join(wrapped_df, "semi").groupBy("doc_id").agg(max_hash_row)
    )
    return (
        duplicate_ids.join(wrapped_df, "anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def with_row_struct(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns, avoiding name collisions in joins."""
    return documents.select("doc_id", F.struct("*").alias("row"))


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``size_col`` within each group of ``keys``.

    No task has to hold an entire group. Sums are computed within sorted range partitions, then
    shifted by a base offset derived from the per-partition totals.
    """

    def prefix_sum(
        value_col: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    split_df = split_by_range(
        df, [*keys, *order_by], MAX_GROUP_ROWS.of(df.sparkSession)
    )
    range_keys = [*keys, PIECE_COLUMN]
    totals_df = split_df.groupBy(*range_keys).agg(F.sum(size_col).alias("_total"))
    offsets_df = totals_df.select(
        *range_keys, prefix_sum("_total", keys, [PIECE_COLUMN]).alias("_base")
    )
    joined_df = null_safe_join(
        split_df.withColumn(output_col, prefix_sum(size_col, range_keys, order_by)),
        offsets_df,
        range_keys,
    )
    return joined_df.select(
        *df.columns, (F.col(output_col) + F.col("_base")).alias(output_col)
    )
