"""Null-safe joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from crosstab_metrics.operators.bloom import BloomFilter
from crosstab_metrics.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from crosstab_metrics.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

# Skew is detected by counting rows in a fixed number of hash buckets. A bucket is skewed above
# ``_SKEW_FACTOR`` times the average, so at most 2**18 rows of two numbers are ever broadcast.
_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**20
_SKEW_FACTOR = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``keys`` that also accounts for which of them are null."""
    quoted_keys = [f"`{key}`" for key in keys]
    return F.expr(
        f"xxhash64({', '.join(quoted_keys + [f'isnull({name})' for name in quoted_keys])})"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table with at most a few rows per key, for joining to potentially skewed data.

    The table is computed once and its size estimated. If it is small enough, it is broadcast.
    Otherwise both sides are shuffled, and skewed keys are salted across as many tasks as needed.
    ``measures`` are additional aggregates of the table to compute in the same pass.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        self.table, self.measures = checkpoint_with_metrics(
            table,
            _rows=F.count("*"),
            _bytes=F.sum(_estimate_row_bytes(table.schema)),
            **measures,
        )
        self._rows = self.measures.pop("_rows")
        self._bytes = self.measures.pop("_bytes") or 0
        self._most_bytes = MAX_BROADCAST_BYTES.of(table.sparkSession)

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    @property
    def is_small(self) -> bool:
        return self._bytes <= self._most_bytes

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table with the same semantics as ``null_safe_join``."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi join ``df`` when few of its rows match, avoiding a shuffle of the rest."""
        candidates_df, _ = self._sifted(df)
        return self.join(candidates_df, "left_semi")

    def without(self, df: DataFrame, spooled: bool = False) -> DataFrame:
        """Anti join ``df`` when few of its rows match, avoiding a shuffle of the rest.

        If ``spooled``, the result is materialized so that repeated reads compute ``df`` only once.
        """
        candidates_df, non_candidates_df = self._sifted(df, spooled)
        unmatched_df = self.join(candidates_df, "left_anti")
        if spooled:
            unmatched_df = materialize(unmatched_df, "unmatched")
        return (
            unmatched_df
            if non_candidates_df is None
            else non_candidates_df.union(unmatched_df)
        )

    def attached_to(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` when few of its rows match, avoiding a shuffle of the rest."""
        candidates_df, non_candidates_df = self._sifted(df)
        joined_df = self.join(candidates_df, "left")
        return (
            joined_df
            if non_candidates_df is None
            else joined_df.unionByName(non_candidates_df, allowMissingColumns=True)
        )

    def _sifted(
        self, df: DataFrame, spooled: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into join candidates and definite non-matches using a Bloom filter.

        The filter is used only if the table exceeds the broadcast limit but half a byte per key
        fits within it. Otherwise every row is a candidate and the second result is ``None``.
        """
        if self.is_small:
            return df, None
        if self._rows / 2 > self._most_bytes:
            return materialize(df, "unsifted") if spooled else df, None
        filter_bytes = min(2 * self._rows, self._most_bytes)
        # Cast the keys, since equal values only hash the same if they have the same type.
        keys_df = self.table.select(
            *(F.col(k).try_cast(df.schema[k].dataType) for k in self.keys)
        )
        candidates_df, non_candidates_df = BloomFilter(
            keys_df, key_hash(self.keys), filter_bytes
        ).split(df, spooled)
        return (
            candidates_df if spooled else checkpoint(candidates_df)
        ), non_candidates_df

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
        bucket = F.pmod(key_hash(self.keys), num_buckets)
        skewed_buckets_df = F.broadcast(_find_skewed_buckets(df, bucket, num_buckets))
        num_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            bucketed_df = side_df.withColumn("_bucket", bucket).join(
                skewed_buckets_df, "_bucket", "left"
            )
            return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_salts")

        # Hashing the partition id spreads exact duplicate rows. Unlike a random salt, it is
        # deterministic across task retries.
        row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        join_hint = (
            "shuffle_hash"
            if self._bytes / num_partitions <= self._most_bytes
            else "merge"
        )
        salted_table = add_salt(self.table, all_salts).hint(join_hint)
        return null_safe_join(
            add_salt(df, row_salt), salted_table, [*self.keys, "_salt"], how
        ).drop("_salt")


def _find_skewed_buckets(df: DataFrame, bucket: Column, num_buckets: int) -> DataFrame:
    """Return each skewed ``_bucket`` and the number of ``_salts`` needed to meet the threshold."""
    bucket_sizes_df, metrics = checkpoint_with_metrics(
        df.groupBy(bucket.alias("_bucket")).count(), total=F.sum("count")
    )
    avg_size = (metrics["total"] or 0) / num_buckets
    skew_threshold = max(MAX_GROUP_ROWS.of(df.sparkSession), _SKEW_FACTOR * avg_size)
    size = F.col("count")
    return bucket_sizes_df.where(size > skew_threshold).select(
        "_bucket", F.ceil(size / skew_threshold).alias("_salts")
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in an in-memory hash table."""
    terms = [f"{32 + 16 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            raise TypeError(f"A lookup table must be flat, but {field.name} is nested")
    return F.expr(" + ".join(terms))
