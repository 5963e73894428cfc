"""Merge corrections into a stored master table.

A correction restates one cell. The most recently issued correction takes precedence regardless
of arrival order, with ties broken by highest id. The ``corrections`` table keeps the latest one
per cell, including deletes, so a late-arriving older correction has no effect.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import CELL_KEYS, SERIES_KEYS
from crosstab_metrics.functions.dates import truncate_date
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.joins import Lookup, null_safe_join, key_hash
from crosstab_metrics.operators.upsert import calendar_partition, upsert
from crosstab_metrics.settings import MAX_OPEN_FILES, unsorted_writes
from crosstab_metrics.sources.scratch import checkpoint, checkpoint_with_metrics
from crosstab_metrics.sources.store import PARTITION_COLUMN, Store

_FACTS_PER_BUCKET = 25_000_000
_MAX_BUCKETS = 2048


def corrected_value() -> Column:
    """Return a correction's new amount, or null for a delete. NaN is also treated as a delete."""
    return F.nanvl("value", F.lit(None).cast("double"))


def latest_correction_agg() -> Column:
    """Aggregate to the latest correction's ``issued_at``, ``correction_id`` and ``value``."""
    return F.max(
        F.struct("issued_at", "correction_id", corrected_value().alias("value"))
    )


def latest_corrections(corrections: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest correction per cell, optionally also grouped by ``group_columns``."""
    latest = corrections.groupBy(*CELL_KEYS, *group_columns).agg(
        latest_correction_agg().alias("winner")
    )
    return latest.select(*CELL_KEYS, *group_columns, "winner.*")


def apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows ``merge_corrections`` would store, spooled in one pass over ``facts``."""
    latest = Lookup(latest_corrections(corrections).drop("issued_at"), CELL_KEYS)
    unchanged_facts = latest.without(_to_master_schema(facts), spooled=True)
    return unchanged_facts.unionByName(latest.table.where("value IS NOT NULL"))


def create_master(
    root: str, facts: DataFrame, part_by: str = "quarter", buckets: int | None = None
) -> Store:
    """Write ``facts`` as a new master table whose partitions can be rewritten independently.

    The table is partitioned by month, quarter or year, and by series hash bucket. By default,
    ``buckets`` scales with the row count to keep partitions small. Facts are shuffled by partition
    only if a task could otherwise write to more partitions than the open file limit allows.
    """
    store = Store(facts.sparkSession, root)
    if "facts" in store:
        raise FileExistsError(f"{root} already holds a master table")
    fact_count, max_periods_per_task = _count_facts_and_time_partitions(facts, part_by)
    buckets = _compute_bucket_count(fact_count) if buckets is None else buckets
    configure_partitioning(store, facts, part_by, buckets)
    rows = _to_master_schema(facts).withColumn(PARTITION_COLUMN, cell_partition(store))
    if max_periods_per_task * buckets > MAX_OPEN_FILES.of(store.spark):
        rows = rows.hint("rebalance", PARTITION_COLUMN)
    with unsorted_writes(store.spark):
        store.replace_parts("facts", rows, [])
    store.commit()
    return store


def merge_corrections(root: str, corrections: DataFrame) -> Store:
    """Upsert and delete cells in a master table, rewriting only the affected partitions.

    A correction replaces all facts for its cell with a single row carrying its ``correction_id``.
    """
    store = Store(corrections.sparkSession, root)
    store.require("facts")
    newer_corrections = find_newer_corrections(store, corrections)
    changes = newer_corrections.select(*CELL_KEYS, "value", "correction_id")
    partition = cell_partition(store)
    # Each stored file belongs to one partition, so tasks copying unchanged facts open few files.
    with unsorted_writes(store.spark):
        run_concurrently(
            store.spark,
            lambda: upsert(
                store, "facts", changes, CELL_KEYS, partition, deletes=F.isnull("value")
            ),
            lambda: upsert_correction_records(store, newer_corrections),
        )
    store.commit()
    return store


def find_newer_corrections(store: Store, corrections: DataFrame) -> DataFrame:
    """Return the corrections that supersede the stored ones, at most one per cell.

    ``replaced`` holds the superseded correction, or null for a cell's first correction.
    """
    latest, metrics = checkpoint_with_metrics(
        latest_corrections(corrections), parts=F.collect_set(cell_partition(store))
    )
    correction_struct = F.struct("issued_at", "correction_id", "value")
    if "corrections" not in store:
        return latest.withColumn(
            "replaced", F.lit(None).cast(latest.select(correction_struct).dtypes[0][1])
        )
    stored = store.read("corrections", metrics["parts"])
    joined = null_safe_join(
        latest,
        stored.select(*CELL_KEYS, correction_struct.alias("replaced")),
        CELL_KEYS,
        "left",
    )
    return checkpoint(
        joined.where(F.isnull("replaced") | (correction_struct > F.col("replaced")))
    )


def upsert_correction_records(store: Store, newer_corrections: DataFrame) -> None:
    """Upsert ``find_newer_corrections`` output into ``corrections``. The caller must commit."""
    upsert(
        store,
        "corrections",
        newer_corrections.drop("replaced"),
        CELL_KEYS,
        cell_partition(store),
    )


def configure_partitioning(
    store: Store, facts: DataFrame, part_by: str, buckets: int | None
) -> None:
    """Set the permanent partitioning scheme for a new store's cell-level tables."""
    if buckets is None:
        buckets = _compute_bucket_count(facts.count())
    store.properties.update(part_by=part_by, buckets=buckets)


def cell_partition(store: Store) -> Column:
    """Return the partition key expression for a cell in the store's tables."""
    time_partition = calendar_partition("date", store.properties["part_by"])
    buckets = store.properties.get("buckets", 1)
    return (
        time_partition
        if buckets == 1
        else F.concat_ws("_", time_partition, F.pmod(key_hash(SERIES_KEYS), buckets))
    )


def _compute_bucket_count(fact_count: int) -> int:
    return min(math.ceil(max(1, fact_count) / _FACTS_PER_BUCKET), _MAX_BUCKETS)


def _count_facts_and_time_partitions(facts: DataFrame, unit: str) -> tuple[int, int]:
    """Return the fact count and the maximum number of months, quarters or years read per task."""
    periods = facts.select(truncate_date(F.col("date"), unit).alias("span"))
    period_counts = (
        periods.withColumn("task", F.spark_partition_id())
        .groupBy("task", "span")
        .count()
    )
    task_counts = period_counts.groupBy("task").agg(
        F.sum("count").alias("facts"), F.count("*").alias("spans")
    )
    fact_count, max_periods_per_task = task_counts.agg(
        F.sum("facts"), F.max("spans")
    ).first()
    return fact_count or 0, max_periods_per_task or 0


def _to_master_schema(facts: DataFrame) -> DataFrame:
    return facts.select(
        *CELL_KEYS, "value", F.lit(None).cast("long").alias("correction_id")
    )
