"""Upsert rows into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.dates import truncate_date
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.sources.store import PARTITION_COLUMN, Store


def calendar_partition(column: str, unit: str) -> Column:
    """Return a date's month, quarter or year as a partition value with bounded cardinality."""
    return F.coalesce(
        truncate_date(F.col(column), unit).cast("string"), F.lit("undated")
    )


def upsert(
    store: Store,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    deletes: Column | None = None,
) -> None:
    """Upsert ``changes`` into ``table``, replacing all stored rows with matching ``keys``.

    ``changes`` must have one row per key. Keys for which ``deletes`` is true are deleted.
    ``partition_expr`` must depend only on the keys. The caller is responsible for committing.
    """
    change_lookup = Lookup(changes, keys, parts=F.collect_set(partition_expr))
    affected_partitions = list(change_lookup.measures["parts"])
    output_df = (
        change_lookup.table if deletes is None else change_lookup.table.where(~deletes)
    )
    if table in store:
        if change_lookup.is_empty:
            return
        output_df = change_lookup.without(
            store.read(table, affected_partitions)
        ).unionByName(output_df)
    store.replace_parts(
        table,
        output_df.withColumn(PARTITION_COLUMN, partition_expr),
        affected_partitions,
    )
