"""Incrementally update stored segment statistics without rereading earlier batches of facts.

The ``editions`` table holds a cumulative snapshot of each segment's statistics per ``loaded_at``
quarter. Its ``loaded`` column is a fixed-size summary of the facts loaded in that quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.functions.dates import truncate_date
from crosstab_metrics.operators.moments import (
    MOMENT_STATISTICS,
    MOMENTS,
    merge_moments_by_group,
    merge_moments_over_window,
    moments,
    sample_statistics,
)
from crosstab_metrics.plans.report.results import drop_null_segments
from crosstab_metrics.sources.store import Store

_SNAPSHOT_KEY = ["segment", "load_quarter"]


def add_batch(root: str, batch_id: str, facts: DataFrame) -> Store:
    """Merge facts from new or existing quarters, unless ``batch_id`` was already processed."""
    store = Store(facts.sparkSession, root)
    processed_batch_ids = store.properties.setdefault("batches", [])
    if batch_id in processed_batch_ids:
        return store
    processed_batch_ids.append(batch_id)
    quarter = truncate_date(F.col("loaded_at"), "quarter").alias("load_quarter")
    summaries = drop_null_segments(facts).groupBy("segment", quarter).agg(*moments())
    if "editions" in store:
        summaries = summaries.unionByName(
            store.read("editions").select(*_SNAPSHOT_KEY, "loaded.*")
        )
    merged = merge_moments_by_group(summaries.repartition("segment"), _SNAPSHOT_KEY)
    store.replace("editions", _compute_cumulative_statistics(merged))
    store.commit()
    return store


def read_quarterly_snapshots(store: Store) -> DataFrame:
    """Read each segment's cumulative statistics as of the end of each load quarter."""
    return store.read("editions").drop("loaded")


def _compute_cumulative_statistics(summaries: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("segment").orderBy("load_quarter")
    passthrough_columns = [*_SNAPSHOT_KEY, "loaded"]
    merged = merge_moments_over_window(
        summaries.withColumn("loaded", F.struct(*MOMENTS)),
        passthrough_columns,
        cumulative_window,
    )
    return merged.withColumns(sample_statistics()).select(
        *passthrough_columns, *MOMENT_STATISTICS
    )
