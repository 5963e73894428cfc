"""Track each corrected cell's latest amount from a stream with duplicate and out-of-order corrections.

Duplicates can arrive arbitrarily far apart, so every correction ID and cell must be retained
indefinitely. This state is kept in the stored tables rather than Spark's state store, so it lives
on shared storage and any number of copies can be deduplicated map-side, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstab_metrics.columns import CELL_KEYS
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.upsert import upsert
from crosstab_metrics.plans.master.corrections import (
    cell_partition,
    latest_correction_agg,
)
from crosstab_metrics.sources.scratch import checkpoint_with_metrics
from crosstab_metrics.sources.store import Store
from crosstab_metrics.streaming.batches import start_foreach_batch


def stream_latest_corrections(
    corrections: DataFrame,
    root: str,
    *,
    every: str | None = None,
    part_by: str = "quarter",
    buckets: int = 1,
) -> StreamingQuery:
    """Upsert each cell's latest correction and correction count into the ``cells`` table.

    A withdrawn cell is kept as a tombstone so an older correction cannot restore it. The table is
    partitioned by billing month, quarter or year and by series bucket. ``part_by`` and ``buckets``
    are fixed on the first run. Each micro-batch reads and rewrites only the affected partitions.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if "cells" not in store:
            store.properties.update(part_by=part_by, buckets=buckets)
        _merge_batch(store, batch_df)

    return start_foreach_batch(corrections, root, "append", process_batch, every)


def _merge_batch(store: Store, batch_df: DataFrame) -> None:
    partition_expr = cell_partition(store)
    deduplicated_df = batch_df.distinct()
    if "seen" in store:
        seen_ids_df = store.read(
            "seen", store.parts_spanning("seen", batch_df.select("correction_id"))
        )
        deduplicated_df = deduplicated_df.join(
            seen_ids_df, "correction_id", "left_anti"
        )
    new_df, metrics = checkpoint_with_metrics(
        deduplicated_df, parts=F.collect_set(partition_expr)
    )

    candidates_df = new_df.withColumn("corrections", F.lit(1))
    if "cells" in store:
        existing_df = store.read("cells", metrics["parts"]).drop("withdrawn")
        affected_df = Lookup(new_df.select(*CELL_KEYS).distinct(), CELL_KEYS).matching(
            existing_df
        )
        candidates_df = candidates_df.unionByName(affected_df)
    latest_df = candidates_df.groupBy(*CELL_KEYS).agg(
        latest_correction_agg().alias("winner"),
        F.sum("corrections").alias("corrections"),
    )
    cells_df = latest_df.select(
        *CELL_KEYS,
        "winner.correction_id",
        "winner.issued_at",
        "winner.value",
        F.isnull("winner.value").alias("withdrawn"),
        "corrections",
    )
    run_concurrently(
        store.spark,
        lambda: upsert(store, "cells", cells_df, CELL_KEYS, partition_expr),
        lambda: store.append(
            "seen", new_df.select("correction_id"), key="correction_id"
        ),
    )
    store.commit()
