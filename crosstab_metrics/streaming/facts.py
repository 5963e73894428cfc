"""Incrementally update report metrics from a stream of facts.

These jobs use Spark's built-in streaming aggregations. Facts are partially aggregated map-side,
and the state store holds one small row per label regardless of how many facts have been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstab_metrics.functions.dates import month_index, truncate_date
from crosstab_metrics.operators.moments import (
    MOMENT_STATISTICS,
    moments,
    sample_statistics,
)
from crosstab_metrics.operators.upsert import calendar_partition, upsert
from crosstab_metrics.plans.report.results import (
    explode_by_section,
    count_and_sum,
    drop_null_segments,
)
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.store import Store
from crosstab_metrics.streaming.batches import start_foreach_batch


def stream_report_totals(
    facts: DataFrame,
    root: str,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Write country and period totals to the ``totals`` table after each micro-batch."""
    totals_df = (
        explode_by_section(facts, rules)
        .groupBy("section", "label")
        .agg(*count_and_sum())
    )
    return _start_complete_mode_stream(
        totals_df, root, "totals", every, state_partitions
    )


def stream_segment_moments(
    facts: DataFrame,
    root: str,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write per-segment statistics, excluding quartiles, to ``segments`` after each micro-batch."""
    moments_df = drop_null_segments(facts).groupBy("segment").agg(*moments())
    stats_df = moments_df.withColumns(sample_statistics()).select(
        "segment", *MOMENT_STATISTICS
    )
    return _start_complete_mode_stream(
        stats_df, root, "segments", every, state_partitions
    )


def stream_market_months(
    facts: DataFrame,
    root: str,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Upsert Market billings by period and billing month into the ``months`` table.

    A month's facts are due by the end of the following month. Late-arriving facts still update
    its totals and are also reported in ``late_facts`` and ``late_billings``.
    """
    is_late = month_index("loaded_at") > month_index("date") + 1
    market_df = facts.where(rules.counts_for_period())
    monthly_df = market_df.groupBy(
        "period", truncate_date(F.col("date"), "month").alias("month")
    ).agg(
        *count_and_sum(),
        F.count_if(is_late).alias("late_facts"),
        F.sum(F.when(is_late, F.col("value")).otherwise(0.0)).alias("late_billings"),
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        store = Store(updates_df.sparkSession, root)
        upsert(
            store,
            "months",
            updates_df,
            ["period", "month"],
            calendar_partition("month", "year"),
        )
        store.commit()

    settings = _state_settings(facts.sparkSession, state_partitions)
    return start_foreach_batch(
        monthly_df, root, "update", upsert_batch, every, settings
    )


def _start_complete_mode_stream(
    result_df: DataFrame,
    root: str,
    table: str,
    every: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        store = Store(batch_df.sparkSession, root)
        store.replace(table, batch_df)
        store.commit()

    settings = _state_settings(result_df.sparkSession, state_partitions)
    return start_foreach_batch(
        result_df, root, "complete", overwrite_table, every, settings
    )


def _state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, int]:
    """Return the config for the state partition count, which Spark fixes on a query's first run.

    Each state partition writes a file per micro-batch and is never coalesced, so the default is
    one per core rather than the much larger count suited to batch shuffles.
    """
    return {
        "spark.sql.shuffle.partitions": num_partitions
        or spark.sparkContext.defaultParallelism
    }
