"""The report's twelve descriptive statistics, for arbitrary grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.operators.groups import (
    Transform,
    apply_by_group_size,
    collect_groups,
)
from crosstab_metrics.operators.joins import null_safe_join
from crosstab_metrics.operators.moments import (
    merge_moments_by_group,
    moments,
    sample_statistics,
)
from crosstab_metrics.operators.quantiles import (
    QUARTILES,
    quantile_of_sorted,
    quantiles,
    sorted_values,
)
from crosstab_metrics.operators.ranks import value_bands
from crosstab_metrics.sources.scratch import checkpoint

STATISTICS = (
    "count",
    "mean",
    "min",
    *QUARTILES,
    "max",
    "sem",
    "var",
    "std",
    "skew",
    "kurt",
)


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    overlap: Transform | None = None,
) -> DataFrame:
    """Compute exact ``STATISTICS`` per group. Values must not be null or NaN; keys may be null.

    Suited to large groups: the rows are scanned twice but not shuffled. Moments are merged from
    the same bands used to locate the quartiles. See ``values_at_ranks`` for ``overlap``.
    """
    bands = checkpoint(value_bands(rows, keys, value, also=moments))
    group_moments = merge_moments_by_group(overlap(bands) if overlap else bands, keys)
    quartiles = quantiles(rows, keys, QUARTILES, value, overlap, bands).drop("count")
    return _finalize_statistics(
        null_safe_join(group_moments, quartiles, keys, "left"), keys
    )


def summarize_many(
    rows: DataFrame, keys: Sequence[str], value: str = "value"
) -> DataFrame:
    """Compute the same result as ``summarize``, but faster when most groups are small.

    Small groups need a single shuffle. Large groups fall back to ``summarize``.
    """

    def summarize_small_groups(small_df: DataFrame) -> DataFrame:
        groups = collect_groups(
            small_df, keys, *moments(value), sorted_values(value).alias("_values")
        )
        quartiles = {
            name: quantile_of_sorted(F.col("_values"), p)
            for name, p in QUARTILES.items()
        }
        return _finalize_statistics(groups.withColumns(quartiles), keys)

    return apply_by_group_size(
        rows,
        keys,
        summarize_small_groups,
        lambda large_df: summarize(large_df, keys, value),
    )


def _finalize_statistics(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return groups.withColumns(sample_statistics()).select(*keys, *STATISTICS)
