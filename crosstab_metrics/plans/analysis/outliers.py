"""Scoring and outlier detection for individual facts, relative to their segment or series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import CELL_KEYS, SERIES_KEYS
from crosstab_metrics.functions.binding import expand_struct, let
from crosstab_metrics.operators.groups import (
    GroupLookup,
    apply_by_group_size,
    collect_groups,
)
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.moments import moments, sample_statistics
from crosstab_metrics.operators.quantiles import quantile_of_sorted, quantiles
from crosstab_metrics.plans.report.results import drop_null_segments


def compute_z_scores(facts: DataFrame) -> DataFrame:
    """Return every fact with its segment's mean and standard deviation, and its z-score ``z``.

    ``z`` is null if the segment is null or has no variance.
    """
    segment_moments = drop_null_segments(facts).groupBy("segment").agg(*moments())
    segment_stats = segment_moments.withColumns(sample_statistics()).selectExpr(
        "segment", "count", "mean AS segment_mean", "std AS segment_std"
    )
    with_stats = GroupLookup(segment_stats, ["segment"]).join(
        facts.select(*CELL_KEYS, "value"), "left"
    )
    z_score = F.expr("try_divide(value - segment_mean, segment_std)")
    return with_stats.drop("count").withColumn("z", z_score)


def segment_outliers(facts: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return facts more than ``iqr_multiplier`` interquartile ranges outside their segment's quartiles."""
    values = drop_null_segments(facts).select(*CELL_KEYS, "value")
    quartiles = quantiles(values, ["segment"], {"p25": 0.25, "p75": 0.75})
    value, p25, p75 = map(F.col, ("value", "p25", "p75"))
    margin = (p75 - p25) * iqr_multiplier
    side = F.when(_exceeds(p25 - margin, value), "low").when(
        _exceeds(value, p75 + margin), "high"
    )
    with_quartiles = GroupLookup(quartiles, ["segment"]).join(values)
    return with_quartiles.where(side.isNotNull()).select(
        *CELL_KEYS, value, side.alias("side"), p25, p75
    )


def series_anomalies(
    facts: DataFrame, mad_multiplier: float = 10, min_count: int = 12
) -> DataFrame:
    """Return facts more than ``mad_multiplier`` median absolute deviations from their series' median.

    Series with fewer than ``min_count`` facts have no reliable baseline and are skipped.
    """
    with_stats = apply_by_group_size(
        facts.select(*CELL_KEYS, "value"),
        SERIES_KEYS,
        _add_median_mad_small_series,
        _add_median_mad_large_series,
    )
    is_anomaly = _exceeds(_abs_deviation(F.col("value")), F.col("mad") * mad_multiplier)
    anomalies = with_stats.where((F.col("count") >= min_count) & is_anomaly)
    return anomalies.select(*CELL_KEYS, "value", "median", "mad")


def _add_median_mad_small_series(facts: DataFrame) -> DataFrame:
    """Add the series' ``count``, ``median`` and ``mad`` to each fact in a single shuffle."""

    def compute_median_mad(values: Column) -> Column:
        def build_stats_struct(median: Column) -> Column:
            deviations = F.sort_array(
                F.transform(values, lambda value: F.abs(value - median))
            )
            mad = let(
                deviations,
                lambda sorted_deviations: quantile_of_sorted(sorted_deviations, 0.5),
            )
            return F.struct(median.alias("median"), mad.alias("mad"))

        return let(quantile_of_sorted(values, 0.5), build_stats_struct)

    fact_array = F.collect_list(F.struct("value", "date"))
    series = collect_groups(
        facts, SERIES_KEYS, fact_array.alias("facts"), F.count("*").alias("count")
    )
    series_stats = series.select(
        "*", expand_struct(let(F.sort_array("facts.value"), compute_median_mad))
    )
    return series_stats.select(
        *SERIES_KEYS, "count", "median", "mad", F.inline_outer("facts")
    )


def _add_median_mad_large_series(facts: DataFrame) -> DataFrame:
    """Add ``count``, ``median`` and ``mad`` for series of any size, keeping their rows distributed."""
    with_median = GroupLookup(
        quantiles(facts, SERIES_KEYS, {"median": 0.5}), SERIES_KEYS
    ).join(facts)
    deviations = with_median.withColumn("value", _abs_deviation(F.col("value")))
    return Lookup(
        quantiles(deviations, SERIES_KEYS, {"mad": 0.5}).drop("count"), SERIES_KEYS
    ).join(with_median)


def _abs_deviation(value: Column) -> Column:
    return F.abs(value - F.col("median"))


def _exceeds(amount: Column, bound: Column) -> Column:
    """Check whether ``amount`` exceeds ``bound``, with a tolerance for floating-point error."""
    return amount - bound > 0.0001
