"""Distribution statistics for amounts, with more groupings and detail than the report provides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.functions.dates import month_index_to_date, month_index
from crosstab_metrics.operators.groups import GroupLookup
from crosstab_metrics.operators.moments import (
    merge_moments_over_window,
    moments,
    sample_statistics,
)
from crosstab_metrics.operators.quantiles import (
    bracketing_ranks,
    interpolate_quantiles,
    quantiles,
)
from crosstab_metrics.operators.ranks import value_bands, values_at_ranks
from crosstab_metrics.operators.summary import summarize, summarize_many
from crosstab_metrics.plans.report.results import count_and_sum, drop_null_segments
from crosstab_metrics.sources.scratch import checkpoint


def series_statistics(facts: DataFrame) -> DataFrame:
    """Compute the report's twelve statistics for every series, including those with null keys."""
    return summarize_many(facts, SERIES_KEYS)


def statistics_rollup(facts: DataFrame) -> DataFrame:
    """Compute the twelve statistics at each rollup level: overall, segment, period and year.

    ``level`` distinguishes a subtotal from a group whose period or date is null.
    """
    keys = ["level", "segment", "period", "year"]

    def expand_to_levels(df: DataFrame) -> DataFrame:
        levels_sql = """stack(4,
            'all', NULL, NULL, NULL,
            'segment', segment, NULL, NULL,
            'period', segment, period, NULL,
            'year', segment, period, year
        ) AS (level, segment, period, year)"""
        return df.selectExpr(levels_sql, f"* EXCEPT ({', '.join(keys)})")

    base_df = drop_null_segments(facts).withColumns(
        {"level": F.lit("year"), "year": F.year("date")}
    )
    return summarize(base_df, keys, overlap=expand_to_levels)


def rolling_statistics(facts: DataFrame, months: int = 12) -> DataFrame:
    """Compute statistics over the trailing ``months`` for each segment and month with facts.

    Moments and the band counts used to locate the exact median are aggregated per month and then
    merged, which avoids replicating each fact for every window that contains it.
    """
    dated_facts = drop_null_segments(facts).where("date IS NOT NULL")
    values = dated_facts.select("segment", month_index("date").alias("month"), "value")
    month, keys = F.col("month"), ["segment", "month"]

    trailing_window = (
        Window.partitionBy("segment").orderBy(month).rangeBetween(1 - months, 0)
    )
    monthly_moments = values.groupBy(*keys).agg(*moments())
    rolling_moments = merge_moments_over_window(monthly_moments, keys, trailing_window)

    def expand_to_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "month", F.explode(F.sequence(month, month + (months - 1)))
        )

    medians = quantiles(values, keys, {"p50": 0.5}, overlap=expand_to_windows).drop(
        "count"
    )
    stats = rolling_moments.withColumns(sample_statistics()).join(medians, keys)
    return stats.select(
        "segment",
        month_index_to_date(month).alias("month"),
        "count",
        "mean",
        "min",
        "p50",
        "max",
        "std",
    )


def robust_statistics(facts: DataFrame) -> DataFrame:
    """Compute each segment's median, median absolute deviation and trimmed mean (middle 80%).

    The trimmed mean needs no sort: values are winsorized, and the known contribution of the tails
    is subtracted from the sum. That sum is computed in the same pass that counts the deviations.
    """
    values = drop_null_segments(facts).select("segment", "value")
    trim_count = F.expr("count div 10")
    median_spec = {"median": 0.5}
    ranks = {
        **bracketing_ranks(median_spec),
        "low": trim_count,
        "high": F.col("count") - 1 - trim_count,
    }
    rank_values = values_at_ranks(values, ["segment"], ranks).withColumns(
        interpolate_quantiles(median_spec)
    )
    bounds_lookup = GroupLookup(
        rank_values.select("segment", "count", "median", "low", "high"), ["segment"]
    )

    value, median, low, high = map(F.col, ("value", "median", "low", "high"))
    deviations = bounds_lookup.join(values).withColumn(
        "deviation", F.abs(value - median)
    )
    winsorized_excess = F.sum(F.greatest(low, F.least(high, value)) - median).alias(
        "excess"
    )
    bands = checkpoint(
        value_bands(
            deviations, ["segment"], "deviation", also=lambda _: [winsorized_excess]
        )
    )
    mads = quantiles(
        deviations, ["segment"], {"mad": 0.5}, "deviation", bands=bands
    ).drop("count")
    sums = bands.groupBy("segment").agg(F.sum("excess").alias("excess"))
    retained_excess = F.col("excess") - trim_count * ((low - median) + (high - median))
    trimmed_mean = median + retained_excess / (F.col("count") - 2 * trim_count)
    return (
        bounds_lookup.table.join(mads, "segment")
        .join(sums, "segment")
        .select("segment", "count", "median", "mad", trimmed_mean.alias("trimmed_mean"))
    )


def histogram(facts: DataFrame) -> DataFrame:
    """Count facts and sum billings by segment, sign and magnitude band (0, 1, 2, 5, 10, 20, ...)."""
    value = F.col("value")
    sign = F.signum(value).cast("int")
    band = _band_lower_bound(F.abs(value))
    grouped = drop_null_segments(facts).groupBy(
        "segment", sign.alias("sign"), band.alias("band_from")
    )
    return grouped.agg(*count_and_sum())


def _band_lower_bound(magnitude: Column) -> Column:
    # log10 can round up to an integer just below a power of ten, so also check the band below.
    power = F.pow(10.0, F.floor(F.log10(magnitude)))
    return (
        F.when(magnitude < 1, 0.0)
        .when(magnitude < power, power / 2)
        .when(magnitude < power * 2, power)
        .when(magnitude < power * 5, power * 2)
        .otherwise(power * 5)
    )
