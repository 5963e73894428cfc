"""Central moments: a fixed-size summary of values that can be stored and merged.

``m2``, ``m3`` and ``m4`` are the sums of powers of the deviations from the mean. Unlike raw
power sums, they are numerically stable when the variance is tiny relative to the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import expand_struct, let

MOMENTS = ("count", "mean", "min", "max", "m2", "m3", "m4")
MOMENT_STATISTICS = ("count", "mean", "min", "max", "sem", "var", "std", "skew", "kurt")


def moments(value: str = "value") -> list[Column]:
    """Return the aggregate expressions that compute a group's ``MOMENTS``."""
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    variance = F.var_pop(value)
    m3 = F.skewness(value) * count * variance**1.5
    m4 = (F.kurtosis(value) + 3) * count * variance**2
    return [
        count.alias("count"),
        F.when(min_value == max_value, min_value).otherwise(F.avg(value)).alias("mean"),
        min_value.alias("min"),
        max_value.alias("max"),
        (count * variance).alias("m2"),
        F.coalesce(m3, F.lit(0.0)).alias("m3"),
        F.coalesce(m4, F.lit(0.0)).alias("m4"),
    ]


def merge_moments_by_group(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial ``MOMENTS`` by ``keys``. The number of partials per group must be bounded."""
    window = Window.partitionBy(*keys)
    count = F.col("count")
    offset = F.col("_offset")
    # Average the means as offsets from the smallest one to avoid losing precision.
    with_offsets = partials.withColumn(
        "_offset", F.col("mean") - F.min("mean").over(window)
    )
    mean_offset = F.sum(count * offset).over(window) / F.sum(count).over(window)
    recentred = _recentre_moments(F.struct(*MOMENTS), offset - F.col("_common"))
    grouped = with_offsets.withColumn("_common", mean_offset).groupBy(*keys)
    return grouped.agg(
        F.sum(count).alias("count"),
        (F.min("mean") + F.min("_common")).alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        *(F.sum(moment).alias(name) for name, moment in recentred.items()),
    )


def merge_moments_over_window(
    partials: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Return each row's ``keys`` with the merged ``MOMENTS`` of all rows in its ``window``.

    Intended for calendar windows, which have few enough rows to collect into an array.
    """
    collected = partials.select(
        *keys, F.collect_list(F.struct(*MOMENTS)).over(window).alias("parts")
    )
    first = F.col("parts")[0]
    rest = F.slice("parts", 2, F.size("parts"))
    return collected.select(*keys, expand_struct(F.aggregate(rest, first, _merge_pair)))


def _merge_pair(left: Column, right: Column) -> Column:
    right_weight = right["count"] / (left["count"] + right["count"])
    combined_mean = left["mean"] + (right["mean"] - left["mean"]) * right_weight
    return let(combined_mean, lambda mean: _add_moments_about_mean(mean, left, right))


def _recentre_moments(partial: Column, shift: Column) -> dict[str, Column]:
    """Recentre partial moments about ``mean - shift`` using the binomial theorem."""
    n = partial["count"]
    m2 = partial["m2"]
    m3 = partial["m3"]
    m4 = partial["m4"]
    return {
        "m2": m2 + n * shift * shift,
        "m3": m3 + shift * (3 * m2 + n * shift * shift),
        "m4": m4 + shift * (4 * m3 + shift * (6 * m2 + n * shift * shift)),
    }


def _add_moments_about_mean(mean: Column, left: Column, right: Column) -> Column:
    """Recentre both sets of moments about their combined ``mean`` and add them."""
    left_moments, right_moments = (
        _recentre_moments(side, side["mean"] - mean) for side in (left, right)
    )
    return F.struct(
        (left["count"] + right["count"]).alias("count"),
        mean.alias("mean"),
        F.least(left["min"], right["min"]).alias("min"),
        F.greatest(left["max"], right["max"]).alias("max"),
        *(
            (left_moments[name] + right_moments[name]).alias(name)
            for name in left_moments
        ),
    )


def sample_statistics() -> dict[str, Column]:
    """Derive ``sem``, ``var``, ``std``, ``skew`` and ``kurt`` from the ``MOMENTS`` columns.

    Skewness and excess kurtosis are the bias-adjusted G1 and G2 of Joanes and Gill (1998);
    Spark's built-in functions return the population forms. A statistic is null if there are too
    few values to define it, and otherwise 0 if all values are equal.
    """
    n, m2 = F.col("count").cast("double"), F.col("m2")
    is_constant = (F.col("min") == F.col("max")) | (m2 * m2 == 0)

    def guard_statistic(min_count: int, formula: Column) -> Column:
        return F.when(n >= min_count, F.when(is_constant, 0.0).otherwise(formula))

    variance = guard_statistic(2, F.try_divide(m2, n - 1))
    skewness = F.try_divide(n * F.sqrt(n - 1) * F.col("m3"), (n - 2) * m2**1.5)
    kurtosis_term = F.try_divide(n * (n + 1) * F.col("m4"), m2 * m2) - 3 * (n - 1)
    return {
        "sem": F.sqrt(variance / n),
        "var": variance,
        "std": F.sqrt(variance),
        "skew": guard_statistic(3, skewness),
        "kurt": guard_statistic(
            4, F.try_divide((n - 1) * kurtosis_term, (n - 2) * (n - 3))
        ),
    }
