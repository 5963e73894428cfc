"""Exact quantiles, by linear interpolation of the sorted values at zero-based rank (n - 1)p."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.operators.groups import Transform
from crosstab_metrics.operators.ranks import values_at_ranks

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    value: str = "value",
    overlap: Transform | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its ``count`` and a quantile per entry in ``probabilities``.

    Supports groups of any size. See ``values_at_ranks`` for ``overlap`` and ``bands``.
    """
    rank_values = values_at_ranks(
        df, keys, bracketing_ranks(probabilities), value, overlap, bands
    )
    return rank_values.withColumns(interpolate_quantiles(probabilities)).select(
        *keys, "count", *probabilities
    )


def bracketing_ranks(probabilities: Mapping[str, float]) -> dict[str, Column]:
    """Return the floor and ceiling ranks of each quantile, for use with ``values_at_ranks``."""
    ranks = {}
    for name, probability in probabilities.items():
        rank = (F.col("count") - 1) * probability
        ranks[f"_below_{name}"], ranks[f"_above_{name}"] = F.floor(rank), F.ceil(rank)
    return ranks


def interpolate_quantiles(probabilities: Mapping[str, float]) -> dict[str, Column]:
    """Interpolate each quantile between the values at its ``bracketing_ranks``."""
    max_rank = F.col("count") - 1
    return {
        name: _interpolate(
            F.col(f"_below_{name}"), F.col(f"_above_{name}"), max_rank * probability
        )
        for name, probability in probabilities.items()
    }


def sorted_values(value: str = "value") -> Column:
    """Collect a group's values into a sorted array. Use only for groups known to be small."""
    return F.sort_array(F.collect_list(value))


def quantile_of_sorted(sorted_array: Column, probability: float) -> Column:
    """Compute a quantile of a sorted array."""
    rank = (F.size(sorted_array) - 1) * probability
    lower, upper = (
        F.get(sorted_array, round_func(rank).cast("int"))
        for round_func in (F.floor, F.ceil)
    )
    return _interpolate(lower, upper, rank)


def _interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    return lower + (upper - lower) * (rank % 1)
