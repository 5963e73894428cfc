"""Exact order statistics for groups of any size, without a full sort.

The first pass buckets each group's values into narrow logarithmic bands and counts them.
Cumulative counts identify the bands that contain the target ranks, and a second pass reads only
those, typically a few percent of the rows. A range that is still too large to sort in one task
is split into slices and narrowed again, until it is small enough or all its values are equal.
Only counts and the values in the final ranges are shuffled.

A range is a row with the bounds ``_low`` and ``_high``, its value count ``_size``, and the
number of smaller values in its group, ``_before``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crosstab_metrics.functions.bands import band_of, slice_index
from crosstab_metrics.operators.groups import GroupLookup, Transform
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.settings import MAX_GROUP_ROWS
from crosstab_metrics.sources.scratch import checkpoint, checkpoint_with_metrics

_MIN_VALUES_PER_BAND = 16
_RANGE_COLUMNS = ("_size", "_low", "_high")


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    value: str = "value",
    overlap: Transform | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its ``count`` and the value at each of the named ``ranks``.

    A rank is a zero-based position in ascending order, given as an expression over the ``count``
    column. Values must not be null or NaN.

    For overlapping groups, such as subtotals or rolling windows, ``overlap`` replicates each row
    with the keys of every group it belongs to, preserving its other columns. It is applied only
    to the band counts and the few candidate values, not to all rows.

    Pass precomputed ``value_bands`` as ``bands`` to skip the first pass.
    """
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    band_keys = [*keys, "_band"]
    value_col = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")

    values = _with_band(df, keys, value).select(*band_keys, "_value")
    bands = (
        value_bands(df, keys, value)
        if bands is None
        else bands.select(*band_keys, *_RANGE_COLUMNS)
    )
    if overlap is None:
        target_ranges = _find_target_bands(bands, keys, ranks)
    else:
        target_ranges, values = _find_overlapping_target_bands(
            bands, values, keys, ranks, overlap
        )

    while True:
        constant_ranges = target_ranges.table.where(low == high)
        candidates = target_ranges.join(values).where(
            (low < high) & value_col.between(low, high)
        )
        if target_ranges.is_empty or target_ranges.measures["largest"] <= max_rows:
            return _select_rank_values(ranks, candidates, constant_ranges, keys)

        candidates = checkpoint(candidates)
        values = candidates.select(*band_keys, "_value")
        slice_id = F.when(F.col("_size") > max_rows, slice_index(value_col, low, high))
        slices = _aggregate_ranges(
            candidates.groupBy(*band_keys, "count", "_before", slice_id.alias("_slice"))
        )
        target_slices = _filter_target_ranges(
            ranks, slices.drop("_slice"), [*keys, "_before"]
        )
        target_ranges = _build_range_lookup(
            target_slices.unionByName(constant_ranges), keys
        )


def value_bands(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    also: Callable[[str], Sequence[Column]] = lambda value: (),
) -> DataFrame:
    """Compute one range per group and band (the first pass), plus any aggregates from ``also``."""
    return _aggregate_ranges(
        _with_band(df, keys, value).groupBy(*keys, "_band"), *also("_value")
    )


def _with_band(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.withColumns({"_band": band_of(F.col(value)), "_value": F.col(value)})


def _find_target_bands(
    bands: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> Lookup:
    group_columns = {
        "count": F.sum("_size").over(Window.partitionBy(*keys)),
        "_before": F.lit(0),
    }
    return _build_range_lookup(
        _filter_target_ranges(ranks, bands.withColumns(group_columns), keys), keys
    )


def _find_overlapping_target_bands(
    bands: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    overlap: Transform,
) -> tuple[Lookup, DataFrame]:
    """Return the target bands of overlapping groups and their source values, replicated per group."""
    band_keys = [*keys, "_band"]
    bands, metrics = checkpoint_with_metrics(bands, fill=F.avg("_size"))
    # Merge adjacent sparse bands before ``overlap`` replicates them.
    coarse_band = F.expr(
        f"_band div {math.ceil(_MIN_VALUES_PER_BAND / (metrics['fill'] or 1))}"
    )
    bands = _merge_ranges(bands.withColumn("_band", coarse_band).groupBy(*band_keys))

    expanded_bands = overlap(bands.withColumn("_source", F.struct(*band_keys)))
    target_bands = _find_target_bands(
        _merge_ranges(expanded_bands.groupBy(*band_keys)), keys, ranks
    )
    source_bands = Lookup(
        target_bands.join(expanded_bands, "left_semi").select("_source.*").distinct(),
        band_keys,
    )
    return target_bands, overlap(
        source_bands.join(values.withColumn("_band", coarse_band), "left_semi")
    )


def _build_range_lookup(ranges: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup of ``ranges`` that records the size of the ``largest`` non-constant range."""
    max_range_size = F.expr("max(IF(_low < _high, _size, 0))")
    return GroupLookup(ranges, keys, ["_band"], largest=max_range_size)


def _aggregate_ranges(values: GroupedData, *extra_aggs: Column) -> DataFrame:
    bounds = F.min("_value").alias("_low"), F.max("_value").alias("_high")
    return values.agg(F.count("*").alias("_size"), *bounds, *extra_aggs)


def _merge_ranges(ranges: GroupedData) -> DataFrame:
    return ranges.agg(
        F.sum("_size").alias("_size"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("_before"), F.expr("_before + _size - 1"))


def _filter_target_ranges(
    ranks: Mapping[str, Column], subranges: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Update each subrange's rank offset and keep the subranges that contain a target rank."""
    offset = F.sum("_size").over(
        Window.partitionBy(*parent_keys).orderBy("_low")
    ) - F.col("_size")
    with_offsets = subranges.withColumn("_before", F.col("_before") + offset)
    return with_offsets.where(reduce(or_, map(_contains_rank, ranks.values())))


def _select_rank_values(
    ranks: Mapping[str, Column],
    candidates: DataFrame,
    constant_ranges: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Select each rank's value from a small range's ``candidates`` or a constant range's bound."""
    range_keys = [*keys, "count", "_before", "_size", "_low"]
    sorted_ranges = candidates.groupBy(*range_keys).agg(
        F.sort_array(F.collect_list("_value")).alias("_values")
    )
    ranges = sorted_ranges.unionByName(
        constant_ranges.select(*range_keys), allowMissingColumns=True
    )

    def value_at(rank: Column) -> Column:
        rank_value = F.coalesce(
            F.get("_values", (rank - F.col("_before")).cast("int")), "_low"
        )
        return F.max(F.when(_contains_rank(rank), rank_value))

    return ranges.groupBy(*keys, "count").agg(
        *(value_at(rank).alias(name) for name, rank in ranks.items())
    )
