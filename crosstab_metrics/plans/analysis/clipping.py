"""Sigma clipping: dropping far-out amounts again and again, without a scan for every step.

Each segment's amounts are summarised as a bounded list of pieces, each the count, mean, spread
and bounds of a run of neighbouring values. The whole clipping is played through on the pieces.
If no cut falls inside a piece, the outcome is exact. Otherwise the pieces near the cuts are
split by one more scan and the clipping is played again. Two to four scans usually settle it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crosstab_metrics.functions.bands import NUM_SLICES, band_of, slice_index
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.moments import moments
from crosstab_metrics.operators.shipping import register_pickle_by_value
from crosstab_metrics.plans.report.results import drop_null_segments
from crosstab_metrics.settings import MAX_GROUP_ROWS
from crosstab_metrics.sources.scratch import checkpoint_with_metrics

register_pickle_by_value(__name__)

_PIECE_COLUMNS = ["segment", "band", "count", "mean", "m2", "min", "max"]
# An unresolved segment returns its pieces, some flagged to ``split``. A resolved segment returns one
# row summarising its retained values, with its ``total`` count before clipping and its ``rounds``.
_CLIPPED_SCHEMA = (
    "segment string, band int, count bigint, mean double, m2 double, min double, max double, "
    "split boolean, total bigint, rounds int"
)


def sigma_clipped_statistics(
    facts: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute per-segment statistics after iteratively clipping at ``sigmas`` standard deviations.

    Clipping stops when an iteration drops nothing or after ``max_iterations``. ``rounds`` is the
    number of iterations that dropped values, and ``kept`` the number retained out of ``count``.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values = drop_null_segments(facts).select(
        "segment", band_of(value).alias("band"), value
    )
    pieces = _aggregate_pieces(values.groupBy("segment", "band"))
    max_tail_rows = MAX_GROUP_ROWS.of(facts.sparkSession)
    results = None
    while True:
        clipped, metrics = checkpoint_with_metrics(
            _clip_segments(pieces, sigmas, max_iterations, max_tail_rows),
            to_split=F.count_if("split"),
        )
        resolved = clipped.where("total IS NOT NULL")
        results = resolved if results is None else results.union(resolved)
        if not metrics["to_split"]:
            break
        pieces_to_split = clipped.where("split").selectExpr(
            "segment", "band", "count AS size", "min AS low", "max AS high"
        )
        matched_values = (
            Lookup(pieces_to_split, ["segment", "band"])
            .join(values)
            .where(value.between(low, high))
        )
        slice_key = F.when(
            F.col("size") > NUM_SLICES, slice_index(value, low, high)
        ).otherwise(value)
        unsplit_pieces = clipped.where("total IS NULL AND NOT split").select(
            *_PIECE_COLUMNS
        )
        pieces = unsplit_pieces.union(
            _aggregate_pieces(matched_values.groupBy("segment", "band", low, slice_key))
        )
        max_tail_rows = 0

    std_sql = "CASE WHEN count > 1 THEN sqrt(m2 / (count - 1)) END AS std"
    return results.selectExpr(
        "segment",
        "total AS count",
        "count AS kept",
        "rounds",
        "mean",
        std_sql,
        "min",
        "max",
    )


def _aggregate_pieces(values: GroupedData) -> DataFrame:
    return values.agg(*moments()).select(*_PIECE_COLUMNS)


def _clip_segments(
    pieces: DataFrame, sigmas: float, max_iterations: int, max_tail_rows: int
) -> DataFrame:
    def clip_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _clip_segment(
            pdf.sort_values("min"), sigmas, max_iterations, max_tail_rows
        )

    return pieces.groupBy("segment").applyInPandas(clip_group, _CLIPPED_SCHEMA)


def _clip_segment(
    pieces: pd.DataFrame, sigmas: float, max_iterations: int, max_tail_rows: int
) -> pd.DataFrame:
    """Clip one segment's sorted pieces, classifying any that straddle a threshold by their mean.

    If that approximation is used, the pieces around every threshold are flagged for splitting. To
    save further scans, so are the entire tails if they hold at most ``max_tail_rows`` values.
    """
    counts, means, m2s, lows, highs = (
        pieces[name].to_numpy() for name in _PIECE_COLUMNS[2:]
    )

    def merge_moments(mask: np.ndarray) -> tuple[int, float, float]:
        count, low = counts[mask].sum(), lows[mask][0]
        mean = low + counts[mask] @ (means[mask] - low) / count
        return count, mean, m2s[mask].sum() + counts[mask] @ (means[mask] - mean) ** 2

    keep_mask = np.ones(len(pieces), bool)
    near_threshold = np.zeros(len(pieces), bool)
    iterations, is_approximate = 0, False
    count, mean, m2 = merge_moments(keep_mask)
    while iterations < max_iterations and m2 > 0:
        max_deviation = sigmas * np.sqrt(m2 / (count - 1))
        fully_inside = (mean - lows <= max_deviation) & (highs - mean <= max_deviation)
        fully_outside = (mean - highs > max_deviation) | (lows - mean > max_deviation)
        is_approximate |= (keep_mask & ~fully_inside & ~fully_outside).any()
        for index in np.searchsorted(
            lows, [mean - max_deviation, mean + max_deviation]
        ):
            near_threshold[max(index - 2, 0) : index + 1] = True
        next_mask = keep_mask & (fully_inside | (np.abs(means - mean) <= max_deviation))
        if (next_mask == keep_mask).all() or not next_mask.any():
            break
        keep_mask, iterations = next_mask, iterations + 1
        count, mean, m2 = merge_moments(keep_mask)

    if is_approximate:
        tail_mask = np.abs(means - mean) > max_deviation * 2 / 3
        split_mask = near_threshold | (
            tail_mask & (counts[tail_mask].sum() <= max_tail_rows)
        )
        return pieces.assign(split=split_mask & (lows < highs), total=None, rounds=None)
    stats = {
        "count": count,
        "mean": mean,
        "m2": m2,
        "min": lows[keep_mask][0],
        "max": highs[keep_mask][-1],
    }
    return pieces.head(1).assign(
        **stats, split=False, total=counts.sum(), rounds=iterations
    )
