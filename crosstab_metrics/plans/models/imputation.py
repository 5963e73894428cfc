"""Impute missing amounts to estimate how much the report understates billings.

A series' baseline level takes the most common sign among its amounts (charges, credits or zeros).
Its magnitude is the geometric mean of the amounts with that sign, which is robust to data entry
errors. Series in the same segment (siblings) are correlated, so the best predictor of a missing
amount is how far its siblings in the same record deviate from their own levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.functions.binding import expand_struct, let
from crosstab_metrics.functions.money import safe_ratio
from crosstab_metrics.plans.exports.facts import (
    build_facts,
    parse_validated_amount,
    build_dated_records,
)
from crosstab_metrics.plans.exports.records import Exports
from crosstab_metrics.plans.exports.series import build_series_array
from crosstab_metrics.plans.exports.timeline import forward_fill_amounts
from crosstab_metrics.plans.report.results import compute_country_totals
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import materialize

_POSITION_KEY = ["export_id", "record_no", "col_no"]
_CELL_COLUMNS = [*_POSITION_KEY, "date", *LABEL_COLUMNS]

# Amounts more than this factor above or below the series' level are outliers, not seasonality.
_OUTLIER_FACTOR = 10


def impute_missing_amounts(
    checked_exports: Exports, series_filter: Column | None = None
) -> DataFrame:
    """Return one row per missing cell in the accepted exports, with an ``estimate`` and ``method``.

    The first applicable method is used:

    - ``spacer``: the record has no date and no amounts, so there is nothing to impute and the
      estimate is null;
    - ``no_history``: the series has no amounts, so the estimate is null;
    - ``flat_fee``: the series' constant amount, if it was billed at least three times;
    - ``siblings``: the series' level, scaled by the segment's other amounts in the same record
      relative to their own levels;
    - ``neighbours``: the median of the series' level and its previous and next amounts by date;
    - ``level``: the series' level, for an undated record.

    ``series_filter`` is a predicate on the label columns that selects which cells to impute. All
    series are still used as siblings.
    """
    gaps = _find_missing_cells(checked_exports.where("accepted"))
    gaps = materialize(
        gaps if series_filter is None else gaps.where(series_filter), "gaps"
    )
    level = F.col("level")
    before = F.coalesce("before", level)
    after = F.coalesce("after", level)
    median = F.greatest(
        F.least(before, after), F.least(F.greatest(before, after), level)
    )

    def build_estimate(amount: Column, method: str) -> Column:
        return F.struct(amount.alias("estimate"), F.lit(method).alias("method"))

    estimate = (
        F.when(F.col("is_spacer"), build_estimate(F.lit(None).cast("double"), "spacer"))
        .when(level.isNull(), build_estimate(level, "no_history"))
        .when(F.col("is_flat"), build_estimate(level, "flat_fee"))
        .when(
            F.col("factor").isNotNull(),
            build_estimate(level * F.col("factor"), "siblings"),
        )
        .when(F.col("date").isNotNull(), build_estimate(median, "neighbours"))
        .otherwise(build_estimate(level, "level"))
    )
    needs_neighbours = F.expr("factor IS NULL AND NOT is_flat AND date IS NOT NULL")
    unresolved = gaps.where(needs_neighbours)
    enriched = unresolved.join(
        _find_adjacent_amounts(checked_exports, unresolved).hint("merge"),
        _POSITION_KEY,
        "left",
    )
    all_gaps = enriched.unionByName(
        gaps.where(~needs_neighbours), allowMissingColumns=True
    )
    return all_gaps.select(*_CELL_COLUMNS, expand_struct(estimate))


def understated_billings(
    checked_exports: Exports, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each country's reported billings and the estimated total of its missing cells."""
    reported = compute_country_totals(build_facts(checked_exports), rules=rules)
    missing_cells = impute_missing_amounts(checked_exports, rules.is_country()).where(
        "method != 'spacer'"
    )
    estimated = missing_cells.selectExpr("subtype AS country", "method", "estimate")
    combined = reported.unionByName(estimated, allowMissingColumns=True)
    totals = combined.groupBy("country").agg(
        F.coalesce(F.sum("billings"), F.lit(0.0)).alias("billings"),
        F.count("method").alias("missing_cells"),
        F.count("estimate").alias("estimated_cells"),
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("missing_billings"),
    )
    missing_billings = F.col("missing_billings")
    return totals.withColumn(
        "missing_share",
        safe_ratio(missing_billings, F.col("billings") + missing_billings),
    )


def _find_missing_cells(accepted_exports: Exports) -> DataFrame:
    """Return the missing cells with their series' baseline level and sibling scaling ``factor``.

    The factor is the geometric mean of the siblings' amount-to-level ratios, excluding outliers.
    Siblings share a record, so it is computed per record and only missing cells are exploded.
    """
    layout = accepted_exports.layout

    def get_cell(series: Column) -> Column:
        return F.get("amount_cells", series["col_no"] - layout.first_series_column)

    def is_gap(series: Column) -> Column:
        return layout.is_missing(get_cell(series))

    def ratio_to_level(series: Column) -> Column:
        amount = parse_validated_amount(get_cell(series), layout)
        return F.when(~series["is_flat"], F.try_divide(amount, series["level"]))

    def find_segment_gaps(siblings: Column) -> Column:
        ratios = F.transform(siblings, ratio_to_level)
        inlier_ratios = F.filter(
            ratios, lambda ratio: ratio.between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
        )
        factor = let(inlier_ratios, _geometric_mean)
        return F.struct(
            F.filter(siblings, is_gap).alias("gaps"), factor.alias("factor")
        )

    segments = _group_series_by_segment(
        build_series_array(accepted_exports), F.col("usual")
    )
    records = build_dated_records(
        accepted_exports.join(_compute_series_baselines(accepted_exports)),
        segments=segments,
    )
    is_spacer = F.isnull("date") & F.forall("amount_cells", layout.is_missing)
    incomplete_segments = F.filter(
        "segments", lambda siblings: F.exists(siblings, is_gap)
    )
    return (
        records.withColumn("is_spacer", is_spacer)
        .select("*", F.inline(F.transform(incomplete_segments, find_segment_gaps)))
        # ``gaps`` is never empty, but plain ``inline`` would make Spark add a filter to check that.
        .select("*", F.inline_outer("gaps"))
        .withColumn("type", F.coalesce("type", "wrapped_type"))
        .select(*_CELL_COLUMNS, "is_spacer", "level", "is_flat", "factor")
    )


def _group_series_by_segment(series: Column, baselines: Column) -> Column:
    """Group an export's series, with their labels and baselines, into one array per segment."""

    def attach_baseline(labels: Column, baseline: Column) -> Column:
        return F.struct(
            *(labels[name].alias(name) for name in ("col_no", *LABEL_COLUMNS)),
            *(baseline[name].alias(name) for name in ("level", "is_flat")),
        )

    def group_by_segment(all_series: Column) -> Column:
        return F.transform(
            F.array_distinct(all_series["segment"]),
            lambda segment: F.filter(
                all_series, lambda s: s["segment"].eqNullSafe(segment)
            ),
        )

    return let(F.zip_with(series, baselines, attach_baseline), group_by_segment)


def _geometric_mean(ratios: Column) -> Column:
    log_sum = F.aggregate(ratios, F.lit(0.0), lambda acc, ratio: acc + F.log(ratio))
    return F.exp(F.try_divide(log_sum, F.size(ratios)))


def _find_adjacent_amounts(checked_exports: Exports, gaps: DataFrame) -> DataFrame:
    """Find the amounts ``before`` and ``after`` missing cells, only for the series in ``gaps``."""
    gap_columns = gaps.groupBy("export_id").agg(
        F.collect_set("col_no").alias("unguided")
    )
    filled = forward_fill_amounts(
        checked_exports.join(gap_columns), look_ahead=True, only="unguided"
    )
    return filled.selectExpr(*_POSITION_KEY, "value AS before", "next_value AS after")


def _compute_series_baselines(accepted_exports: Exports) -> DataFrame:
    """Compute each series' ``level`` and ``is_flat`` flag, as one ``usual`` array per export."""
    cells = accepted_exports.body().select("export_id", F.posexplode("amount_cells"))
    amounts = cells.withColumn(
        "value", parse_validated_amount(F.col("col"), accepted_exports.layout)
    )
    is_constant = F.min("value") == F.max("value")

    def aggregate_for_sign(sign: int) -> Column:
        amount_count = F.count_if(F.signum("value") == sign)
        level = (
            sign * F.exp(F.avg(F.log(sign * F.col("value")))) if sign else F.lit(0.0)
        )
        return F.when(
            amount_count > 0,
            F.struct(amount_count.alias("amounts"), level.alias("level")),
        )

    dominant_sign_level = F.greatest(*map(aggregate_for_sign, (1, 0, -1)))["level"]
    baselines = amounts.groupBy("export_id", "pos").agg(
        F.when(is_constant, F.min("value"))
        .otherwise(dominant_sign_level)
        .alias("level"),
        (is_constant & (F.count("value") >= 3)).alias("is_flat"),
    )
    sorted_baselines = F.sort_array(F.collect_list(F.struct("pos", "level", "is_flat")))
    return baselines.groupBy("export_id").agg(sorted_baselines.alias("usual"))
