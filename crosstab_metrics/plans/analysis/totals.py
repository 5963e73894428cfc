"""Detailed breakdowns of the report totals.

Every function first aggregates the facts by label and month or year, using partial
aggregation. Windows, pivots and cubes then run on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.functions.dates import month_index_to_date, month_index
from crosstab_metrics.functions.labels import country_codes
from crosstab_metrics.functions.money import safe_ratio, round_to_cents
from crosstab_metrics.plans.report.results import (
    sum_subtotals,
    count_and_sum,
    compute_country_totals,
    drop_null_segments,
)
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import checkpoint_with_metrics


def country_month_crosstab(
    facts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Pivot billings per country and year into ``m01`` to ``m12``. Months without facts are null."""
    dated_facts = facts.where("date IS NOT NULL")
    monthly_totals = compute_country_totals(
        dated_facts,
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        rules=rules,
    )
    month_exprs = (
        f"sum(billings) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
    )
    return monthly_totals.groupBy("country", "year").agg(
        *map(F.expr, month_exprs), F.sum("billings").alias("billings")
    )


def country_billing_cube(facts: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Build a cube of country billings over country, segment and year.

    The ``by_`` flags distinguish subtotal rows from groups with a null segment or date.
    """
    dimensions = ["country", "segment", "year"]
    base_totals = compute_country_totals(
        facts, "segment", F.year("date").alias("year"), rules=rules
    )
    flags = {f"by_{name}": F.grouping(name) == 0 for name in dimensions}
    cube = base_totals.cube(*dimensions).agg(
        *(f.alias(name) for name, f in flags.items()), *sum_subtotals()
    )
    return cube.select(*flags, *dimensions, "facts", "billings")


def country_growth(facts: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute monthly billings per country, with year-to-date totals and year-over-year ratios."""
    dated_facts = facts.where("date IS NOT NULL")
    monthly_totals = compute_country_totals(
        dated_facts, month_index("date").alias("number"), rules=rules
    )
    month_idx = F.col("number")
    ytd_window = Window.partitionBy("country", F.floor(month_idx / 12)).orderBy(
        month_idx
    )
    prior_year_window = (
        Window.partitionBy("country").orderBy(month_idx).rangeBetween(-12, -12)
    )
    return monthly_totals.withColumn(
        "prior_year", F.first("billings").over(prior_year_window)
    ).select(
        "country",
        month_index_to_date(month_idx).alias("month"),
        "billings",
        F.sum("billings").over(ytd_window).alias("year_to_date"),
        "prior_year",
        safe_ratio(F.col("billings"), F.col("prior_year")).alias("ratio"),
    )


def rank_top_countries(
    facts: DataFrame, top_n: int = 5, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the ``top_n`` countries per segment, with their share of its total country billings.

    Countries are ranked by whole cents, then by name, so summation order cannot affect ties.
    """
    totals = compute_country_totals(drop_null_segments(facts), "segment", rules=rules)
    rank_window = Window.partitionBy("segment").orderBy(
        round_to_cents(F.col("billings")).desc(), "country"
    )
    top_countries = totals.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    segment_totals = totals.groupBy("segment").agg(
        F.sum("billings").alias("segment_billings")
    )
    share = safe_ratio(F.col("billings"), F.col("segment_billings"))
    return top_countries.join(segment_totals, "segment").select(
        "segment", "position", "country", "billings", share.alias("share")
    )


def country_code_totals(facts: DataFrame) -> DataFrame:
    """Sum billings by two-letter country code across all labels that contain the code.

    A label with several codes counts in full for each; ``shared_billings`` is that portion.
    """
    label_totals = facts.groupBy("subtype").agg(*count_and_sum())
    codes = country_codes(F.col("subtype"))
    shared_billings = F.when(F.size(codes) > 1, F.col("billings")).otherwise(0.0)
    return (
        label_totals.withColumn("code", F.explode(codes))
        .groupBy("code")
        .agg(
            F.count("*").alias("labels"),
            *sum_subtotals(),
            F.sum(shared_billings).alias("shared_billings"),
        )
    )


def period_totals_by_cutoff(
    facts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the period totals that the report would show for each monthly cutoff date.

    The cutoffs are the months with at least one Market fact. A period's reverse running total
    for a month applies to every cutoff after its previous month with data, up to that month.
    """
    market_facts = facts.where(rules.is_market()).dropna(subset=["date", "period"])
    monthly_totals, metrics = checkpoint_with_metrics(
        market_facts.groupBy("period", month_index("date").alias("month")).agg(
            *count_and_sum()
        ),
        earliest=F.min("month"),
    )
    desc_window = Window.partitionBy("period").orderBy(F.desc("month"))
    first_cutoff = F.coalesce(
        F.lead("month").over(desc_window) + 1, F.lit(metrics["earliest"])
    )
    running_totals = monthly_totals.select(
        "period",
        F.sequence(first_cutoff, "month").alias("cutoffs"),
        *(F.sum(name).over(desc_window).alias(name) for name in ("facts", "billings")),
    )
    exploded_totals = running_totals.withColumn("month", F.explode("cutoffs"))
    cutoff_totals = exploded_totals.join(
        monthly_totals.select("month").distinct(), "month", "left_semi"
    )
    return cutoff_totals.select(
        month_index_to_date(F.col("month")).alias("cutoff"),
        "period",
        "facts",
        "billings",
    )
