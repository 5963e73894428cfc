"""Compute the three report tables from a fact table.

The aggregations accept extra grouping columns, ``group_cols``, to compute many reports at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.summary import summarize, summarize_many
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import checkpoint


class Report(NamedTuple):
    countries: DataFrame
    periods: DataFrame
    segments: DataFrame


def build_report(
    facts: DataFrame, *group_cols: str, rules: Rules = STANDARD_RULES
) -> Report:
    """Build all three tables, each sorted by label. Country and period totals share one scan."""
    period = F.when(rules.counts_for_period(), F.col("period")).alias("period")
    sums = facts.groupBy(*group_cols, "subtype", period).agg(
        F.sum("value").alias("value")
    )
    subtotals, segments = run_concurrently(
        facts.sparkSession,
        lambda: checkpoint(sums),
        lambda: segment_statistics(facts, *group_cols),
    )
    periods = _aggregate_by_period(subtotals.where("period IS NOT NULL"), *group_cols)
    return Report(
        billings_by_country(subtotals, *group_cols, rules=rules), periods, segments
    )


def billings_by_country(
    facts: DataFrame, *group_cols: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return total billings for each country-like subtype, across all dates and types."""
    totals = compute_country_totals(facts, *group_cols, rules=rules)
    return totals.select(*group_cols, "country", "billings").orderBy(
        *group_cols, "country"
    )


def billings_by_period(
    facts: DataFrame, *group_cols: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return total recent Market billings per period. A period is a label, not a time range."""
    return _aggregate_by_period(facts.where(rules.counts_for_period()), *group_cols)


def _aggregate_by_period(eligible_facts: DataFrame, *group_cols: str) -> DataFrame:
    totals = eligible_facts.groupBy(*group_cols, "period").agg(
        F.sum("value").alias("billings")
    )
    return totals.orderBy(*group_cols, "period")


def segment_statistics(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute twelve exact descriptive statistics for the amounts in each segment."""
    summarize_fn = summarize_many if group_cols else summarize
    return summarize_fn(drop_null_segments(facts), [*group_cols, "segment"]).orderBy(
        *group_cols, "segment"
    )


def drop_null_segments(facts: DataFrame) -> DataFrame:
    """Drop facts with a null segment."""
    return facts.where("segment IS NOT NULL")


def count_and_sum() -> tuple[Column, Column]:
    """Return the ``facts`` count and ``billings`` sum expressions for individual fact rows."""
    return F.count("*").alias("facts"), F.sum("value").alias("billings")


def sum_subtotals() -> tuple[Column, Column]:
    """Return the aggregate expressions that roll up ``facts`` and ``billings`` subtotals."""
    return F.sum("facts").alias("facts"), F.sum("billings").alias("billings")


def compute_country_totals(
    facts: DataFrame, *group_cols: Column | str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the ``facts`` count and total ``billings`` for each ``country``."""
    totals = facts.groupBy("subtype", *group_cols).agg(*count_and_sum())
    # Referencing the count blocks predicate pushdown, which would run the regex on every fact.
    countries = totals.where((F.col("facts") == 0) | rules.is_country())
    return countries.withColumnRenamed("subtype", "country")


def explode_by_section(facts: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Explode each fact into one row per applicable total, keyed by ``section`` and ``label``."""
    labelled = facts.withColumns(
        {
            "_country": F.when(rules.is_country(), F.col("subtype")),
            "_period": F.when(rules.counts_for_period(), F.col("period")),
        }
    )
    stack_sql = "stack(2, 'country', _country, 'period', _period) AS (section, label)"
    return (
        labelled.selectExpr(stack_sql, "*")
        .where("label IS NOT NULL")
        .drop("_country", "_period")
    )
