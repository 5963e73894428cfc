"""Aggregate each series into one row of monthly totals, bounded in size by the number of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.operators.groups import collect_groups


def monthly_series(facts: DataFrame) -> DataFrame:
    """Return one row per series with dated facts, with a sorted array of its non-empty ``months``.

    Each element is a struct of ``month`` (a ``month_index``) and ``total``. Each year's totals are
    packed into one row, so the series keys are shuffled once per year instead of once per month.
    """
    dated_facts = facts.where("date IS NOT NULL").withColumn("month", F.month("date"))
    sums_sql = ", ".join(
        f"sum(value) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    yearly = dated_facts.groupBy(*SERIES_KEYS, F.year("date").alias("year")).agg(
        F.expr(f"array({sums_sql}) AS totals")
    )
    sorted_years = F.sort_array(F.collect_list(F.struct("year", "totals")))
    months_sql = """flatten(transform(years, y ->
        transform(y.totals, (total, i) -> named_struct('month', y.year * 12 + i, 'total', total))
    ))"""
    return collect_groups(yearly, SERIES_KEYS, sorted_years.alias("years")).selectExpr(
        *SERIES_KEYS, f"filter({months_sql}, m -> m.total IS NOT NULL) AS months"
    )
