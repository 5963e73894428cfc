"""Linear trends fitted to each series' monthly billings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.functions.dates import month_index_to_date
from crosstab_metrics.operators.monthly import monthly_series


def series_trends(facts: DataFrame, min_months: int = 3) -> DataFrame:
    """Return each series' least-squares ``slope`` per month and the fitted value of its last month.

    Months without facts count as elapsed time and are not treated as zeros.
    """
    month, total = F.col("month"), F.col("total")
    slope = F.regr_slope(total, month)
    observations = monthly_series(facts).select(*SERIES_KEYS, F.inline_outer("months"))
    trends = observations.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("months"),
        month_index_to_date(F.max(month)).alias("last_month"),
        slope.alias("slope"),
        (F.avg(total) + slope * (F.max(month) - F.avg(month))).alias("fitted_last"),
    )
    return trends.where(F.col("months") >= min_months)
