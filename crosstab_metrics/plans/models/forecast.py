"""Twelve-month forecasts per series, using a linear trend with multiplicative monthly seasonality.

Trend and seasonality are fitted alternately by iteratively reweighted least squares. Outlier months
are downweighted so that a 100x data entry error or a duplicate load does not distort the forecast.
Spark aggregates the facts by month, and NumPy then fits the series in vectorized batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.functions.binding import expand_struct
from crosstab_metrics.functions.dates import month_index_to_date
from crosstab_metrics.operators.monthly import monthly_series
from crosstab_metrics.operators.quantiles import quantiles
from crosstab_metrics.operators.shipping import register_pickle_by_value
from crosstab_metrics.sources.scratch import checkpoint

register_pickle_by_value(__name__)

_NUM_REFITS = 6
# A month's weight is halved when its error reaches this multiple of the series' median error.
_HALF_WEIGHT_ERROR = 3.5
# Prior weight that shrinks the seasonal factor towards 1 for months observed at most once, since
# a single observation cannot distinguish a seasonal peak from a data entry error.
_SEASON_PRIOR = 0.2
# Keeps the slope near zero when all weight is concentrated in a single month.
_RIDGE_PENALTY = 0.01
_EPSILON = 1e-300


def forecast_series(facts: DataFrame, year: int, min_months: int = 24) -> DataFrame:
    """Return the ``forecast`` from prior years and the ``actual`` total for each month of ``year``.

    Only series with facts in at least ``min_months`` earlier months are included. ``baseline`` is
    the mean of those months and serves as a benchmark.
    """
    start_month = year * 12
    history_and_actuals = F.struct(
        F.filter("months", lambda m: m["month"] < start_month).alias("history"),
        F.map_from_entries(
            F.filter("months", lambda m: m["month"] >= start_month)
        ).alias("actuals"),
    )
    series = monthly_series(facts).select(
        *SERIES_KEYS, expand_struct(history_and_actuals)
    )

    @F.pandas_udf("baseline double, forecasts array<double>")
    def predict(months: pd.Series, totals: pd.Series) -> pd.DataFrame:
        forecasts = _forecast_next_twelve_months(months - start_month, totals)
        return pd.DataFrame({"baseline": totals.map(np.mean), "forecasts": forecasts})

    fitted = series.where(F.size("history") >= min_months).withColumn(
        "fit", predict("history.month", "history.total")
    )
    monthly_forecasts = fitted.select(
        *SERIES_KEYS, "actuals", "fit.baseline", F.posexplode_outer("fit.forecasts")
    )
    month = F.col("pos") + start_month
    return monthly_forecasts.select(
        *SERIES_KEYS,
        month_index_to_date(month).alias("month"),
        F.try_element_at("actuals", month).alias("actual"),
        "baseline",
        F.col("col").alias("forecast"),
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile absolute error per forecast month and ``method``."""
    errors = forecasts.where("actual IS NOT NULL").selectExpr(
        "month",
        "stack(2, 'baseline', abs(baseline - actual), 'forecast', abs(forecast - actual))"
        " AS (method, error)",
    )
    probabilities = {"median_error": 0.5, "p90_error": 0.9}
    accuracy = quantiles(
        checkpoint(errors), ["month", "method"], probabilities, "error"
    )
    return accuracy.withColumnRenamed("count", "series")


def _forecast_next_twelve_months(offsets: pd.Series, totals: pd.Series) -> pd.Series:
    """Forecast months 0 to 11 from each series' ``totals`` at negative month ``offsets``."""
    num_series = len(offsets)
    if not num_series:
        return pd.Series([], dtype=object)
    series_idx = np.repeat(np.arange(num_series), offsets.map(len))
    time = np.concatenate(offsets.to_list())
    observed = np.concatenate(totals.to_list())
    season_idx = series_idx * 12 + time % 12

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.bincount(series_idx, values, num_series)

    def sum_by_season(values: np.ndarray) -> np.ndarray:
        return np.bincount(season_idx, values, num_series * 12)

    def median_by_series(values: np.ndarray) -> np.ndarray:
        return pd.Series(values).groupby(series_idx).median().to_numpy()

    # Normalize each series by its own magnitude to avoid overflow when squaring.
    scale = sum_by_series(np.abs(observed)) + _EPSILON
    observed = observed / scale[series_idx]
    level = median_by_series(observed)
    slope = np.zeros(num_series)
    factors = np.ones(num_series * 12)
    prior_weight = _SEASON_PRIOR * (sum_by_season(np.ones(len(season_idx))) < 2)
    for _ in range(_NUM_REFITS):
        seasonal = factors[season_idx]
        error = np.abs(
            observed - (level[series_idx] + slope[series_idx] * time) * seasonal
        )
        weight = 1 / (
            1
            + (
                error
                / (_HALF_WEIGHT_ERROR * median_by_series(error)[series_idx] + 1e-12)
            )
            ** 2
        )

        trend_weight = weight * seasonal**2
        weighted_obs = weight * seasonal * observed
        mean_time = sum_by_series(trend_weight * time) / (
            sum_by_series(trend_weight) + _EPSILON
        )
        dt = time - mean_time[series_idx]
        slope = sum_by_series(weighted_obs * dt) / (
            sum_by_series(trend_weight * (dt**2 + _RIDGE_PENALTY)) + _EPSILON
        )
        level = (
            sum_by_series(weighted_obs) / (sum_by_series(trend_weight) + _EPSILON)
            - slope * mean_time
        )

        trend = level[series_idx] + slope[series_idx] * time
        mean_squared_trend = sum_by_series(weight * trend**2) / sum_by_series(weight)
        prior = prior_weight * np.repeat(mean_squared_trend, 12) + _EPSILON
        factors = (sum_by_season(weight * trend * observed) + prior) / (
            sum_by_season(weight * trend**2) + prior
        )

    projected_trend = level[:, None] + slope[:, None] * np.arange(12)
    return pd.Series(
        list(projected_trend * factors.reshape(num_series, 12) * scale[:, None]),
        offsets.index,
    )
