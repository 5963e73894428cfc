"""Model queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.plans.exports.validation import check_exports
from crosstab_metrics.plans.models import forecast, imputation, seasons, trends
from crosstab_metrics.sources.tables import billing_facts, export_lines


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' monthly billings."""
    return trends.series_trends(billing_facts(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Forecast each series' billings for ``year`` from prior years, alongside the actuals."""
    return forecast.forecast_series(billing_facts(spark, data_dir), year)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Compute forecast and baseline errors for each month of ``year``."""
    return forecast.forecast_accuracy(forecast_series(spark, data_dir, year))


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into four clusters by seasonal billing profile."""
    return seasons.seasonal_clusters(billing_facts(spark, data_dir))


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing amounts in the accepted exports."""
    return imputation.impute_missing_amounts(
        check_exports(export_lines(spark, data_dir))
    )


def understated_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each country's total is understated because of missing amounts."""
    return imputation.understated_billings(check_exports(export_lines(spark, data_dir)))
