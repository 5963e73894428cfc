"""Entry points that run the analyses on the master table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.plans.analysis import (
    clipping,
    distributions,
    estimates,
    outliers,
    totals,
)
from crosstab_metrics.sources.scratch import new_scratch_path
from crosstab_metrics.sources.tables import billing_facts


def country_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billings per country and year, pivoted by month."""
    return totals.country_month_crosstab(billing_facts(spark, data_dir))


def country_billing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billings by country, segment and year, with all subtotals."""
    return totals.country_billing_cube(billing_facts(spark, data_dir))


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billings per country, with year-to-date and year-over-year figures."""
    return totals.country_growth(billing_facts(spark, data_dir))


def top_countries_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by billings in each segment, with their share."""
    return totals.rank_top_countries(billing_facts(spark, data_dir))


def country_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billings by two-letter country code, merging labels that the report lists separately."""
    return totals.country_code_totals(billing_facts(spark, data_dir))


def period_totals_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market totals by period for every monthly start date."""
    return totals.period_totals_by_cutoff(billing_facts(spark, data_dir))


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve descriptive statistics for every series."""
    return distributions.series_statistics(billing_facts(spark, data_dir))


def segment_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve descriptive statistics at the overall, segment, period and year levels."""
    return distributions.statistics_rollup(billing_facts(spark, data_dir))


def rolling_segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's rolling statistics over the trailing twelve months."""
    return distributions.rolling_statistics(billing_facts(spark, data_dir))


def segment_robust_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-segment statistics that are robust to data entry errors."""
    return distributions.robust_statistics(billing_facts(spark, data_dir))


def segment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and totals per segment and amount band."""
    return distributions.histogram(billing_facts(spark, data_dir))


def sigma_clipped_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's mean and spread once far-out amounts have been removed again and again."""
    return clipping.sigma_clipped_statistics(billing_facts(spark, data_dir))


def score_facts_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact with its z-score within its segment."""
    return outliers.compute_z_scores(billing_facts(spark, data_dir))


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts outside their segment's interquartile range (IQR) fences."""
    return outliers.segment_outliers(billing_facts(spark, data_dir))


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts far from their series' median, such as cents entered as euros."""
    return outliers.series_anomalies(billing_facts(spark, data_dir))


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's quartiles in a single pass, with at most 0.1% rank error."""
    return estimates.segment_quartiles(billing_facts(spark, data_dir))


def approx_quartile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches, then estimate yearly and all-time quartiles from the sketches alone."""
    sketch_path = new_scratch_path(spark, "sketches")
    store = estimates.write_monthly_sketches(
        billing_facts(spark, data_dir), sketch_path
    )
    return estimates.roll_up_quartiles(store.read("sketches"))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources and series per country and year."""
    return estimates.estimate_country_distinct_counts(billing_facts(spark, data_dir))
