"""Billing report queries over the master table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.plans.report import job, results
from crosstab_metrics.plans.report.publish import read_totals_with_position, read_report
from crosstab_metrics.sources.scratch import new_scratch_path
from crosstab_metrics.sources.tables import billing_facts


def billings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total billings for each country-like subtype."""
    return results.billings_by_country(billing_facts(spark, data_dir))


def billings_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total Market billings of each period, from 1 January 2016 on."""
    return results.billings_by_period(billing_facts(spark, data_dir))


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve descriptive statistics for the amounts in each segment."""
    return results.segment_statistics(billing_facts(spark, data_dir))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three report tables and return the totals read back from the output."""
    published = job.publish_report(
        billing_facts(spark, data_dir), new_scratch_path(spark, "report")
    )
    return read_totals_with_position(read_report(published))
