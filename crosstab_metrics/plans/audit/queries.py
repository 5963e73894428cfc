"""Data-quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.plans.audit import deliveries, facts, loading
from crosstab_metrics.plans.exports.records import open_exports
from crosstab_metrics.plans.exports.validation import check_exports
from crosstab_metrics.sources.tables import billing_facts, export_files, export_lines


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimensions, fact and missing-cell counts, total and date range per accepted export."""
    return loading.compute_control_totals(check_exports(export_lines(spark, data_dir)))


def missing_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens silently converted to null, such as a country labelled NA, by cell type."""
    return loading.missing_token_census(open_exports(export_lines(spark, data_dir)))


def wrap_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each period total relies on Types wrapped around from the last column."""
    return loading.wrap_fill_impact(check_exports(export_lines(spark, data_dir)))


def misread_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates in day-first exports that are misparsed as month-first."""
    return loading.misread_dates(check_exports(export_lines(spark, data_dir)))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports delivered more than once, which the report would double-count."""
    exports = open_exports(export_lines(spark, data_dir))
    return deliveries.find_duplicate_exports(exports, export_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series added, removed or duplicated between successive deliveries of a file."""
    checked_exports = check_exports(export_lines(spark, data_dir))
    return deliveries.header_drift(checked_exports, export_files(spark, data_dir))


def restated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts added, removed or changed between successive deliveries of a file."""
    checked_exports = check_exports(export_lines(spark, data_dir))
    return deliveries.restated_cells(checked_exports, export_files(spark, data_dir))


def overstated_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much superseded deliveries overstate each country's total."""
    checked_exports = check_exports(export_lines(spark, data_dir))
    return deliveries.overstated_billings(
        checked_exports, export_files(spark, data_dir)
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that each report section includes, and those it excludes by reason."""
    return facts.report_coverage(billing_facts(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source Total series that differ from the sum of their detail series."""
    return facts.find_unreconciled_subtotals(billing_facts(spark, data_dir))


def repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that are duplicated in the master table."""
    return facts.repeated_facts(billing_facts(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one label across multiple report rows."""
    return facts.label_variants(billing_facts(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months in each series."""
    return facts.series_gaps(billing_facts(spark, data_dir))
