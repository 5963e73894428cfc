"""Queries that read, validate and reshape the exports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.plans.exports import (
    facts,
    pivot,
    salvage,
    series,
    timeline,
    validation,
)
from crosstab_metrics.plans.exports.records import open_exports
from crosstab_metrics.plans.exports.validation import check_exports
from crosstab_metrics.sources.csv_files import read_export_files
from crosstab_metrics.sources.multiline import join_quoted_lines
from crosstab_metrics.sources.scratch import new_scratch_path
from crosstab_metrics.sources.tables import (
    billing_facts,
    edited_export_lines,
    export_files,
    export_lines,
)


def unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates and amounts that cause an export to be rejected, for the sender to fix."""
    return validation.unparsable_cells(open_exports(export_lines(spark, data_dir)))


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation status, with error counts by type."""
    lines = export_lines(spark, data_dir)
    export_ids = (
        export_files(spark, data_dir)
        .select("export_id")
        .union(lines.select("export_id"))
    )
    validation_results = validation.verdicts(
        check_exports(lines), export_ids.distinct()
    )
    return validation_results.drop("reasons", "unclosed_quotes")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of every series column in each export."""
    return series.series_catalog(open_exports(export_lines(spark, data_dir)))


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot body cells into an untyped staging table with their date and header cells."""
    return facts.unpivot_cells(open_exports(export_lines(spark, data_dir)))


def carry_amounts_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each missing amount with the last reported value in its series."""
    return timeline.forward_fill_amounts(check_exports(export_lines(spark, data_dir)))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every body record, accepting any common date format."""
    return timeline.free_form_dates(open_exports(export_lines(spark, data_dir)))


def parse_edited_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-form date of every body record in the manually edited exports."""
    records = join_quoted_lines(edited_export_lines(spark, data_dir))
    return timeline.free_form_dates(open_exports(records.where("line IS NOT NULL")))


def salvage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that can be recovered from rejected exports."""
    checked_exports = check_exports(export_lines(spark, data_dir))
    return salvage.salvage_exports(
        checked_exports, new_scratch_path(spark, "salvage")
    ).read("facts")


def write_crosstab_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one monthly cross-tab per segment, and return the facts read back from the files."""
    output_dir = pivot.write_crosstabs(
        billing_facts(spark, data_dir), new_scratch_path(spark, "crosstabs")
    )
    reloaded_facts = facts.build_facts(
        check_exports(read_export_files(spark, output_dir).lines)
    )
    return reloaded_facts.select("date", *LABEL_COLUMNS, "value")
