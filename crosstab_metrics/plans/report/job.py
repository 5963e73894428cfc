"""Jobs that publish report tables from a directory of CSV exports or from the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.exports.validation import (
    check_exports,
    get_rejected_exports,
)
from crosstab_metrics.plans.report.publish import write_export_reports, write_report
from crosstab_metrics.plans.report.results import build_report
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.settings import one_file_per_task, task_sized_files
from crosstab_metrics.sources.csv_files import (
    ExportIdFunction,
    by_path,
    read_export_files,
)
from crosstab_metrics.sources.publication import Published, publishing
from crosstab_metrics.sources.scratch import materialize, temporary_spools


class RejectedExportsError(ValueError):
    """Raised when a strict run finds invalid exports. ``rejected`` lists them all, with reasons."""

    def __init__(self, rejected: DataFrame):
        self.rejected = rejected
        examples = "; ".join(
            f"{e.export_id}: {', '.join(e.reasons)}" for e in rejected.take(5)
        )
        super().__init__(f"{rejected.count()} export(s) rejected, such as {examples}")


@temporary_spools()
def run_report(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    strict: bool = False,
    file_format: str = "parquet",
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
    identify: ExportIdFunction = by_path,
) -> Published:
    """Publish one report covering all CSV files at ``source``, overwriting any existing report.

    Invalid exports are skipped and listed in the ``rejected`` table. In ``strict`` mode they raise
    ``RejectedExportsError`` instead, and nothing is published.
    """
    files = read_export_files(spark, source, identify)
    checked_exports = check_exports(files.lines, layout)
    rejected = get_rejected_exports(checked_exports, files.listed)
    if strict and not rejected.isEmpty():
        raise RejectedExportsError(rejected)
    facts = materialize(
        build_facts(checked_exports).select("date", *LABEL_COLUMNS, "value"), "facts"
    )
    return publish_report(
        facts, destination, file_format=file_format, rules=rules, rejected=rejected
    )


@temporary_spools()
def run_export_reports(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    folders: int = 16,
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
    identify: ExportIdFunction = by_path,
) -> Published:
    """Publish a separate report for each CSV file at ``source``, overwriting existing reports.

    Invalid exports are skipped and listed in the ``rejected`` table.
    """
    files = read_export_files(spark, source, identify)
    checked_exports = check_exports(files.lines, layout)
    with task_sized_files(spark):
        facts = materialize(
            build_facts(checked_exports).select(
                "export_id", "date", *LABEL_COLUMNS, "value"
            ),
            "facts",
        )
    reports = build_report(facts, "export_id", rules=rules)
    # Quartiles are computed during the write, and each task sorts all the facts it reads.
    with one_file_per_task(spark), publishing(spark, destination) as draft:
        run_concurrently(
            spark,
            lambda: write_export_reports(reports, draft, folders),
            lambda: draft.write(
                "rejected", get_rejected_exports(checked_exports, files.listed)
            ),
        )
    return Published(spark, destination)


def publish_report(
    facts: DataFrame,
    destination: str,
    *,
    file_format: str = "parquet",
    rules: Rules = STANDARD_RULES,
    rejected: DataFrame | None = None,
) -> Published:
    """Publish the report for a master table, overwriting any existing report.

    Writes the ``countries``, ``periods`` and ``segments`` directories under ``destination``, plus
    ``rejected`` if rejected exports are provided.
    """
    spark = facts.sparkSession
    with publishing(spark, destination) as draft:

        def update_rejected_table() -> None:
            if rejected is None:
                draft.withdraw("rejected")
            else:
                draft.write("rejected", rejected)

        run_concurrently(
            spark,
            lambda: write_report(build_report(facts, rules=rules), draft, file_format),
            update_rejected_table,
        )
    return Published(spark, destination)
