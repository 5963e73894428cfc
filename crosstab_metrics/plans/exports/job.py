"""Job that normalises a directory of exports into a master table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.exports.validation import (
    check_exports,
    get_rejected_exports,
)
from crosstab_metrics.sources.csv_files import (
    ExportIdFunction,
    by_path,
    read_export_files,
)
from crosstab_metrics.sources.publication import Published, publishing
from crosstab_metrics.sources.scratch import temporary_spools


@temporary_spools()
def normalize_files(
    spark: SparkSession,
    source: str,
    destination: str,
    layout: Layout = STANDARD_LAYOUT,
    identify: ExportIdFunction = by_path,
) -> Published:
    """Load the CSV files at ``source`` into ``destination/facts``, overwriting any existing table.

    Invalid exports produce no facts and are listed in ``destination/quarantine`` with their
    rejection reasons.
    """
    files = read_export_files(spark, source, identify)
    checked_exports = check_exports(files.lines, layout)
    with publishing(spark, destination) as staging:
        run_concurrently(
            spark,
            lambda: staging.write("facts", build_facts(checked_exports)),
            lambda: staging.write(
                "quarantine", get_rejected_exports(checked_exports, files.listed)
            ),
        )
    return Published(spark, destination)
