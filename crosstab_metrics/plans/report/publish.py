"""Publish a report as three tables and read it back."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.money import euro_display
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.ordered import OrderedScan
from crosstab_metrics.operators.summary import STATISTICS
from crosstab_metrics.plans.report.results import Report
from crosstab_metrics.sources.publication import Draft, Published

FILE_FORMATS = ("parquet", "csv")

_FOLDER_COLUMN = "folder"

# User-facing column headings in the published report.
HEADINGS = {
    "country": "Countries",
    "period": "Period",
    "segment": "Segment",
    "billings": "Billings",
    "display": "Display",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
}
MEASURES = [HEADINGS.get(name, name) for name in STATISTICS]


def write_report(report: Report, draft: Draft, file_format: str = "parquet") -> None:
    """Write the tables ``countries``, ``periods`` and ``segments``."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"A report is written as one of {FILE_FORMATS}, not as {file_format!r}"
        )
    _write_tables_concurrently(
        report, lambda name, df: draft.write(name, df, file_format)
    )


def write_export_reports(reports: Report, draft: Draft, num_partitions: int) -> None:
    """Write per-export report tables, hash-partitioned by ``export_id`` into ``num_partitions``.

    One partition per export would create millions of small files. Instead, ``read_export_report``
    reads a single hash partition, whose rows are sorted so that Parquet can skip other exports.
    """
    partition = F.crc32(F.col("export_id").cast("string")) % num_partitions

    def write_table(name: str, df: DataFrame) -> None:
        export_id_col, label_col = df.columns[:2]
        sorted_df = df.withColumn(_FOLDER_COLUMN, partition).orderBy(
            _FOLDER_COLUMN, export_id_col, label_col
        )
        draft.write(name, sorted_df, by=_FOLDER_COLUMN, folders=num_partitions)

    _write_tables_concurrently(reports, write_table)


def read_report(published: Published) -> Report:
    """Read the published tables, with columns named according to ``HEADINGS``."""
    return Report(
        *(published.read(name).drop(_FOLDER_COLUMN) for name in Report._fields)
    )


def read_export_report(published: Published, export_id: int | str) -> Report:
    """Read one export's report from the output of ``write_export_reports``."""

    def read_table(name: str) -> DataFrame:
        partition = (
            zlib.crc32(str(export_id).encode()) % published.about(name)["folders"]
        )
        export_filter = (F.col(_FOLDER_COLUMN) == partition) & (
            F.col("export_id") == export_id
        )
        return (
            published.read(name).where(export_filter).drop(_FOLDER_COLUMN, "export_id")
        )

    return Report(*map(read_table, Report._fields))


def unpivot_report(report: Report, *group_cols: str) -> DataFrame:
    """Unpivot a published report into rows of ``section``, ``label``, ``measure`` and ``value``."""

    def unpivot_section(section: str, df: DataFrame, measures: list[str]) -> DataFrame:
        wide_df = df.select(
            *group_cols,
            F.lit(section).alias("section"),
            _label(section),
            *(F.col(name).cast("double") for name in measures),
        )
        return wide_df.unpivot(
            [*group_cols, "section", "label"], measures, "measure", "value"
        )

    return (
        unpivot_section("country", report.countries, ["Billings"])
        .union(unpivot_section("period", report.periods, ["Billings"]))
        .union(unpivot_section("segment", report.segments, MEASURES))
    )


def read_totals_with_position(report: Report) -> DataFrame:
    """Return the published country and period totals, with each row's ``position`` in its table."""

    def select_totals(section: str, df: DataFrame) -> DataFrame:
        amount_cols = (
            F.col(HEADINGS[name]).alias(name) for name in ("billings", "display")
        )
        return df.select(F.lit(section).alias("section"), _label(section), *amount_cols)

    totals = select_totals("country", report.countries).union(
        select_totals("period", report.periods)
    )
    numbered = OrderedScan(["section"], ["label"], number="position").apply(totals)
    return numbered.select("section", "label", "position", "billings", "display")


def _write_tables_concurrently(
    report: Report, write_table: Callable[[str, DataFrame], object]
) -> None:
    jobs = (
        partial(write_table, name, _apply_headings(df))
        for name, df in report._asdict().items()
    )
    run_concurrently(report.countries.sparkSession, *jobs)


def _apply_headings(df: DataFrame) -> DataFrame:
    if "billings" in df.columns:
        df = df.withColumn("display", euro_display(F.col("billings")))
    return df.withColumnsRenamed(HEADINGS)


def _label(section: str) -> Column:
    """Return the section's label column, with nulls replaced by empty strings.

    Labels are never null, but the CSV reader parses empty strings as null.
    """
    return F.coalesce(HEADINGS[section], F.lit("")).alias("label")
