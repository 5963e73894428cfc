"""Load rejected exports permissively, skipping only the invalid records, columns and cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import EXPORT_FACT_COLUMNS
from crosstab_metrics.functions.cells import cell_count, parse_amount
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.plans.exports.facts import (
    build_dated_records,
    explode_labelled_cells,
)
from crosstab_metrics.plans.exports.records import Exports
from crosstab_metrics.plans.exports.validation import unparsable_cells
from crosstab_metrics.sources.publication import Published, publishing


def salvage_exports(checked_exports: Exports, destination: str) -> Published:
    """Write the valid ``facts`` of rejected exports, and a ``quarantine`` of the skipped data.

    Exports with no body or no well-formed label are unrecoverable and are ignored.
    """
    recoverable_exports = checked_exports.where(
        f"NOT accepted AND records > {checked_exports.layout.first_body_record} AND split_labels > 0"
    ).pruned()
    spark = checked_exports.lines.sparkSession
    with publishing(spark, destination) as draft:
        run_concurrently(
            spark,
            lambda: draft.write("facts", extract_valid_facts(recoverable_exports)),
            lambda: draft.write(
                "quarantine", find_validation_errors(recoverable_exports)
            ),
        )
    return Published(spark, destination)


def extract_valid_facts(exports: Exports) -> DataFrame:
    """Return the facts unaffected by errors. Type is still forward-filled from skipped columns."""
    layout = exports.layout
    has_valid_date = F.col("date").isNotNull() | layout.is_missing(F.col("date_cell"))
    records = build_dated_records(exports).where(~_has_extra_cells() & has_valid_date)
    cells = explode_labelled_cells(records).where("NOT bad_label")
    amounts = cells.withColumn("value", parse_amount(layout.text(F.col("cell"))))
    return amounts.where("value IS NOT NULL").select(*EXPORT_FACT_COLUMNS)


def find_validation_errors(exports: Exports) -> DataFrame:
    """Return each error with its position, ``reason``, ``text`` and affected ``scope``."""
    layout = exports.layout
    long_records = exports.records().where(
        F.expr("line_no >= body_from") & _has_extra_cells()
    )
    unclosed_exports = exports.headers().where("unclosed_quotes > 0")
    labels = exports.headers().select(
        "export_id", F.posexplode(exports.by_series("label_line"))
    )
    bad_labels = labels.where(F.array_size(layout.label_pieces(F.col("col"))) > 2)
    return (
        unparsable_cells(exports)
        .selectExpr(
            "export_id",
            "record_no",
            "col_no",
            "CASE kind WHEN 'date' THEN 'record' ELSE 'cell' END AS scope",
            "'bad_' || kind AS reason",
            "cell AS text",
        )
        .union(
            long_records.selectExpr(
                "export_id", "record_no", "NULL", "'record'", "'long_record'", "line"
            )
        )
        .union(
            unclosed_exports.selectExpr(
                "export_id", "records - 1", "NULL", "'rest'", "'unclosed_quote'", "NULL"
            )
        )
        .union(
            bad_labels.selectExpr(
                "export_id",
                str(layout.preamble_records),
                f"pos + {layout.first_series_column}",
                "'column'",
                "'bad_label'",
                "col",
            )
        )
    )


def _has_extra_cells() -> Column:
    return cell_count(F.col("line")) > F.col("width")
