"""Unpivot exports into one row per body cell.

Labels are computed once per chunk and dates are parsed once per record. Cells are zipped with
their labels and exploded in the task that holds the record, so they are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import EXPORT_FACT_COLUMNS
from crosstab_metrics.plans.exports.layout import Layout
from crosstab_metrics.plans.exports.records import HEADER_LINE_COLUMNS, Exports
from crosstab_metrics.plans.exports.series import build_series_array


def build_facts(checked_exports: Exports, *extra_columns: str) -> DataFrame:
    """Build one typed fact per non-missing amount in the accepted exports.

    ``extra_columns`` names additional columns to keep from ``explode_labelled_cells``.
    """
    cells = explode_labelled_cells(
        build_dated_records(checked_exports.where("accepted"))
    )
    populated_cells = cells.where(~checked_exports.layout.is_missing(F.col("cell")))
    return populated_cells.withColumn("value", F.col("cell").try_cast("double")).select(
        *EXPORT_FACT_COLUMNS, *extra_columns
    )


def build_dated_records(exports: Exports, **export_columns: Column) -> DataFrame:
    """Return ``Exports.body`` with each record's parsed ``date`` and its export's ``series`` array.

    ``wrapped_type`` is the record's fallback Type for series to the left of the first Type.
    """
    should_wrap = F.lit(exports.layout.wrap_types) & F.expr("line_no > body_from")
    return exports.body(
        series=build_series_array(exports), **export_columns
    ).withColumns(
        {
            "date": exports.layout.parse_date(F.col("date_cell")),
            "wrapped_type": F.when(
                should_wrap, F.expr("try_element_at(series, -1).type")
            ),
        }
    )


def explode_labelled_cells(records: DataFrame, *extra_arrays: str) -> DataFrame:
    """Explode each ``build_dated_records`` row into one per series, with labels and raw ``cell``.

    ``type_col_no`` is null if the series has no Type at or to the left of its own column.
    ``extra_arrays`` names additional array columns to explode, each with one element per series.
    """
    arrays = (
        F.col("series").alias("labels"),
        F.col("amount_cells").alias("cell"),
        *extra_arrays,
    )
    passthrough_columns = [name for name in records.columns if name not in extra_arrays]
    return (
        records.select(*passthrough_columns, F.inline(F.arrays_zip(*arrays)))
        .select("*", "labels.*")
        .withColumn("type", F.coalesce("type", "wrapped_type"))
    )


def parse_validated_amount(cell: Column, layout: Layout) -> Column:
    """Cast an accepted export's amount cell to double, returning null if it is missing."""
    return layout.text(cell).try_cast("double")


def unpivot_cells(exports: Exports) -> DataFrame:
    """Build an untyped staging table with one row per body cell, including missing cells.

    ``row_no`` numbers an export's cells in row-major order. Nothing is trimmed, filled or parsed.
    """
    layout = exports.layout
    headers = {
        name: F.transform(exports.by_series(line), layout.text)
        for name, line in HEADER_LINE_COLUMNS.items()
    }
    record_offset = F.col("record_no") - layout.first_body_record
    body = exports.body(**headers).withColumns(
        {
            "first_row_no": record_offset * layout.series_count(F.col("width")),
            "date_text": layout.text(F.col("date_cell")),
        }
    )
    cells = body.select("*", F.posexplode(F.arrays_zip(*headers, "amount_cells")))
    return cells.select(
        "export_id",
        (F.col("first_row_no") + F.col("pos")).alias("row_no"),
        "date_text",
        *(f"col.{name}" for name in headers),
        layout.text(F.col("col.amount_cells")).alias("amount_text"),
    )
