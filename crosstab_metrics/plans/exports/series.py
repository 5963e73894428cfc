"""Parse the three header records of an export into labels for each series column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.functions.cells import forward_fill_cells
from crosstab_metrics.plans.exports.records import Exports


def build_series_array(exports: Exports) -> Column:
    """Build an array of label structs from an outline row, one per series, in column order.

    A missing Type is forward-filled from the left, and ``type_col_no`` is its source column.
    ``bad_label`` flags a label with more than one separator.
    """
    layout = exports.layout
    series_headers = F.arrays_zip(
        F.transform(exports.by_series("label_line"), layout.label_pieces).alias(
            "pieces"
        ),
        forward_fill_cells(
            F.transform(exports.by_series("type_line"), layout.text)
        ).alias("type"),
        exports.by_series("subtype_line").alias("subtype"),
    )

    def build_series_struct(header: Column, position: Column) -> Column:
        label_parts = header["pieces"]
        filled_type = header["type"]
        type_col_no = filled_type["position"] + layout.first_series_column
        return F.struct(
            (position + layout.first_series_column).alias("col_no"),
            F.get(label_parts, 0).alias("segment"),
            F.get(label_parts, 1).alias("period"),
            filled_type["text"].alias("type"),
            layout.text(header["subtype"]).alias("subtype"),
            F.when(filled_type["text"].isNotNull(), type_col_no).alias("type_col_no"),
            F.get(label_parts, 2).isNotNull().alias("bad_label"),
        )

    return F.transform(series_headers, build_series_struct)


def series_catalog(exports: Exports, *extra_columns: str) -> DataFrame:
    """Return one row per series for each export that has all three header records.

    ``extra_columns`` names additional outline columns to keep.
    """
    series = exports.headers().select(
        "export_id", *extra_columns, F.inline(build_series_array(exports))
    )
    return series.select(
        "export_id", "col_no", *LABEL_COLUMNS, "type_col_no", *extra_columns
    )
