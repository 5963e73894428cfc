"""Parse export lines into numbered records.

Export sizes can be heavily skewed, so no step collects a whole export into one task. Lines are
processed in chunks of consecutive line numbers. Export-level metadata, such as the header and
each chunk's record offset, is computed from small aggregates and joined to the chunks. The line
text is shuffled only once, by chunk.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.functions.cells import (
    cell_count,
    first_cell,
    pad_cells,
    split_cells,
)
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.settings import CHUNK_LINES
from crosstab_metrics.sources.multiline import assemble_records
from crosstab_metrics.sources.scratch import materialize

CHUNK_KEY = ["export_id", "chunk"]

# Maps the three header records, in file order, to the outline columns that hold their text.
HEADER_LINE_COLUMNS = {
    "segment_period": "label_line",
    "type": "type_line",
    "subtype": "subtype_line",
}


@dataclass(frozen=True)
class Exports:
    """A collection of exports, created by ``open_exports`` or ``validation.check_exports``.

    ``lines`` holds the record text. ``outline`` has one metadata row per chunk, with the chunk's
    ``first_record_no`` and these export-level columns:

    - ``records``: the record count;
    - ``width``: the cell count of the first record;
    - the ``HEADER_LINE_COLUMNS``, and ``body_from``, the ``line_no`` of the first body record.
      Each is null if the export ends before that record.
    """

    lines: DataFrame
    outline: DataFrame
    layout: Layout

    def where(self, condition: Column | str) -> Exports:
        """Filter the exports by a ``condition`` on the outline."""
        return replace(self, outline=self.outline.where(condition))

    def join(self, export_metadata: DataFrame) -> Exports:
        """Inner join ``export_metadata`` on ``export_id``, adding its columns to the records."""
        return replace(
            self, outline=self.outline.join(export_metadata.hint("merge"), "export_id")
        )

    def pruned(self) -> Exports:
        """Drop the lines of unselected exports before the shuffle, if the selection is small."""
        selected_ids = Lookup(self.headers().select("export_id"), ["export_id"])
        if not selected_ids.is_small:
            return self
        return replace(self, lines=selected_ids.join(self.lines, "left_semi"))

    def headers(self) -> DataFrame:
        """Return the outline reduced to one row per export."""
        return self.outline.where("first_record_no = 0").drop(
            "chunk", "first_record_no"
        )

    def records(self, **outline_exprs: Column) -> DataFrame:
        """Return every record with its ``record_no``, ``line`` and outline columns.

        ``outline_exprs`` defines extra columns, evaluated once per chunk rather than per record.
        """
        chunk_window = Window.partitionBy(*CHUNK_KEY).orderBy("line_no")
        ranked = self.lines.withColumn(
            "record_no", F.row_number().over(chunk_window) - 1
        )
        outline = self.outline.repartition(*CHUNK_KEY).withColumns(outline_exprs)
        return ranked.join(outline.hint("merge"), CHUNK_KEY).withColumn(
            "record_no", F.col("first_record_no") + F.col("record_no")
        )

    def body(self, **outline_exprs: Column) -> DataFrame:
        """Return the body records with ``date_cell`` and ``amount_cells`` (one cell per series)."""
        cell_columns = {
            "date_cell": first_cell(F.col("line")),
            "amount_cells": self.by_series("line"),
        }
        return (
            self.records(**outline_exprs)
            .where("line_no >= body_from")
            .withColumns(cell_columns)
        )

    def by_series(self, line_column: str) -> Column:
        """Split ``line_column`` of a record or outline row into one cell per series."""
        return self.layout.series_cells(F.col(line_column), F.col("width"))


def open_exports(lines: DataFrame, layout: Layout = STANDARD_LAYOUT) -> Exports:
    """Build unvalidated ``Exports`` from rows of ``export_id``, ``line_no`` and ``line``.

    ``export_id`` may have any type. ``line_no`` only orders the lines and may have gaps. Each row
    must be a complete record or blank; if cells may span lines, apply ``join_quoted_lines`` first.
    """
    lines = filter_record_lines(lines)
    chunk_sizes = lines.groupBy(*CHUNK_KEY).agg(F.count("*").alias("lines"))
    return Exports(
        lines, build_outline(chunk_sizes, read_headers(lines, layout)), layout
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines (only spaces and tabs) and add ``chunk``. Unclosed records are kept."""
    chunk = F.expr(f"line_no div {CHUNK_LINES.of(lines.sparkSession)}")
    non_blank = lines.where(F.isnull("line") | F.col("line").rlike("[^ \t]"))
    chunked = non_blank.withColumn("chunk", chunk)
    # Joins would infer this filter on only some branches of the plan, preventing shuffle reuse.
    return chunked.where(
        "export_id IS NOT NULL AND chunk IS NOT NULL AND line_no IS NOT NULL"
    )


def read_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per export with its ``width``, ``body_from`` and ``HEADER_LINE_COLUMNS``."""
    export_window = Window.partitionBy("export_id").orderBy("line_no")
    # Spark also applies this limit before the shuffle, so only a few lines per export are shuffled.
    leading_lines = lines.withColumn("place", F.row_number().over(export_window)).where(
        F.col("place") <= layout.first_body_record + 1
    )

    def get_record_value(record_no: int, column: str) -> Column:
        return F.expr(f"max(CASE WHEN place = {record_no + 1} THEN {column} END)")

    header_records = enumerate(HEADER_LINE_COLUMNS.values(), layout.preamble_records)
    return leading_lines.groupBy("export_id").agg(
        cell_count(get_record_value(0, "line")).alias("width"),
        get_record_value(layout.first_body_record, "line_no").alias("body_from"),
        *(
            get_record_value(record_no, "line").alias(name)
            for record_no, name in header_records
        ),
    )


def build_outline(chunk_sizes: DataFrame, headers: DataFrame) -> DataFrame:
    """Build the outline from per-chunk ``lines`` counts and one header row per export."""
    export_window = Window.partitionBy("export_id")
    chunks = chunk_sizes.select(
        *CHUNK_KEY,
        (F.sum("lines").over(export_window.orderBy("chunk")) - F.col("lines")).alias(
            "first_record_no"
        ),
        F.sum("lines").over(export_window).alias("records"),
    )
    return chunks.join(headers.hint("merge"), "export_id")


def export_grid(exports: Exports, *extra_columns: str) -> DataFrame:
    """Split each record into text cells, null where missing, padded to the export's width.

    A record wider than the export's first record keeps all its cells and is flagged ``too_long``.
    ``extra_columns`` names additional columns to keep from the lines.
    """
    cells, width = F.col("cells"), F.col("width")
    records = exports.records().withColumn("cells", split_cells(F.col("line")))
    return records.select(
        "export_id",
        "record_no",
        *extra_columns,
        F.transform(pad_cells(cells, width), exports.layout.text).alias("cells"),
        (F.size(cells) > width).alias("too_long"),
    )


def build_multiline_grid(
    lines: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Assemble physical lines into records and apply ``export_grid``.

    Each record includes its ``first_line`` and number of ``lines``. If an export ends inside
    quotes, only the unterminated record is returned, flagged ``unclosed`` and with null cells,
    since the export's other records cannot be trusted.
    """
    records = materialize(assemble_records(lines), "records")
    grid = export_grid(open_exports(records, layout), "first_line", "lines")
    unclosed_exports = records.where("line IS NULL").select(
        "export_id", F.lit(True).alias("unclosed")
    )
    flagged = (
        Lookup(unclosed_exports, ["export_id"])
        .join(grid, "left")
        .fillna({"unclosed": False})
    )
    return flagged.where("NOT unclosed OR cells IS NULL").drop("too_long")
