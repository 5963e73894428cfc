"""Validate exports and report the reasons for any rejections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.cells import cell_count, first_cell, split_cells
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.exports.records import (
    CHUNK_KEY,
    Exports,
    build_outline,
    read_headers,
    filter_record_lines,
)
from crosstab_metrics.sources.scratch import checkpoint

COUNT_COLUMNS = (
    "records",
    "width",
    "long_records",
    "split_labels",
    "bad_labels",
    "bad_dates",
    "bad_amounts",
    "unclosed_quotes",
)


def check_exports(lines: DataFrame, layout: Layout = STANDARD_LAYOUT) -> Exports:
    """Open and eagerly validate each export as a whole, checkpointing the results for reuse.

    Adds the ``COUNT_COLUMNS`` and ``accepted`` to the outline. An export is accepted if it has a
    body, at least one two-part label, and no errors.
    """
    lines = filter_record_lines(lines)
    line_counts = _count_lines_by_width(lines, layout)
    chunk_sizes = line_counts.groupBy(*CHUNK_KEY).agg(F.sum("lines").alias("lines"))
    outline = build_outline(
        chunk_sizes, _count_labels(read_headers(lines, layout), layout)
    )
    error_counts = _count_errors(line_counts, outline, layout)
    checked_outline = error_counts.withColumn(
        "accepted", F.size(_rejection_reasons(layout)) == 0
    )
    return Exports(lines, checkpoint(checked_outline), layout)


def verdicts(checked_exports: Exports, listed: DataFrame | None = None) -> DataFrame:
    """Return one validation result per export: ``COUNT_COLUMNS``, ``accepted`` and ``reasons``.

    Exports in ``listed``, which must be unique by ``export_id``, get a row even without records.
    """
    counts = checked_exports.headers().select("export_id", *COUNT_COLUMNS)
    if listed is not None:
        counts = counts.join(listed.select("export_id"), "export_id", "full").fillna(
            0, COUNT_COLUMNS
        )
    reasons = _rejection_reasons(checked_exports.layout)
    return counts.withColumns({"accepted": F.size(reasons) == 0, "reasons": reasons})


def get_rejected_exports(
    checked_exports: Exports, listed: DataFrame | None = None
) -> DataFrame:
    """Return the ``verdicts`` rows for exports that failed validation."""
    return verdicts(checked_exports, listed).where("NOT accepted").drop("accepted")


def unparsable_cells(exports: Exports) -> DataFrame:
    """Return each unparsable date or amount within its export's width, with its position."""
    layout = exports.layout
    line = F.col("line")
    col_no = F.col("col_no")
    cell = F.col("cell")
    # Keep valid lines for record numbering, but null their text to reduce the shuffle size.
    masked_lines = _flag_suspect_lines(exports.lines, layout).withColumn(
        "line", F.when(F.col("suspect"), line)
    )
    body = replace(exports, lines=masked_lines).records().where("line_no >= body_from")
    cells = body.select(
        "export_id",
        "record_no",
        F.posexplode(F.slice(split_cells(line), 1, F.col("width"))).alias(
            "col_no", "cell"
        ),
    )
    error_kind = F.when((col_no == 0) & layout.is_bad_date(cell), "date").when(
        (col_no >= layout.first_series_column) & layout.is_bad_amount(cell), "amount"
    )
    invalid_cells = cells.withColumn("kind", error_kind).where("kind IS NOT NULL")
    return invalid_cells.select("export_id", "record_no", "col_no", "kind", "cell")


def _rejection_reasons(layout: Layout) -> Column:
    rules = {
        "no_body": f"records <= {layout.first_body_record}",
        "no_split_label": "split_labels = 0",
        "long_records": "long_records > 0",
        "bad_labels": "bad_labels > 0",
        "bad_dates": "bad_dates > 0",
        "bad_amounts": "bad_amounts > 0",
        "unclosed_quote": "unclosed_quotes > 0",
    }
    reason_exprs = (
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in rules.items()
    )
    return F.expr(f"array_compact(array({', '.join(reason_exprs)}))")


def _flag_suspect_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Flag lines as ``suspect`` if they may contain an invalid cell when parsed as body records."""
    with_date_cell = lines.withColumn("date_cell", first_cell(F.col("line")))
    return with_date_cell.withColumn(
        "suspect", layout.is_suspect(F.col("line"), F.col("date_cell"))
    )


def _count_lines_by_width(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count lines by chunk and cell count, keeping the text of suspect lines only.

    Lines are screened map-side, before their header is known, so validation does not shuffle
    the text of valid records.
    """
    suspect_columns = (
        F.when(F.col("suspect"), F.col(name)).alias(name)
        for name in ("line_no", "line")
    )
    grouped = _flag_suspect_lines(lines, layout).groupBy(
        *CHUNK_KEY, cell_count(F.col("line")).alias("cells"), *suspect_columns
    )
    return grouped.agg(F.count("*").alias("lines"))


def _count_labels(headers: DataFrame, layout: Layout) -> DataFrame:
    labels = layout.series_cells(F.coalesce("label_line", F.lit("")), F.col("width"))
    part_counts = F.transform(
        labels, lambda cell: F.array_size(layout.label_pieces(cell))
    )
    return headers.withColumn("pieces", part_counts).selectExpr(
        "* EXCEPT (pieces)",
        "CAST(size(filter(pieces, n -> n = 2)) AS bigint) AS split_labels",
        "CAST(size(filter(pieces, n -> n > 2)) AS bigint) AS bad_labels",
    )


def _count_errors(
    line_counts: DataFrame, outline: DataFrame, layout: Layout
) -> DataFrame:
    """Add per-export counts of invalid records and cells to the outline."""
    line = F.col("line")
    in_body = F.expr("line_no >= body_from")
    amounts = F.when(in_body, layout.series_cells(line, F.col("width")))
    joined = line_counts.join(outline.hint("merge"), CHUNK_KEY).withColumns(
        {"date_cell": F.when(in_body, first_cell(line)), "amounts": amounts}
    )
    error_exprs = {
        "long_records": F.expr("CASE WHEN cells > width THEN lines END"),
        "bad_dates": layout.is_bad_date(F.col("date_cell")).cast("int"),
        "bad_amounts": F.array_size(F.filter("amounts", layout.is_bad_amount)),
        "unclosed_quotes": F.expr("CASE WHEN cells IS NULL THEN lines END"),
    }
    chunk_errors = joined.groupBy(*outline.columns).agg(
        *(F.sum(count).alias(name) for name, count in error_exprs.items())
    )
    export_total_template = "coalesce(sum({0}) OVER (PARTITION BY export_id), 0) AS {0}"
    return chunk_errors.selectExpr(
        *outline.columns, *map(export_total_template.format, error_exprs)
    )
