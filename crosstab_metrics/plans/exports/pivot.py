"""Pivot facts into cross-tab CSV files in the layout that the loader reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.functions.cells import quote_cell
from crosstab_metrics.functions.dates import month_index_to_date, month_index
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.sources.publication import Published, publishing
from crosstab_metrics.sources.scratch import checkpoint

_PREAMBLE = ("Monthly billings", "Unit: EUR")


def write_crosstabs(
    facts: DataFrame, destination: str, layout: Layout = STANDARD_LAYOUT
) -> str:
    """Write one CSV file of monthly sums per segment and return the output directory.

    Files are written to ``destination/crosstabs``, overwriting any previous run. Facts are
    aggregated before pivoting, so file size depends on the segment's labels and months, not
    on its fact count.
    """
    lines = render_crosstab_lines(compute_monthly_sums(facts, layout), layout)
    slug = F.left(F.regexp_replace(F.lower("segment"), "[^a-z0-9]+", "-"), F.lit(40))
    file_name = F.concat_ws("_", slug, F.left(F.sha2("segment", 256), F.lit(24)))
    partitioned_lines = (
        lines.withColumn("file", file_name)
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
    )
    with publishing(facts.sparkSession, destination) as staging:
        staging.write(
            "crosstabs",
            partitioned_lines.select("line", "file"),
            "csv_lines",
            by="file",
        )
    return Published(facts.sparkSession, destination).path("crosstabs")


def compute_monthly_sums(
    facts: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Sum dated facts by labels and month, keeping only labels that round-trip unchanged."""
    complete_facts = facts.dropna(subset=["date", *LABEL_COLUMNS])
    monthly_sums = complete_facts.groupBy(
        *LABEL_COLUMNS, month_index("date").alias("month")
    ).agg(F.sum("value").alias("value"))
    can_round_trip = (
        (layout.label_pieces(_compound_label(layout)) == F.array("segment", "period"))
        & ~layout.is_missing(F.col("type"))
        & ~layout.is_missing(F.col("subtype"))
        & ~F.concat(*LABEL_COLUMNS).rlike(r"[\r\n]")
    )
    return checkpoint(monthly_sums).where(can_round_trip)


def render_crosstab_lines(
    monthly_sums: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Render ``compute_monthly_sums`` output as ``segment``, ``line_no`` and CSV ``line`` rows."""
    segment_window = Window.partitionBy("segment")
    ordered_window = segment_window.orderBy("period", "type", "subtype")
    layout_columns = {
        "col_no": F.row_number().over(ordered_window)
        + (layout.first_series_column - 1),
        "width": F.count("*").over(segment_window).cast("int")
        + layout.first_series_column,
        "new_type": F.nullif("type", F.lag("type").over(ordered_window)),
    }
    series_lookup = Lookup(
        monthly_sums.select(*LABEL_COLUMNS).distinct().withColumns(layout_columns),
        LABEL_COLUMNS,
    )

    def build_cell(
        line_no: Column | int, row_label: Column | str, text: Column
    ) -> Column:
        return F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(row_label).alias("lead"),
            text.alias("text"),
        )

    titles = (*_PREAMBLE, *[""] * layout.preamble_records)[: layout.preamble_records]
    header_rows = [
        *((title, F.lit("")) for title in titles),
        ("", quote_cell(_compound_label(layout))),
        ("", F.coalesce(quote_cell(F.col("new_type")), F.lit(""))),
        ("Date", quote_cell(F.col("subtype"))),
    ]
    header_cells = F.array(
        *(
            build_cell(line_no, *row)
            for line_no, row in enumerate(header_rows, -len(header_rows))
        )
    )
    month = F.col("month")
    amount_cell = build_cell(
        month, month_index_to_date(month).cast("string"), F.col("value").cast("string")
    )

    position_columns = ["segment", "width", "col_no"]
    cells = series_lookup.table.select(*position_columns, F.inline(header_cells)).union(
        series_lookup.join(monthly_sums).select(
            *position_columns, F.inline(F.array(amount_cell))
        )
    )
    records = cells.groupBy("segment", "width", "line_no", "lead").agg(
        F.sort_array(F.collect_list(F.struct("col_no", "text"))).alias("cells")
    )
    line = F.concat("lead", _join_sparse_cells(F.col("cells"), F.col("width")))
    return records.select("segment", "line_no", line.alias("line"))


def _compound_label(layout: Layout) -> Column:
    return F.concat("segment", F.lit(layout.separator), "period")


def _join_sparse_cells(cells: Column, width: Column) -> Column:
    """Concatenate sparse, sorted ``cells``, padding with commas to align each with its column."""
    prev_positions = F.concat(F.array(F.lit(0)), cells["col_no"])

    def pad_cell(cell: Column, prev_position: Column) -> Column:
        commas = F.repeat(
            F.lit(","), F.coalesce(cell["col_no"], width - 1) - prev_position
        )
        return F.concat_ws("", commas, cell["text"])

    return F.array_join(F.zip_with(cells, prev_positions, pad_cell), "")
