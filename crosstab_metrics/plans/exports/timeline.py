"""Time series operations on exports, independent of the record order in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.free_dates import (
    EARLIEST_SHORT_YEAR,
    parse_free_form_date,
)
from crosstab_metrics.operators.ordered import PIECE_COLUMN, OrderedScan, split_by_range
from crosstab_metrics.plans.exports.facts import parse_validated_amount
from crosstab_metrics.plans.exports.records import Exports
from crosstab_metrics.settings import CHUNK_LINES

_TIME_ORDER = ["date", "record_no"]


def forward_fill_amounts(
    checked_exports: Exports, look_ahead: bool = False, only: str | None = None
) -> DataFrame:
    """Return one row per missing amount in accepted exports, forward-filled within its series.

    ``value`` and ``from_record_no`` are null if the series has no earlier amount. With
    ``look_ahead``, ``next_value`` holds the next non-null amount. Undated records are excluded.
    ``only`` names an outline column listing the ``col_no`` of each series to fill; by default,
    all series are filled.

    Records are shuffled before being exploded into cells. Exports larger than one chunk are
    range-partitioned by date first.
    """
    layout = checked_exports.layout
    scan = OrderedScan(
        ["export_id", "col_no"],
        _TIME_ORDER,
        previous={"value": "amount", "from_record_no": "reported_in"},
        following={"next_value": "amount"} if look_ahead else {},
    )

    def select_dated_records(exports: Exports) -> DataFrame:
        dated_records = exports.body().where(~layout.is_missing(F.col("date_cell")))
        date = layout.parse_date(F.col("date_cell"))
        filter_columns = [only] if only else []
        return dated_records.select(
            "export_id",
            date.alias("date"),
            "record_no",
            "amount_cells",
            *filter_columns,
        )

    def explode_cells(records: DataFrame) -> DataFrame:
        amount = parse_validated_amount(F.col("col"), layout)
        cells = records.select("*", F.posexplode("amount_cells")).withColumns(
            {
                "col_no": F.col("pos") + layout.first_series_column,
                "amount": amount,
                "reported_in": F.when(amount.isNotNull(), F.col("record_no")),
            }
        )
        return cells.where(F.array_contains(only, F.col("col_no"))) if only else cells

    chunk_size = CHUNK_LINES.of(checked_exports.lines.sparkSession)
    small_exports = checked_exports.where(f"accepted AND records <= {chunk_size}")
    large_exports = checked_exports.where(f"accepted AND records > {chunk_size}")
    filled = scan.apply_to_small_groups(
        explode_cells(select_dated_records(small_exports).repartition("export_id"))
    )
    if not large_exports.outline.isEmpty():
        partitioned_records = split_by_range(
            select_dated_records(large_exports.pruned()),
            ["export_id", *_TIME_ORDER],
            chunk_size,
        )
        partitioned_cells = explode_cells(
            partitioned_records.repartition("export_id", PIECE_COLUMN)
        )
        filled = filled.unionByName(scan.apply_to_pieces(partitioned_cells))
    return filled.where("amount IS NULL").select(
        "export_id", "record_no", "col_no", "date", *scan.previous, *scan.following
    )


def free_form_dates(
    exports: Exports, earliest_short_year: int = EARLIEST_SHORT_YEAR
) -> DataFrame:
    """Parse each body record's date cell as a free-form date and assign a ``status``:

    - ``standard``: the layout's formats give the same date, so it matches the master table;
    - ``conflicting``: they give a different date, e.g. another century for a two-digit year;
    - ``free_form``: only the free-form parser gives a date;
    - ``missing`` or ``unreadable``: the ``date`` is null.
    """
    layout = exports.layout
    date_text = F.col("date_text")
    records = exports.body().withColumn("date_text", layout.text(F.col("date_cell")))
    parsed = records.withColumns(
        {
            "date": parse_free_form_date(date_text, earliest_short_year),
            "listed": layout.parse_date(date_text),
        }
    )
    status = (
        F.when(date_text.isNull(), "missing")
        .when(F.isnull("date"), "unreadable")
        .when(F.isnull("listed"), "free_form")
        .when(F.col("listed") == F.col("date"), "standard")
        .otherwise("conflicting")
    )
    return parsed.select(
        "export_id", "record_no", date_text, "date", status.alias("status")
    )
