"""Layout and cell-parsing rules for cross-tab exports."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.functions import cells, dates


@dataclass(frozen=True)
class Layout:
    """The structure of an export. Record and column indexes are zero-based.

    A preamble is followed by three header records (``<Segment> - <Period>``, Type, Subtype)
    and then by the body, which has a date in column 0 and one column of amounts per series.

    With ``wrap_types``, series to the left of the first Type inherit the export's last Type in
    every body record except the first, as if Types were forward-filled in the unpivoted table.
    """

    preamble_records: int = 4
    first_series_column: int = 2
    separator: str = " - "
    missing_tokens: tuple[str, ...] = cells.MISSING_TOKENS
    parse_date: Callable[[Column], Column] = dates.parse_date
    wrap_types: bool = True

    def __post_init__(self) -> None:
        if (
            self.preamble_records < 0
            or self.first_series_column < 1
            or not self.separator
        ):
            raise ValueError(f"Not a possible layout: {self}")

    @property
    def first_body_record(self) -> int:
        return self.preamble_records + 3

    def is_missing(self, cell: Column) -> Column:
        return cells.is_missing(cell, self.missing_tokens)

    def text(self, cell: Column) -> Column:
        """Return the cell's text, or null if it is missing."""
        return F.when(~self.is_missing(cell), cell)

    def is_bad_date(self, cell: Column) -> Column:
        return ~self.is_missing(cell) & self.parse_date(cell).isNull()

    def is_bad_amount(self, cell: Column) -> Column:
        return ~self.is_missing(cell) & cells.parse_amount(cell).isNull()

    def is_suspect(self, line: Column, date_cell: Column) -> Column:
        """Return a cheap prefilter for body lines with an invalid cell, with no false negatives."""
        has_plain_amounts = cells.has_plain_amounts(
            line, self.first_series_column, self.missing_tokens
        )
        return ~has_plain_amounts | self.is_bad_date(date_cell)

    def label_pieces(self, cell: Column) -> Column:
        """Split a ``<Segment> - <Period>`` cell on every separator, or return null if missing."""
        return F.split(self.text(cell), re.escape(self.separator))

    def series_count(self, width: Column) -> Column:
        return F.greatest(width - self.first_series_column, F.lit(0))

    def series_cells(self, line: Column, width: Column) -> Column:
        """Split ``line`` into exactly one cell per series, padding or truncating as needed."""
        padded = F.concat(cells.split_cells(line), F.array_repeat(F.lit(""), width))
        return F.slice(padded, self.first_series_column + 1, self.series_count(width))


STANDARD_LAYOUT = Layout()
