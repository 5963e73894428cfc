"""Column expressions for CSV cells: splitting, quoting, missing values and amount parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import let

# Missing-value markers written by spreadsheets, databases and C runtimes.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Quantifiers are possessive so that long lines cannot overflow the regex engine's stack.
_OPEN_QUOTED_CELL = r'"(?:[^"]++|"")*+'
_QUOTED_CELL = f'{_OPEN_QUOTED_CELL}"'
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
# Numbers with too few digits to overflow. The common decimal format is tried first.
_SIMPLE_DECIMAL = r"\d{1,99}+\.\d++"
_BOUNDED_NUMBER = r" *+[+-]?+\d{1,99}+(?:\.\d*+)?+(?:[eE][+-]?+\d\d?+)?+ *+"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed cells.

    A quote opens a quoted section only at the start of a cell. Inside it, a doubled quote is an
    escaped quote and an unpaired one closes the section. Any trailing text is appended to the
    cell, and all other quotes are literal.
    """
    return F.when(line.contains('"'), _split_quoted(line)).otherwise(F.split(line, ","))


def _split_quoted(line: Column) -> Column:
    """Split a line using carriage returns, which it cannot contain, as temporary delimiters."""
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",({_QUOTED_CELL})?+", "\r$1"
    )
    # "a""b" matches as two adjacent quoted sections; the second keeps its opening quote.
    unquote_pattern = r'^\r|(?<=\r)"([^"\r]*+)"|\G("[^"\r]*+)"'
    return F.split(F.regexp_replace(delimited, unquote_pattern, "$1$2"), "\r")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends in a quoted cell that continues on the next line."""
    complete_cell = f'(?:{_QUOTED_CELL}|(?!"))[^,]*+,'
    return line.contains('"') & line.rlike(
        rf"^(?:{complete_cell})*+{_OPEN_QUOTED_CELL}\z"
    )


def cell_count(line: Column) -> Column:
    """Count the cells in a line, splitting it only if it contains quotes."""
    num_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(_split_quoted(line))).otherwise(
        num_commas + 1
    )


def first_cell(line: Column) -> Column:
    """Return the unquoted first cell of a line, avoiding a full split where possible."""
    unquoted = F.substring_index(line, ",", 1)
    return F.when(line.startswith('"'), _split_quoted(line)[0]).otherwise(unquoted)


def quote_cell(text: Column) -> Column:
    """Format ``text`` as a CSV cell, quoting it if it contains a comma or a quote."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"]'), quoted).otherwise(text)


def pad_cells(cells: Column, width: Column) -> Column:
    """Right-pad ``cells`` with empty strings up to ``width``."""
    return F.concat(cells, F.array_repeat(F.lit(""), width - F.size(cells)))


def is_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether a cell is empty or exactly matches one of ``tokens``."""
    return F.array_contains(F.split(F.lit("\n".join(("", *tokens))), "\n"), cell)


def parse_amount(cell: Column) -> Column:
    """Parse a cell as a finite decimal number, ignoring surrounding spaces; null if invalid.

    A plain cast would also accept ``12d``, hexadecimal numbers and ``Infinity``.
    """
    number = F.when(cell.rlike(rf"^ *+{_NUMBER} *+\z"), cell.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def has_plain_amounts(
    line: Column, first_amount_index: int, tokens: Sequence[str]
) -> Column:
    """Check with a single regex match that every amount in a line is numeric or missing.

    This is several times cheaper than parsing cell by cell. False is inconclusive: quoted or
    very long numbers are valid, but are left to ``parse_amount``.
    """
    prefix_pattern = ",".join([f'(?:{_QUOTED_CELL}|[^,"]*+)'] * first_amount_index)
    unquoted_tokens = [
        re.escape(token) for token in tokens if not {",", '"'} & set(token)
    ]
    amount_pattern = "|".join([_BOUNDED_NUMBER, "", *unquoted_tokens])
    return line.rlike(
        rf"^{prefix_pattern}(?:(?:,{_SIMPLE_DECIMAL}(?=,))*+,(?:{amount_pattern})(?![^,]))*+\z"
    )


def forward_fill_cells(cells: Column) -> Column:
    """Forward-fill an array with the ``text`` and ``position`` of the latest non-null element.

    Leading nulls get a null ``text``. Each run is written once, so the cost is linear.
    """

    def forward_fill(cells: Column) -> Column:
        num_cells = F.size(cells)
        indexed = F.transform(
            cells, lambda c, i: F.struct(c.alias("text"), i.alias("position"))
        )
        run_starts = F.filter(
            indexed, lambda c: c["text"].isNotNull() | (c["position"] == 0)
        )

        def fill_run(start: Column, next_start: Column) -> Column:
            end = F.coalesce(next_start["position"], num_cells)
            return F.array_repeat(start, end - start["position"])

        return F.flatten(
            F.zip_with(run_starts, F.slice(run_starts, 2, num_cells), fill_run)
        )

    return let(cells, forward_fill)
