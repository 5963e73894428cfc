"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import let

# English month abbreviations, in calendar order.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"(?!0000)\d{4}"
_ISO = rf"^ *{_YEAR}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
_SLASHED = rf"^ *(\d\d?)/(\d\d?)/({_YEAR}) *\z"
_MONTH_FIRST = rf"^ *(?:0?\d|1[0-2])/\d\d?/{_YEAR} *\z"
_NAMED_MONTH = rf"^ *(\d\d?)-((?i:{'|'.join(MONTH_NAMES)}))-({_YEAR}|\d\d) *\z"


def parse_date(cell: Column, earliest_short_year: int = 2000) -> Column:
    """Parse a cell as a timestamp, ignoring surrounding spaces; null if invalid.

    Accepts ``yyyy-MM-dd`` with an optional time, ``M/d/yyyy`` with ``d/M/yyyy`` as a fallback,
    ``d-MMM-yyyy``, and ``d-MMM-yy`` in the 100-year window starting at ``earliest_short_year``.
    """
    # Bind the cell once: inlining every use makes generated methods too long for the JVM to compile.
    return let(
        cell, lambda text: _normalize_date_string(text, earliest_short_year)
    ).try_cast("timestamp_ntz")


def _normalize_date_string(cell: Column, earliest_short_year: int) -> Column:
    day, month_name, year = (
        F.regexp_extract(cell, _NAMED_MONTH, group) for group in (1, 2, 3)
    )
    named_month_date = F.concat_ws(
        "-",
        expand_year(year, earliest_short_year),
        parse_month_abbreviation(month_name),
        day,
    )
    # Resolve the day/month order before casting, because failed casts are very slow.
    return (
        F.when(cell.rlike(_ISO), cell)
        .when(cell.rlike(_MONTH_FIRST), F.regexp_replace(cell, _SLASHED, "$3-$1-$2"))
        .when(cell.rlike(_SLASHED), F.regexp_replace(cell, _SLASHED, "$3-$2-$1"))
        .when(cell.rlike(_NAMED_MONTH), named_month_date)
    )


def extract_slash_date_parts(cell: Column) -> Column:
    """Extract the three integers of an ``a/b/yyyy`` date; null for any other format."""
    return F.when(cell.rlike(_SLASHED), F.split(cell, "/").try_cast("array<int>"))


def parse_month_abbreviation(abbreviation: Column) -> Column:
    """Convert a case-insensitive three-letter month name to 1-12, or 0 if it is unknown."""
    return F.find_in_set(F.lower(abbreviation), F.lit(",".join(MONTH_NAMES)))


def expand_year(digits: Column, earliest_short_year: int) -> Column:
    """Expand a two-digit year to the first matching year at or after ``earliest_short_year``."""
    full_year = (
        F.pmod(digits.try_cast("int") - earliest_short_year, 100) + earliest_short_year
    )
    return F.when(F.length(digits) == 2, full_year.cast("string")).otherwise(digits)


def try_make_midnight(year: Column, month: Column, day: Column) -> Column:
    """Return the timestamp at the start of the given day, or null if the date is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)


def month_index(timestamp: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_index_to_date(month: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, 12) + 1, F.lit(1))


def truncate_date(timestamp: Column, unit: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``"month"``, ``"quarter"`` or ``"year"``."""
    return F.trunc(timestamp.cast("date"), unit)
