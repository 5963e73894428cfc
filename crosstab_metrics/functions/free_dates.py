"""Free-form date parsing without a fixed list of formats.

The parser extracts the time of day, drops weekdays and filler words, and tokenizes the rest into
numbers and at most one word. It then infers year, month and day from the tokens' sizes and order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import let
from crosstab_metrics.functions.dates import (
    expand_year,
    try_make_midnight,
    parse_month_abbreviation,
    parse_date,
)

# By default, two-digit years map to 1976-2075, about fifty years either side of the present.
EARLIEST_SHORT_YEAR = 1976

# English month and weekday names, in full or abbreviated.
_MONTH = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"

_FILLER = (
    rf"(?<![a-z])(?:{_WEEKDAY}|of|the|at)(?![a-z])|(?<=\d)(?:st|nd|rd|th|t)(?![a-z])"
)
_COMPACT_TIME = r"^(\d{8})[t ]?(\d\d)(\d\d)(\d\d)?(?!\d)"
# Capture groups: hours, minutes, seconds, a or p, and the UTC offset's sign, hours and minutes.
_TIME = (
    r"(?<!\d)([01]?\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d(?:\.\d+)?)?)?(?!\d)|(?= ?[ap]\.?m))"
    r"(?: ?([ap])\.?m\.?)?(?: ?(?:z|utc|gmt))?(?: ?([+-])(0\d|1[0-4]):?([0-5]\d)?(?!\d))?"
)
_FIELD = rf"[ \t,./'-]*+(?:\d++|(?:{_MONTH}|q)(?!.*[a-z]))"
_FIELDS_ONLY = rf"^(?:{_FIELD}){{1,3}}[ \t,.]*+\z"


def parse_free_form_date(
    cell: Column, earliest_short_year: int = EARLIEST_SHORT_YEAR
) -> Column:
    """Parse a free-form date as a timestamp; null if invalid.

    Accepts ``Mon, 4th of March 2016 at 3:15 pm``, ``2016.03.04``, ``3/4/16``, ``20160304T151500Z``
    and similar formats. Ambiguous dates are parsed month first. A month, quarter or year alone
    (``Mar-16``, ``2016Q1``) resolves to its first day. Times with an offset are converted to UTC.
    Two-digit years fall in the 100-year window starting at ``earliest_short_year``. Missing
    fields are never filled from the current date.
    """
    text = F.regexp_replace(F.lower(F.trim(cell)), _COMPACT_TIME, "$1 $2:$3:$4")
    fallback = let(text, lambda text: _parse_timestamp(text, earliest_short_year))
    return F.coalesce(parse_date(cell, earliest_short_year), fallback)


def _parse_timestamp(text: Column, earliest_short_year: int) -> Column:
    without_time = F.regexp_replace(
        F.regexp_replace(text, f"(?:{_TIME})(.*)", " $8"), _FILLER, " "
    )
    return let(
        without_time, lambda date_text: _parse_date_part(date_text, earliest_short_year)
    ) + _parse_time_of_day(text)


def _parse_date_part(text: Column, earliest_short_year: int) -> Column:
    delimited = F.regexp_replace(text, r"^ *(\d{4}|\d\d)(\d\d)(\d\d) *\z", "$1 $2 $3")
    fields = F.struct(
        F.regexp_extract_all(delimited, F.lit(r"\d+"), 0).alias("numbers"),
        F.regexp_extract(text, "[a-z]{1,3}", 0).alias("word"),
    )
    parsed_date = let(
        fields, lambda fields: _resolve_date_fields(fields, earliest_short_year)
    )
    return F.when(text.rlike(_FIELDS_ONLY), parsed_date)


def _resolve_date_fields(fields: Column, earliest_short_year: int) -> Column:
    """Infer the date. The year is the first number if it cannot be a day, otherwise the last."""
    numbers, word = fields["numbers"], fields["word"]
    non_year_count = F.size(numbers) - 1
    leading = F.get(numbers, 0)
    year_first = (F.length(leading) == 4) | (leading.try_cast("int") > 31)
    year_digits = F.when(year_first, leading).otherwise(F.get(numbers, non_year_count))
    first, second = (
        F.get(numbers, year_first.cast("int") + i).try_cast("int") for i in (0, 1)
    )

    # Without a month name, two short numbers are ambiguous: they could be a day and a month.
    allow_short_year = (word != "") | (non_year_count == 2)
    is_year = (F.length(year_digits) == 4) | (
        allow_short_year & (F.length(year_digits) == 2)
    )
    full_year = expand_year(year_digits, earliest_short_year).try_cast("int")
    year = F.when(is_year & (year_digits != "0000"), full_year)

    one = F.lit(1)
    day = F.when(non_year_count == 0, one).otherwise(first)
    quarter = F.when((non_year_count == 1) & first.between(1, 4), first)
    return (
        F.when(word == "q", try_make_midnight(year, quarter * 3 - 2, one))
        .when(word != "", try_make_midnight(year, parse_month_abbreviation(word), day))
        .when(non_year_count == 0, try_make_midnight(year, one, one))
        .when(non_year_count == 1, try_make_midnight(year, first, one))
        .when(year_first | (first <= 12), try_make_midnight(year, first, second))
        .otherwise(try_make_midnight(year, second, first))
    )


def _parse_time_of_day(text: Column) -> Column:
    def extract_group(group: int) -> Column:
        return F.regexp_extract(text, _TIME, group)

    def extract_number(group: int, data_type: str = "int") -> Column:
        return F.concat(F.lit("0"), extract_group(group)).cast(data_type)

    raw_hours = extract_number(1)
    am_pm = extract_group(4)
    converted_hours = raw_hours % 12 + F.when(am_pm == "p", 12).otherwise(0)
    hours = F.when(am_pm == "", raw_hours).when(raw_hours <= 12, converted_hours)
    offset = (extract_number(6) * 60 + extract_number(7)) * F.when(
        extract_group(5) == "-", -1
    ).otherwise(1)
    return F.make_dt_interval(
        F.lit(0), hours, extract_number(2) - offset, extract_number(3, "decimal(8,6)")
    )
