"""Tests for the cell, date, label and money column functions. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosstab_metrics.functions import cells, dates, labels, money
from crosstab_metrics.functions.bands import band_of
from crosstab_metrics.functions.free_dates import parse_free_form_date
from tests.helpers import to_datetime, evaluate

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@few_examples
@given(
    st.lists(st.lists(st.text('a, "\\$é\u2028', max_size=5), min_size=1), min_size=20)
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return buffer.getvalue()

    def parse_line(line):
        return F.struct(
            cells.split_cells(line), cells.cell_count(line), cells.first_cell(line)
        )

    result = [
        tuple(row.values())
        for row in evaluate(spark, parse_line, map(to_csv_line, records))
    ]
    assert result == [(record, len(record), record[0]) for record in records]


def test_unmatched_quotes_are_treated_as_literals(spark):
    assert_column_results(
        spark,
        cells.split_cells,
        {'5" disk,b': ['5" disk', "b"], '"open,b': ['"open', "b"]},
    )


def test_very_long_lines_do_not_overflow_the_regex_engine(spark):
    line = '2016-01-01,"' + 'a ""b"", ' * 20_000 + '"' + ",1.5,NA, 2 " * 20_000
    assert evaluate(spark, cells.cell_count, [line]) == [60_002]
    assert evaluate(spark, lambda c: cells.has_plain_amounts(c, 2, ["NA"]), [line]) == [
        True
    ]


def test_missing_tokens_match_exactly(spark):
    missing = dict.fromkeys(["", *cells.MISSING_TOKENS], True)
    assert_column_results(
        spark,
        cells.is_missing,
        missing | dict.fromkeys([" ", " NA", "na", "None", "-"], False),
    )


def test_parse_amount_accepts_only_valid_numbers(spark):
    valid = {
        " 1.5 ": 1.5,
        "1e3": 1000,
        "+.5": 0.5,
        "5.": 5,
        "-3": -3,
        "0": 0,
        "1e-999": 0,
    }
    invalid = [
        "1,234",
        "-",
        ".",
        "12d",
        "1f",
        "0x10",
        "1_000",
        "1e",
        "1e999",
        "inf",
        "٣",
        " ",
        "1\t",
    ]
    assert_column_results(spark, cells.parse_amount, valid | dict.fromkeys(invalid))


@few_examples
@given(st.lists(st.text("019.+-e NA", max_size=6), min_size=100))
def test_fast_path_check_never_accepts_invalid_amounts(spark, amounts):
    def is_false_positive(cell):
        line = F.concat(F.lit("x,y,1.0,"), cell, F.lit(",2.0"))
        is_invalid = ~cells.is_missing(cell) & cells.parse_amount(cell).isNull()
        return is_invalid & cells.has_plain_amounts(line, 2, cells.MISSING_TOKENS)

    assert not any(
        evaluate(spark, is_false_positive, [*amounts, "9" * 400, "9" * 400 + ".0"])
    )


def test_parse_date_accepts_only_valid_standard_dates(spark):
    valid = {
        " 2016-01-01 ": "2016-01-01",
        "2016-10-16 00:30:00": "2016-10-16 00:30",
        "2016-02-29T23:59:59": "2016-02-29 23:59:59",
        "01/02/2016": "2016-01-02",
        "13/2/2016": "2016-02-13",
        "5-mAR-2016": "2016-03-05",
        "31-Dec-99": "2099-12-31",
    }
    invalid = [
        "Total",
        "2015-02-29",
        "2016-1-1",
        "2016-01-01 23:59:60",
        "2016-01-01 10:00",
        " ",
    ]
    invalid += [
        "0000-01-01",
        "13/13/2016",
        "0/1/2016",
        "1/2/16",
        "31-Apr-16",
        "1-Sept-2016",
        "2016",
    ]
    expected = {text: to_datetime(day) for text, day in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_column_results(spark, dates.parse_date, expected)


@pytest.mark.parametrize(
    "moment", [pd.Timestamp("2016-03-04 15:07:09"), pd.Timestamp("1999-12-31 00:30:00")]
)
def test_free_form_dates_match_pandas(spark, moment):
    date_formats = [
        "%Y/%m/%d",
        "%Y.%m.%d",
        "%Y%m%d",
        "%m/%d/%y",
        "%m-%d-%Y",
        "%d.%m.%Y",
        "%d %B %Y",
    ]
    date_formats += [
        "%B %d, %Y",
        "%b. %d %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%Y-%b-%d",
        "%A, %d %b %Y",
    ]
    time_formats = [
        "",
        " %H:%M",
        " %H:%M:%S.25",
        " %I:%M %p",
        " %H:%M:%S+02:00",
        " %H:%M:%S UTC",
    ]
    other_formats = [
        "%Y",
        "%Y-%m",
        "%m/%Y",
        "%B %Y",
        "%Y%m%dT%H%M%SZ",
        "%a %b %d %H:%M:%S %Y",
    ]
    texts = [
        moment.strftime(fmt)
        for fmt in [d + t for d in date_formats for t in time_formats] + other_formats
    ]
    expected = (
        pd.to_datetime(texts, format="mixed", utc=True)
        .tz_localize(None)
        .to_pydatetime()
    )
    assert_column_results(spark, parse_free_form_date, dict(zip(texts, expected)))


def test_parse_free_form_date_rejects_ambiguous_and_invalid_input(spark):
    valid = {
        "Mon, the 4th of March 2016 at 3pm": "2016-03-04 15:00",
        "August 1st, 2016": "2016-08-01",
        "Sept 2 '16": "2016-09-02",
        "Mar-16": "2016-03-01",
        "2016Q3": "2016-07-01",
        "Q4 2016": "2016-10-01",
    }
    invalid = [
        "Total",
        "End of report",
        "today",
        "10:30",
        "March",
        "3/4",
        "12",
        "42370",
        "Q5 2016",
        "",
    ]
    invalid += [
        "2016-02-30",
        "May June 2016",
        "2016-01-01 25:00",
        "2016-01-01;;1.5;2",
        "1 2 3 2016",
    ]
    expected = {text: to_datetime(day) for text, day in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_column_results(spark, parse_free_form_date, expected)


def test_month_index_round_trips_to_month_start(spark):
    cases = {
        to_datetime("2016-12-31 23:59"): date(2016, 12, 1),
        to_datetime("2017-01-01"): date(2017, 1, 1),
    }
    assert_column_results(
        spark,
        lambda c: dates.month_index_to_date(dates.month_index(c)),
        cases,
        "timestamp_ntz",
    )


def test_country_codes_match_python_regex_word_boundaries(spark):
    subtypes = [
        "DE",
        "UK North",
        "EU-27",
        "Non-EU",
        "DE\u0301",
        "BE/NL",
        "(SE, NO)",
        "😀DE",
        "USA",
    ]
    subtypes += [
        "de",
        "DE1",
        "DE_X",
        "U.K.",
        "Total",
        "ÄDE",
        "DEÜ",
        "DE²",
        "𝐀DE",
        "DE𝐀",
        "",
    ]
    assert_column_results(
        spark,
        labels.country_codes,
        {s: re.findall(r"\b[A-Z]{2}\b", s) for s in subtypes},
    )


def test_fold_label_normalizes_only_case_and_spaces(spark):
    assert_column_results(
        spark,
        labels.fold_label,
        {"  A   b ": "a b", "A\tB": "a\tb", "ΟΔΟΣ": "οδοσ", "É": "é"},
    )


def test_euro_display(spark):
    cases = {1234.5: "€ 1,234.50", -3.0: "€ -3.00", 0.125: "€ 0.13", -0.125: "€ -0.13"}
    cases |= {-0.001: "€ 0.00", -0.0: "€ 0.00", 1e15: "€ 1,000,000,000,000,000.00"}
    assert_column_results(spark, money.euro_display, cases, "double")


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=100))
def test_bands_preserve_value_order(spark, values):
    bands = evaluate(spark, band_of, sorted(values), "double")
    assert bands == sorted(bands)
