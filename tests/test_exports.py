"""Tests for parsing exports into facts and writing them back. Malformed exports are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from crosstab_metrics.columns import LABEL_COLUMNS
from crosstab_metrics.functions.free_dates import parse_free_form_date
from crosstab_metrics.plans.audit.deliveries import find_duplicate_exports
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.job import normalize_files
from crosstab_metrics.plans.exports.layout import Layout
from crosstab_metrics.plans.exports.pivot import write_crosstabs
from crosstab_metrics.plans.exports.records import open_exports
from crosstab_metrics.plans.exports.salvage import salvage_exports
from crosstab_metrics.plans.exports.timeline import (
    forward_fill_amounts,
    free_form_dates,
)
from crosstab_metrics.plans.exports.validation import check_exports, verdicts
from crosstab_metrics.sources.csv_files import by_number
from crosstab_metrics.sources.multiline import join_quoted_lines
from tests.helpers import (
    assert_rows_equal,
    to_datetime,
    make_deliveries_df,
    make_fact,
    make_facts_df,
    make_lines_df,
    write_files,
)
from tests.samples import EXPORT_WITH_BLANKS, GOLDEN_EXPORT, make_export

NEW_YEAR = to_datetime("2016-01-01")


def test_blank_types_forward_fill_and_wrap_around_after_first_record(spark, any_limits):
    assert_rows_equal(
        build_facts(check_exports(make_lines_df(spark, {1: EXPORT_WITH_BLANKS}))).drop(
            "export_id"
        ),
        [
            (7, 2, NEW_YEAR, "A", "P1", None, "DE", 1),
            (8, 2, NEW_YEAR, "A", "P1", "Market", "DE", 2),
            (9, 2, None, "A", "P1", "Market", "DE", 4),
            (7, 4, NEW_YEAR, "B", None, "Country", None, 10),
            (8, 4, NEW_YEAR, "B", None, "Country", None, 20),
            (9, 4, None, "B", None, "Country", None, 40),
            (7, 5, NEW_YEAR, None, None, "Market", "IT", 100),
            (8, 5, NEW_YEAR, None, None, "Market", "IT", 200),
            (9, 5, None, None, None, "Market", "IT", 400),
        ],
    )


def test_builds_facts_with_custom_layout(spark):
    layout = Layout(
        preamble_records=0,
        first_series_column=1,
        separator="|",
        missing_tokens=("-",),
        parse_date=parse_free_form_date,
        wrap_types=False,
    )
    text = ',A|P,A|Q\n,,Market\n,NA,DE\nJan 2016,-,1\n"March 4, 2016",2,-'
    assert_rows_equal(
        build_facts(check_exports(make_lines_df(spark, {1: text}), layout)),
        [
            (1, 3, 2, NEW_YEAR, "A", "Q", "Market", "DE", 1),
            (1, 4, 1, to_datetime("2016-03-04"), "A", "P", None, "NA", 2),
        ],
    )


def test_parses_multiline_quoted_cells_from_lines_table(spark, any_limits):
    body = ['2016-01-01,"a\n\n""b"",\nc",1,2', '2016-01-01,a stray 5" quote,3']
    texts = {
        1: make_export(*body, labels='"A\nB - P","C - Q\nR"'),
        2: make_export('2016-01-01,",4'),
    }
    validated = check_exports(join_quoted_lines(make_lines_df(spark, texts)))
    assert_rows_equal(
        build_facts(validated).select(
            "export_id", "record_no", "segment", "period", "value"
        ),
        [(1, 7, "A\nB", "P", 1), (1, 7, "C", "Q\nR", 2), (1, 8, "A\nB", "P", 3)],
    )
    reasons = verdicts(validated).select("export_id", "reasons")
    assert_rows_equal(reasons, [(1, []), (2, ["unclosed_quote"])])


def test_validation_errors_reject_only_the_affected_export(spark):
    valid_record = "2016-01-01,,1,2"
    cases = [
        (
            make_export(
                "2016-01-01,remark", ",,,", "", valid_record, labels="A - P,no period"
            ),
            [],
        ),
        (make_export(), ["no_body"]),
        (make_export(valid_record, labels="A,B"), ["no_split_label"]),
        (make_export(valid_record, labels="A - P,A - B - C"), ["bad_labels"]),
        (make_export(valid_record + ","), ["long_records"]),
        (make_export(valid_record + ",junk"), ["long_records"]),
        (make_export(valid_record, "Total"), ["bad_dates"]),
        (make_export('2016-01-01,,"1,234",2'), ["bad_amounts"]),
        (make_export(valid_record).replace(",", ";"), ["no_split_label", "bad_dates"]),
    ]
    validated = check_exports(
        make_lines_df(spark, {n: text for n, (text, _) in enumerate(cases)})
    )
    assert_rows_equal(
        verdicts(validated).select("export_id", "accepted", "reasons"),
        [(n, not reasons, reasons) for n, (_, reasons) in enumerate(cases)],
    )


def test_normalization_rerun_replaces_facts_and_quarantine(spark, tmp_path):
    def run_normalization(texts):
        source = write_files(tmp_path / "in", texts)
        store = normalize_files(
            spark, source, str(tmp_path / "out"), identify=by_number
        )
        totals = store.read("facts").groupBy("export_id").sum("value")
        return totals, store.read("quarantine").select("export_id", "reasons")

    totals, quarantine = run_normalization(
        {"1.csv": GOLDEN_EXPORT, "2.csv": make_export("Total"), "3.csv": ""}
    )
    assert_rows_equal(totals, [(1, 849.5)])
    assert_rows_equal(
        quarantine, [(2, ["bad_dates"]), (3, ["no_body", "no_split_label"])]
    )
    totals, quarantine = run_normalization(
        {"2.csv": make_export(",,5"), "3.csv": make_export(",,6")}
    )
    assert_rows_equal(totals, [(1, 849.5), (2, 5), (3, 6)])
    assert_rows_equal(quarantine, [])


def test_salvage_quarantines_only_invalid_columns_records_and_cells(spark, tmp_path):
    body = [
        "2016-01-01,,1,2",
        "2016-01-01,,3,4,5",
        "soon,,6,7",
        "2016-01-01,,8,x",
        ",,9,10",
    ]
    texts = {
        1: make_export(*body, labels="A - B - C,A - P"),
        2: GOLDEN_EXPORT,
        3: make_export(*body, labels="A,B"),
    }
    store = salvage_exports(check_exports(make_lines_df(spark, texts)), str(tmp_path))
    assert_rows_equal(
        store.read("facts"),
        [
            (1, 7, 3, NEW_YEAR, "A", "P", "Market", "FR", 2),
            (1, 11, 3, None, "A", "P", "Market", "FR", 10),
        ],
    )
    assert_rows_equal(
        store.read("quarantine"),
        [
            (1, 4, 2, "column", "bad_label", "A - B - C"),
            (1, 8, None, "record", "long_record", "2016-01-01,,3,4,5"),
            (1, 9, 0, "record", "bad_date", "soon"),
            (1, 10, 3, "cell", "bad_amount", "x"),
        ],
    )


def test_forward_fill_orders_by_date_not_position(spark):
    text = make_export(
        "2016-03-01,,,", ",,99,", "2016-02-01,,0,NA", "2016-01-01,,,-1", "2016-01-01,,5"
    )
    assert_rows_equal(
        forward_fill_amounts(check_exports(make_lines_df(spark, {1: text}))).drop(
            "export_id", "date"
        ),
        [
            (7, 2, 0, 9),
            (7, 3, -1, 10),
            (9, 3, -1, 10),
            (10, 2, None, None),
            (11, 3, -1, 10),
        ],
    )


def test_free_form_dates_report_parse_status(spark):
    text = make_export("2016-01-01,,1", "1 January 2016,,1", "NA,,1", "Total,,3")
    assert_rows_equal(
        free_form_dates(open_exports(make_lines_df(spark, {1: text}))),
        [
            (1, 7, "2016-01-01", NEW_YEAR, "standard"),
            (1, 8, "1 January 2016", NEW_YEAR, "free_form"),
            (1, 9, None, None, "missing"),
            (1, 10, "Total", None, "unreadable"),
        ],
    )


@pytest.mark.parametrize(
    ("window", "years"),
    [
        ((), [2068, 2069, 2070, 1999]),
        ((1969,), [2068, 1969, 1970, 1999]),
        ((2000,), [2068, 2069, 2070, 2099]),
    ],
)
def test_date_is_standard_only_when_it_matches_master_table_parsing(
    spark, window, years
):
    text = make_export(*(f"1-Jan-{year % 100}" for year in years))
    result = free_form_dates(open_exports(make_lines_df(spark, {1: text})), *window)
    assert_rows_equal(
        result.select("date", "status"),
        [
            (to_datetime(f"{year}-01-01"), "standard" if year > 2000 else "conflicting")
            for year in years
        ],
    )


def test_parses_edited_export_dates_after_multiline_cells(query):
    text = make_export('"March 4, 2016","see\n2016-09-09,below"', "2016Q2", "someday")
    assert_rows_equal(
        query("parse_edited_dates", exports={1: text}).select(
            "record_no", "date", "status"
        ),
        [
            (7, to_datetime("2016-03-04"), "free_form"),
            (8, to_datetime("2016-04-01"), "free_form"),
        ]
        + [(9, None, "unreadable")],
    )


def test_duplicate_detection_ignores_preamble_and_blank_lines_but_not_order(spark):
    texts = {
        1: make_export("x", "y"),
        2: make_export("x", " ", "y").replace("Title", "Other"),
        3: make_export("y", "x"),
        4: make_export("z", "z"),
        5: make_export("w", "w"),
    }
    deliveries = make_deliveries_df(
        spark, [(n, n, f"{n}.csv", f"2019-01-0{9 - n}") for n in texts]
    )
    assert_rows_equal(
        find_duplicate_exports(open_exports(make_lines_df(spark, texts)), deliveries),
        [(1, 2, 2, 5)],
    )


def test_written_crosstabs_match_export_layout(spark, tmp_path):
    segment = 'Tools, "Pro"'
    facts = [
        make_fact(1, "2016-02-10", segment),
        make_fact(-1, "2016-02-20", segment, source_id=2),
        make_fact(2.5, "2016-01-31", segment, subtype="FR, IT"),
        make_fact(4, "2016-01-01", segment, type="Other"),
        make_fact(8, segment=segment, subtype="NA"),
        make_fact(8, segment="A - B"),
        make_fact(8, None, segment),
        *(make_fact(8, **{"segment": segment, label: None}) for label in LABEL_COLUMNS),
    ]
    (output_file,) = Path(
        write_crosstabs(make_facts_df(spark, facts), str(tmp_path))
    ).rglob("*.csv")
    label = '"Tools, ""Pro"" - Monthly"'
    assert output_file.read_text().splitlines() == [
        "Monthly billings,,,,",
        "Unit: EUR,,,,",
        ",,,,",
        ",,,,",
        f",,{label},{label},{label}",
        ",,Market,,Other",
        'Date,,DE,"FR, IT",DE',
        "2016-01-01,,,2.5,4.0",
        "2016-02-01,,0.0,,",
    ]
