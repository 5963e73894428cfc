"""Test the audit, staging and history queries on synthetic tables against hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.helpers import assert_rows_equal, to_datetime, make_correction, make_fact
from tests.samples import EXPORT_WITH_BLANKS, GOLDEN_EXPORT, make_export

NEW_YEAR = to_datetime("2016-01-01")
SERIES_LABELS = ("Retail", "Monthly", "Market")

# Three deliveries of a.csv (the second is intentionally corrupt) and one delivery of b.csv.
REDELIVERED = {
    "exports": {
        1: make_export("2016-01-01,,10,20", "2016-02-01,,1e1,"),
        2: make_export("2016-01-01,,x,99"),
        3: make_export(
            "1/1/2016,,11,4,5",
            "2016-02-01,,10",
            labels="A - P," * 3,
            subtypes="DE,IT,IT,",
        ),
        4: make_export("2016-01-01,,100"),
    },
    "deliveries": [
        (n, 1, "a.csv" if n < 4 else "b.csv", to_datetime(f"2019-0{n}-01"))
        for n in range(1, 5)
    ],
}


def test_unparsable_cells(query):
    # The invalid cells are synthetic. Cells in column 1 or beyond the export width are not validated.
    body = ['2016-02-30,junk," 1,5",NA,junk', "13/1/2016,, +.5 ,-", "Total"]
    assert_rows_equal(
        query("unparsable_cells", exports={1: make_export(*body), 2: GOLDEN_EXPORT}),
        [
            (1, 7, 0, "date", "2016-02-30"),
            (1, 7, 2, "amount", " 1,5"),
            (1, 8, 3, "amount", "-"),
            (1, 9, 0, "date", "Total"),
        ],
    )


def test_series_catalog(query):
    exports = {
        1: EXPORT_WITH_BLANKS,
        2: make_export(labels="A - B - C", types="NA", subtypes=" x"),
        3: "a\nb",
    }
    assert_rows_equal(
        query("series_catalog", exports=exports),
        [
            (1, 2, "A", "P1", None, "DE", None),
            (1, 3, "A", "P2", "Country", "FR", 3),
            (1, 4, "B", None, "Country", None, 3),
            (1, 5, None, None, "Market", "IT", 5),
            (2, 2, "A", "B", None, " x", None),
        ],
    )


def test_unpivot_cells(query):
    assert_rows_equal(
        query(
            "unpivot_cells",
            exports={1: make_export('soon,, 1,"a,b"', ",,N/A"), 2: make_export()},
        ),
        [
            (1, 0, "soon", "A - P", "Market", "DE", " 1"),
            (1, 1, "soon", "A - P", None, "FR", "a,b"),
            (1, 2, None, "A - P", "Market", "DE", None),
            (1, 3, None, "A - P", None, "FR", None),
        ],
    )


def test_export_control_totals(query):
    exports = {
        1: GOLDEN_EXPORT,
        2: EXPORT_WITH_BLANKS,
        3: make_export("2016-01-01"),
        4: make_export(),
    }
    assert_rows_equal(
        query("export_control_totals", exports=exports),
        [
            (
                1,
                6,
                4,
                20,
                4,
                0,
                849.5,
                to_datetime("2015-12-31"),
                to_datetime("2016-03-01"),
            ),
            (2, 4, 3, 9, 3, 1, 777, NEW_YEAR, NEW_YEAR),
            (3, 2, 1, 0, 2, 2, 0, None, None),
        ],
    )


def test_count_missing_tokens(query):
    assert_rows_equal(
        query(
            "missing_token_census",
            exports={1: EXPORT_WITH_BLANKS, 2: make_export("null,NA,N/A")},
        ),
        [
            ("segment_period", "", 1, 1),
            ("type", "", 3, 2),
            ("subtype", "NA", 1, 1),
            ("date", "", 1, 1),
            ("date", "null", 1, 1),
            ("amount", "", 4, 2),
            ("amount", "N/A", 1, 1),
        ],
    )


def test_wrap_fill_impact(query):
    leading_blank = make_export("2016-01-01,,1,10", "2016-02-01,,2,20", types=",Market")
    assert_rows_equal(
        query("wrap_fill_impact", exports={1: EXPORT_WITH_BLANKS, 2: leading_blank}),
        [("P1", 2, 1, None), ("P", 32, 1, 30)],
    )


def test_misparsed_dates(query):
    day_first = make_export(
        "13/1/2016,,1", "1/2/2016,,1,2", "3/3/2016,,1", "2016-04-05,,1"
    )
    ambiguous = make_export("13/1/2016,,1", "1/14/2016,,1", "1/2/2016,,1")
    assert_rows_equal(
        query("misread_dates", exports={1: day_first, 2: ambiguous}),
        [(1, 8, to_datetime("2016-01-02"), to_datetime("2016-02-01"), 2)],
    )


def test_header_drift(query):
    assert_rows_equal(
        query("header_drift", **REDELIVERED),
        [(3, 1, "A", "P", "Market", "FR", 1, 0), (3, 1, "A", "P", "Market", "IT", 0, 2)]
        + [(3, 1, None, None, "Market", None, 0, 1)],
    )


def test_restated_cells(query):
    cell = (3, 1, NEW_YEAR, "A", "P", "Market")
    assert_rows_equal(
        query("restated_cells", **REDELIVERED),
        [
            (*cell, "DE", "changed", 10, 11),
            (*cell, "FR", "removed", 20, None),
            (*cell, "IT", "added", None, 9),
        ],
    )


def test_overstated_billings(query):
    assert_rows_equal(
        query("overstated_billings", **REDELIVERED),
        [("DE", 141, 2, 20, 20 / 141), ("FR", 20, 1, 20, 1), ("IT", 9, 0, 0, 0)],
    )


def test_report_coverage(query):
    facts = [
        make_fact(1),
        make_fact(2, type=None, subtype=None, segment=None),
        make_fact(4, None, type="market", subtype="USA"),
        make_fact(8, None, period=None),
        make_fact(16, "2015-12-31", period=None),
        make_fact(32, period=None, segment=""),
    ]
    assert_rows_equal(
        query("report_coverage", facts=facts),
        [
            ("country", "counted", 4, 57),
            ("country", "no_subtype", 1, 2),
            ("country", "not_country", 1, 4),
            ("period", "counted", 1, 1),
            ("period", "no_type", 1, 2),
            ("period", "not_market", 1, 4),
            ("period", "no_date", 1, 8),
            ("period", "before_cutoff", 1, 16),
            ("period", "no_period", 1, 32),
            ("segment", "counted", 5, 61),
            ("segment", "no_segment", 1, 2),
        ],
    )


def test_subtotal_reconciliation(query):
    reconciled = [
        make_fact(0.3, subtype="Total"),
        make_fact(0.1),
        make_fact(0.2, subtype=None),
    ]
    off_by_one_cent = [make_fact(5.01, None, subtype="Total"), make_fact(5, None)]
    unmatched = [
        make_fact(7, subtype="Total", source_id=2),
        make_fact(9, subtype="total", source_id=3),
    ]
    assert_rows_equal(
        query(
            "subtotal_reconciliation", facts=reconciled + off_by_one_cent + unmatched
        ),
        [(1, None, *SERIES_LABELS, 5.01, 5, 1), (2, NEW_YEAR, *SERIES_LABELS, 7, 0, 0)],
    )


def test_duplicate_facts(query):
    facts = [
        make_fact(1),
        make_fact(1),
        make_fact(2, None),
        make_fact(2, None),
        make_fact(3, subtype="IT"),
    ]
    facts += [make_fact(value, subtype="FR") for value in (4, 5, 5, 6)]
    facts += [
        make_fact(7, subtype="ES"),
        make_fact(8, subtype="ES", loaded_at="2017-01-01"),
    ]
    assert_rows_equal(
        query("repeated_facts", facts=facts),
        [
            (1, NEW_YEAR, *SERIES_LABELS, "DE", 2, 1, 1, 1, 1),
            (1, NEW_YEAR, *SERIES_LABELS, "FR", 4, 3, 1, 4, 6),
            (1, NEW_YEAR, *SERIES_LABELS, "ES", 2, 2, 2, 7, 8),
        ],
    )


def test_label_variants(query):
    segments = ["a  b", "a  b", " A B", "a\tb", "ΟΔΟΣ", "οδος"]
    assert_rows_equal(
        query(
            "label_variants",
            facts=[make_fact(1, segment=segment) for segment in segments],
        ),
        [
            ("segment", "a  b", 2, "a  b"),
            ("segment", " A B", 1, "a  b"),
            ("segment", "ΟΔΟΣ", 1, "ΟΔΟΣ"),
            ("segment", "οδος", 1, "ΟΔΟΣ"),
        ],
    )


def test_series_gaps(query):
    days = ["2015-10-31", "2016-02-01", "2016-02-29", "2016-03-01", "2016-05-01", None]
    assert_rows_equal(
        query("series_gaps", facts=[make_fact(0, day) for day in days]),
        [
            (1, *SERIES_LABELS, "DE", date(2015, 11, 1), date(2016, 1, 1), 3),
            (1, *SERIES_LABELS, "DE", date(2016, 4, 1), date(2016, 4, 1), 1),
        ],
    )


def test_cell_history(query):
    march, june = "2017-03-01", "2017-06-01"
    corrections = [
        make_correction(9, 5.0, march),
        make_correction(9, 5.0, march),
        make_correction(3, 7.0, june),
    ]
    corrections += [
        make_correction(2, float("nan"), june),
        make_correction(4, 1.0, june, subtype="FR"),
    ]
    cell = (1, NEW_YEAR, *SERIES_LABELS)
    assert_rows_equal(
        query(
            "cell_history", facts=[make_fact(1), make_fact(2)], corrections=corrections
        ),
        [
            (9, *cell, "DE", 1, 3, 5, to_datetime(march), to_datetime(june)),
            (2, *cell, "DE", 2, 5, None, to_datetime(june), to_datetime(june)),
            (3, *cell, "DE", 3, None, 7, to_datetime(june), None),
            (4, *cell, "FR", 1, None, 1, to_datetime(june), None),
        ],
    )


def test_country_totals_as_of(query):
    facts = [
        make_fact(1),
        make_fact(2),
        make_fact(4, subtype="FR"),
        make_fact(8, loaded_at="2019-01-01"),
    ]
    corrections = [
        make_correction(1, 50.0, "2017-12-31"),
        make_correction(2, None, "2019-01-01", subtype="FR"),
    ]
    assert_rows_equal(
        query("country_totals_as_of", facts=facts, corrections=corrections),
        [
            (2016, "DE", 2, 3),
            (2016, "FR", 1, 4),
            (2017, "DE", 1, 50),
            (2017, "FR", 1, 4),
            (2019, "DE", 1, 50),
        ],
    )


def test_reissued_totals(query):
    facts = [make_fact(1), make_fact(2, subtype="ES")]
    corrections = [
        make_correction(1, None, "2017-01-01", subtype="ES"),
        make_correction(2, 30.0, "2017-01-01", segment="A", period="P", subtype="IT"),
    ]
    reissued_df = query(
        "reissue_report", facts=facts, corrections=corrections, **REDELIVERED
    )
    assert_rows_equal(
        reissued_df.where("measure IN ('Billings', 'count')").drop("measure"),
        [
            ("country", "DE", 1, 122),
            ("country", "ES", 2, None),
            ("country", "IT", None, 30),
            ("period", "Monthly", 3, 1),
            ("period", "P", None, 151),
            ("segment", "Retail", 2, 1),
            ("segment", "A", None, 4),
        ],
    )
