"""Test the analysis queries on synthetic facts against hand-computed results."""

from __future__ import annotations

from datetime import date
from math import sqrt

from tests.helpers import assert_rows_equal, to_datetime, make_fact

SERIES_LABELS = ("Retail", "Monthly", "Market", "DE")
CELL = (1, to_datetime("2016-01-01"), *SERIES_LABELS)


def test_country_month_crosstab(query):
    facts = [
        make_fact(1),
        make_fact(2),
        make_fact(0, "2016-12-31"),
        make_fact(4, "2017-02-01"),
        make_fact(8, None),
    ]
    assert_rows_equal(
        query("country_month_crosstab", facts=[*facts, make_fact(16, subtype="USA")]),
        [("DE", 2016, 3, *[None] * 10, 0, 3), ("DE", 2017, None, 4, *[None] * 10, 4)],
    )


def test_country_billing_cube_distinguishes_null_year_from_subtotal(query):
    cube_df = query(
        "country_billing_cube",
        facts=[make_fact(1), make_fact(2, None), make_fact(4, subtype="de")],
    )
    assert_rows_equal(
        cube_df,
        [
            (bool(country), bool(segment), by_year, country, segment, *values)
            for country in ("DE", None)
            for segment in ("Retail", None)
            for by_year, *values in [
                (True, 2016, 1, 1),
                (True, None, 1, 2),
                (False, None, 2, 3),
            ]
        ],
    )


def test_country_growth(query):
    amounts = {"2016-01-31": 10, "2016-03-01": 0, "2017-01-01": 15, "2017-03-09": 2}
    facts = [make_fact(value, day) for day, value in amounts.items()] + [
        make_fact(4, "2019-01-01")
    ]
    assert_rows_equal(
        query("country_growth", facts=facts),
        [
            ("DE", date(2016, 1, 1), 10, 10, None, None),
            ("DE", date(2016, 3, 1), 0, 10, None, None),
            ("DE", date(2017, 1, 1), 15, 15, 10, 1.5),
            ("DE", date(2017, 3, 1), 2, 17, 0, None),
            ("DE", date(2019, 1, 1), 4, 4, None, None),
        ],
    )


def test_top_countries_are_ranked_by_totals_rounded_to_cents(query):
    amounts = {"FR": 30.001, "DE": 29.999, "IT": 20, "ES": 10, "SE": 6, "AT": 4}
    facts = [make_fact(value, subtype=country) for country, value in amounts.items()]
    assert_rows_equal(
        query(
            "top_countries_per_segment",
            facts=[*facts, make_fact(-1, segment="Credits")],
        ),
        [
            ("Retail", 1, "DE", 29.999, 0.29999),
            ("Retail", 2, "FR", 30.001, 0.30001),
            ("Retail", 3, "IT", 20, 0.2),
            ("Retail", 4, "ES", 10, 0.1),
            ("Retail", 5, "SE", 6, 0.06),
            ("Credits", 1, "DE", -1, None),
        ],
    )


def test_country_code_totals(query):
    amounts = {"BE/NL": 1, "NL": 2, "NL or NL": 4, "USA": 8, None: 16}
    assert_rows_equal(
        query(
            "country_code_totals",
            facts=[make_fact(v, subtype=s) for s, v in amounts.items()],
        ),
        [("BE", 1, 1, 1, 1), ("NL", 3, 3, 7, 1)],
    )


def test_period_totals_by_cutoff(query):
    facts = [
        make_fact(1, "2015-05-20"),
        make_fact(2, "2016-01-01"),
        make_fact(4, "2015-07-01", period="Annual"),
    ]
    assert_rows_equal(
        query(
            "period_totals_by_cutoff",
            facts=[*facts, make_fact(8, "2014-01-01", type="Country")],
        ),
        [
            (date(2015, 5, 1), "Monthly", 2, 3),
            (date(2015, 7, 1), "Monthly", 1, 2),
            (date(2016, 1, 1), "Monthly", 1, 2),
            (date(2015, 5, 1), "Annual", 1, 4),
            (date(2015, 7, 1), "Annual", 1, 4),
        ],
    )


def test_series_statistics(query, any_limits):
    facts = [make_fact(value) for value in (0, 0, 0, 4)] + [make_fact(7, segment=None)]
    assert_rows_equal(
        query("series_statistics", facts=facts),
        [
            (1, *SERIES_LABELS, 4, 1, 0, 0, 0, 1, 4, 1, 4, 2, 2, 4),
            (1, None, *SERIES_LABELS[1:], 1, *[7] * 6, *[None] * 5),
        ],
    )


def test_segment_statistics_rollup(query):
    facts = [
        make_fact(0),
        make_fact(0),
        make_fact(0, None),
        make_fact(4, period=None),
        make_fact(9, segment=None),
    ]
    overall_stats = (4, 1, 0, 0, 0, 1, 4, 1, 4, 2, 2, 4)
    assert_rows_equal(
        query("segment_statistics_rollup", facts=facts),
        [
            ("all", None, None, None, *overall_stats),
            ("segment", "Retail", None, None, *overall_stats),
            ("period", "Retail", "Monthly", None, 3, *[0] * 10, None),
            ("period", "Retail", None, None, 1, *[4] * 6, *[None] * 5),
            ("year", "Retail", "Monthly", 2016, 2, *[0] * 9, None, None),
            ("year", "Retail", "Monthly", None, 1, *[0] * 6, *[None] * 5),
            ("year", "Retail", None, 2016, 1, *[4] * 6, *[None] * 5),
        ],
    )


def test_rolling_window_includes_eleven_preceding_months(query):
    facts = [
        make_fact(1, "2016-01-31"),
        make_fact(3, "2016-12-01"),
        make_fact(9, "2017-01-01"),
        make_fact(99, None),
    ]
    assert_rows_equal(
        query("rolling_segment_statistics", facts=facts),
        [
            ("Retail", date(2016, 1, 1), 1, 1, 1, 1, 1, None),
            ("Retail", date(2016, 12, 1), 2, 2, 1, 2, 3, sqrt(2)),
            ("Retail", date(2017, 1, 1), 2, 6, 3, 6, 9, sqrt(18)),
        ],
    )


def test_robust_statistics_are_insensitive_to_outliers(query):
    facts = [make_fact(value) for value in (1, 1, 2, 3, 4, 6, 7, 8, 9, 1000)] + [
        make_fact(5, segment="One")
    ]
    assert_rows_equal(
        query("segment_robust_statistics", facts=facts),
        [("Retail", 10, 5, 3, 5), ("One", 1, 5, 0, 5)],
    )


def test_segment_histogram(query):
    assert_rows_equal(
        query(
            "segment_histogram",
            facts=[make_fact(v) for v in (0, 0.5, -20, 999.99, 1000, 1999)],
        ),
        [
            ("Retail", 0, 0, 1, 0),
            ("Retail", 1, 0, 1, 0.5),
            ("Retail", -1, 20, 1, -20),
            ("Retail", 1, 500, 1, 999.99),
            ("Retail", 1, 1000, 2, 2999),
        ],
    )


def test_segment_z_scores(query):
    facts = [
        make_fact(1),
        make_fact(3),
        make_fact(5),
        *[make_fact(2, segment="Flat")] * 2,
        make_fact(7, segment=None),
    ]
    scored_df = query("score_facts_by_segment", facts=facts)
    assert_rows_equal(
        scored_df.select("value", "segment_mean", "segment_std", "z"),
        [
            (1, 3, 2, -1),
            (3, 3, 2, 0),
            (5, 3, 2, 1),
            *[(2, 2, 0, None)] * 2,
            (7, None, None, None),
        ],
    )


def test_outliers_exclude_values_equal_to_iqr_fence(query):
    facts = [make_fact(value) for value in (-6, -5, 10, 12, 15, 18, 20, 36, 36)]
    assert_rows_equal(
        query("segment_outliers", facts=facts),
        [
            (*CELL, -6, "low", 10, 20),
            (*CELL, 36, "high", 10, 20),
            (*CELL, 36, "high", 10, 20),
        ],
    )


def test_anomaly_detection_requires_twelve_facts(query, any_limits):
    amounts = [9] * 5 + [10, 10] + [11] * 3 + [20, 21]
    facts = [make_fact(value) for value in amounts] + [
        make_fact(v, source_id=2) for v in [1] * 10 + [500]
    ]
    assert_rows_equal(query("series_anomalies", facts=facts), [(*CELL, 21, 10, 1)])


def test_trends_count_missing_months_as_elapsed_time(query):
    facts = [
        make_fact(4),
        make_fact(6),
        make_fact(12, "2016-02-10"),
        make_fact(18, "2016-05-01"),
        make_fact(99, None),
    ]
    short_series = [make_fact(1, source_id=2), make_fact(2, "2016-02-01", source_id=2)]
    assert_rows_equal(
        query("series_trends", facts=facts + short_series),
        [(1, *SERIES_LABELS, 3, date(2016, 5, 1), 2, 18)],
    )
