"""End-to-end tests for the report jobs, including the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from crosstab_metrics.cli import QUERIES, main
from crosstab_metrics.plans.report.job import (
    publish_report,
    run_export_reports,
    run_report,
)
from crosstab_metrics.plans.report.publish import (
    read_totals_with_position,
    read_export_report,
    read_report,
)
from crosstab_metrics.plans.report.results import (
    billings_by_country,
    billings_by_period,
)
from crosstab_metrics.plans.report.rules import Rules
from crosstab_metrics.settings import TASK_ROWS, changed_settings
from crosstab_metrics.sources.csv_files import by_number
from crosstab_metrics.sources.publication import Published
from tests.helpers import (
    assert_rows_equal,
    make_fact,
    make_facts_df,
    measured,
    collect_rows,
    write_files,
)
from tests.samples import (
    EXPORT_WITH_BLANKS,
    GOLDEN_EXPORT,
    GOLDEN_COUNTRIES,
    GOLDEN_PERIODS,
    GOLDEN_SEGMENTS,
    make_export,
)

# Synthetic export with a footer label in the date column.
INVALID_EXPORT = make_export("2016-01-01,,1000,1000", "Total,,1000,1000")


def assert_golden(report) -> None:
    assert_rows_equal(report.countries, GOLDEN_COUNTRIES)
    assert_rows_equal(report.periods, GOLDEN_PERIODS)
    assert_rows_equal(report.segments, GOLDEN_SEGMENTS, tolerance=1e-6)


def read_csv_lines(published: Published, table: str) -> list[str]:
    files = sorted(Path(published.path(table)).glob("*.csv"))
    return "".join(file.read_text() for file in files).splitlines()


def test_report_excludes_invalid_exports_and_lists_them_as_rejected(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"golden.csv": GOLDEN_EXPORT, "faulty.csv": INVALID_EXPORT}
    )
    published = run_report(spark, source, str(tmp_path / "out"))
    assert_golden(read_report(published))
    assert_rows_equal(
        published.read("rejected").select("export_id", "reasons"),
        [(f"file:{source}/faulty.csv", ["bad_dates"])],
    )


def test_failed_strict_run_preserves_previous_report(spark, tmp_path, capsys):
    source = write_files(tmp_path / "in", {"golden.csv": GOLDEN_EXPORT})
    destination = str(tmp_path / "out")
    assert (
        main(
            ["report", f"{source}/golden.csv", destination, "--strict", "--format=csv"]
        )
        == 0
    )
    write_files(
        tmp_path / "in", {"faulty.csv": INVALID_EXPORT, "more.csv": EXPORT_WITH_BLANKS}
    )
    assert main(["report", source, destination, "--strict"]) == 1
    assert "faulty.csv: bad_dates" in capsys.readouterr().err

    published = Published(spark, destination)
    assert_golden(read_report(published))
    assert read_csv_lines(published, "countries") == [
        "Countries,Billings,Display",
        "DE,64.5,€ 64.50",
        "FR,15.0,€ 15.00",
        "UK North,150.0,€ 150.00",
    ]
    assert read_csv_lines(published, "periods")[0] == "Period,Billings,Display"
    expected_header = "Segment,count,mean,min,25%,50%,75%,max,sem,var,std,skew,kurt"
    assert read_csv_lines(published, "segments")[0] == expected_header


def test_per_export_reports_can_be_read_independently(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"1.csv": GOLDEN_EXPORT, "2.csv": EXPORT_WITH_BLANKS, "3.csv": INVALID_EXPORT},
    )
    run_export_reports(spark, source, str(tmp_path / "out"), identify=by_number)
    published = Published(spark, str(tmp_path / "out"))
    assert_golden(read_export_report(published, 1))
    assert_rows_equal(read_export_report(published, 2).periods, [("P1", 2, "€ 2.00")])
    assert_rows_equal(read_export_report(published, 3).countries, [])
    assert_rows_equal(published.read("rejected").select("export_id"), [(3,)])


def test_per_export_quartiles_use_small_partitions(spark, tmp_path):
    # The last series has no labels, and the last record has no date or amounts.
    body = [f"2016-01-01,{f',{n}' * 21}" for n in range(1, 6)] + [",,N/A"]
    text = make_export(*body, labels="A - P," * 20, subtypes="DE," * 20)
    source = write_files(
        tmp_path / "in", {f"{n}.csv": text for n in range(20)} | {"20.csv": ""}
    )
    original_conf = spark.conf.getAll
    with changed_settings(spark, {TASK_ROWS.key: 50}), measured(spark) as metrics:
        published = run_export_reports(
            spark, source, str(tmp_path / "out"), identify=by_number
        )
    assert_rows_equal(
        read_report(published).segments.select(
            "export_id", "count", "mean", "25%", "50%", "75%"
        ),
        [(n, 100, 3, 2, 3, 4) for n in range(20)],
    )
    assert_rows_equal(published.read("rejected").select("export_id"), [(20,)])
    assert metrics["most_tasks"] >= 20 * 100 / 50
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publishing_replaces_report_and_preserves_labels(spark, tmp_path, file_format):
    periods = [
        "",
        " a ",
        "#1",
        "12 Months",
        "3 Months",
        "NA",
        'a,"b"',
        "a\\",
        "l1\nl2",
        "ü",
        "😀",
    ]
    publish_report(make_facts_df(spark, [make_fact(9, period="Old")]), str(tmp_path))
    facts_df = make_facts_df(
        spark, [make_fact(1234.5, period=period, subtype=None) for period in periods]
    )
    publish_report(facts_df, str(tmp_path), file_format=file_format)
    assert_rows_equal(
        read_totals_with_position(read_report(Published(spark, str(tmp_path)))),
        [
            ("period", p, n, 1234.5, "€ 1,234.50")
            for n, p in enumerate(sorted(periods), 1)
        ],
    )


def test_totals_are_sorted_and_respect_custom_rules(spark):
    facts_df = make_facts_df(
        spark,
        [
            make_fact(1, "2015-12-31 23:59:59", period="b", subtype="USA"),
            make_fact(2, "2016-01-01", period="b", subtype="FR"),
            make_fact(4, period="a", type="Marketplace"),
            make_fact(-4, period="a"),
            make_fact(8, period="c", type="Aftermarket"),
            make_fact(16, None, period="c", subtype=None),
        ],
    )
    assert collect_rows(billings_by_country(facts_df)) == [("DE", 8), ("FR", 2)]
    assert collect_rows(billings_by_period(facts_df)) == [("a", 0), ("b", 2)]
    rules = Rules(country_pattern="^[A-Z]{3}$", market_text="arket", since="2015-06-01")
    assert collect_rows(billings_by_country(facts_df, rules=rules)) == [("USA", 1)]
    assert collect_rows(billings_by_period(facts_df, rules=rules)) == [
        ("a", 0),
        ("b", 3),
        ("c", 8),
    ]


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "billings_by_period", awkward_dir, str(tmp_path)]) == 0
    actual_df = Published(spark, str(tmp_path)).read("billings_by_period")
    assert_rows_equal(actual_df, QUERIES["billings_by_period"](spark, awkward_dir))
