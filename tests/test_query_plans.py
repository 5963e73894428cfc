"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from crosstab_metrics.cli import QUERIES
from crosstab_metrics.plans.exports import validation
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.models import imputation
from crosstab_metrics.plans.report import queries
from crosstab_metrics.settings import (
    CHUNK_LINES,
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    changed_settings,
)
from crosstab_metrics.sources.tables import export_lines
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_rows_equal,
    make_correction,
    make_fact,
    make_lines_df,
    measured,
)
from tests.samples import make_export

NUM_FACTS = 40_000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write skewed tables where 600 facts share one cell and every other fact has its own series."""
    facts = [
        make_fact(1 + n % 7 + n % 1000, source_id=max(n, 599)) for n in range(NUM_FACTS)
    ]
    corrections = [
        make_correction(n, 5.0, "2017-03-01", source_id=1000 + n) for n in range(200)
    ]
    rows_by_table = {"billing_facts": facts, "fact_corrections": corrections}
    return write_tables(tmp_path_factory.mktemp("skewed"), rows_by_table)


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_period_filters_are_pushed_down_to_scan(spark, awkward_dir, capsys):
    queries.billings_by_period(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringContains(type,Market)" in plan and "GreaterThanOrEqual(date," in plan
    assert "struct<date:timestamp_ntz,period:string,type:string,value:double>" in plan


def test_country_regex_filter_runs_after_aggregation(spark, awkward_dir, capsys):
    plan = get_final_plan(queries.billings_by_country(spark, awkward_dir), capsys)
    assert plan.rindex("RLIKE") < plan.index("HashAggregate")
    assert "struct<subtype:string,value:double>" in plan


def test_validation_checks_lines_once_and_shuffles_only_leading_lines(
    spark, awkward_dir, capsys
):
    with patch.object(validation, "checkpoint", lambda df: df):
        outline_df = validation.check_exports(export_lines(spark, awkward_dir)).outline
    plan = get_final_plan(outline_df, capsys)
    assert plan.count("FileScan") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_build_facts_shuffles_lines_once_without_python_udfs(
    spark, awkward_dir, capsys
):
    validated = validation.check_exports(export_lines(spark, awkward_dir))
    plan = get_final_plan(build_facts(validated), capsys)
    shuffles = re.findall(r"Exchange (\w+)\((\w+)#\w+, (\w+)#", plan)
    assert shuffles == [("hashpartitioning", "export_id", "chunk")] * plan.count(
        "Exchange "
    )
    assert len(shuffles) == 2 and plan.count("FileScan") == 1
    assert plan.index("Generate") < plan.index("Exchange")
    assert "Python" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "scans", "limits"),
    [
        ("segment_statistics", 2, {}),
        ("publish_report", 3, {}),
        ("segment_robust_statistics", 4, {}),
        ("country_totals_as_of", 1, {}),
        ("series_statistics", 3, {MAX_GROUP_ROWS.key: 500}),
        ("series_anomalies", 3, {MAX_GROUP_ROWS.key: 500}),
    ],
)
def test_fact_table_scan_count(spark, skewed_dir, name, scans, limits):
    with changed_settings(spark, limits), measured(spark) as metrics:
        QUERIES[name](spark, skewed_dir).toArrow()
    assert round(metrics["read"] / NUM_FACTS) == scans


def test_duplicate_detection_shuffles_facts_once_without_broadcast(spark, skewed_dir):
    with changed_settings(spark, {MAX_BROADCAST_BYTES.key: 64}), measured(
        spark
    ) as metrics:
        assert len(QUERIES["repeated_facts"](spark, skewed_dir).toArrow()) == 1
    assert metrics["shuffled"] < 1.1 * NUM_FACTS


@pytest.mark.parametrize("name", ["cell_history", "country_totals_as_of"])
def test_uncorrected_facts_skip_shuffle_when_corrections_exceed_broadcast_limit(
    spark, skewed_dir, name
):
    limits = {
        MAX_BROADCAST_BYTES.key: 1000,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, limits), measured(spark) as metrics:
        actual = QUERIES[name](spark, skewed_dir).toArrow()
    assert metrics["shuffled"] < 0.2 * NUM_FACTS
    assert_rows_equal(actual, QUERIES[name](spark, skewed_dir))


def test_imputation_sorts_records_instead_of_cells(spark):
    body = [f"2016-01-01,,{'' if n == 50 else n}" + f",{n}" * 39 for n in range(1, 101)]
    text = make_export(
        *body, labels=",".join(["A - P", ""] * 20), subtypes=",".join(["DE"] * 40)
    )
    # With these thresholds, a window over a record's 20 sibling cells spills; one over a chunk does not.
    limits = {
        CHUNK_LINES.key: 20,
        "spark.sql.windowExec.buffer.in.memory.threshold": 15,
        "spark.sql.windowExec.buffer.spill.threshold": 15,
    }
    with changed_settings(spark, limits):
        validated = validation.check_exports(make_lines_df(spark, {1: text}))
        with measured(spark) as metrics:
            imputed = imputation.impute_missing_amounts(validated).toArrow()
    assert_rows_equal(
        imputed.select(["record_no", "col_no", "method"]), [(56, 2, "siblings")]
    )
    assert metrics["spilled"] == 0


def test_duplicate_detection_uses_small_partitions_except_for_hot_key(
    spark, skewed_dir
):
    with changed_settings(spark, {"spark.crosstab.taskRows": 500}), measured(
        spark
    ) as metrics:
        actual = QUERIES["repeated_facts"](spark, skewed_dir).toArrow()
    values = {1 + n % 7 + n for n in range(600)}
    assert_rows_equal(
        actual,
        [(*make_fact(0, source_id=599)[:6], 600, len(values), 1, 1, max(values))],
    )
    assert metrics["most_tasks"] >= NUM_FACTS / 500


def test_neighbour_lookup_shuffles_only_gaps_without_siblings(spark):
    with_siblings = make_export(
        *(f"2016-01-01,,{n},{n if n % 2 else ''}" for n in range(2000, 4000))
    )
    body = ["2016-01-01,,1", "2016-02-01,,", "2016-03-01,,4"]
    without_siblings = make_export(*body, labels="A - P", types="Market", subtypes="IT")
    validated = validation.check_exports(
        make_lines_df(spark, {1: with_siblings, 2: without_siblings})
    )
    with measured(spark) as metrics:
        actual = imputation.understated_billings(validated).toArrow()
    assert_rows_equal(
        actual.select(["country", "estimated_cells"]),
        [("DE", 0), ("FR", 1000), ("IT", 1)],
    )
    assert metrics["shuffled"] < 2.2 * 2000
