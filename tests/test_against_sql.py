"""Compare each query that has a reference SQL statement with that statement's result in DuckDB."""

from __future__ import annotations

import pytest

from crosstab_metrics.cli import QUERIES
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.records import export_grid, open_exports
from crosstab_metrics.plans.exports.validation import check_exports
from crosstab_metrics.sources.tables import export_lines
from crosstab_metrics.sql import load_statement
from tests.helpers import assert_matches_sql

# These queries have no unique correct result and are tested separately.
APPROXIMATE_QUERIES = {
    "approx_country_reach",
    "approx_quartile_rollup",
    "approx_segment_quartiles",
    "forecast_accuracy",
    "forecast_series",
    "impute_missing_amounts",
    "parse_edited_dates",
    "parse_free_form_dates",
    "seasonal_clusters",
    "understated_billings",
}
EXACT_QUERIES = {
    "export_grid": lambda spark, data_dir: export_grid(
        open_exports(export_lines(spark, data_dir))
    ),
    "export_facts": lambda spark, data_dir: build_facts(
        check_exports(export_lines(spark, data_dir))
    ),
    **{
        name: query
        for name, query in QUERIES.items()
        if name not in APPROXIMATE_QUERIES
    },
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(
        EXACT_QUERIES[name](spark, data_dir), load_statement(name), data_dir
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables_with_all_groups_split(
    spark, awkward_dir, tiny_limits, name
):
    actual_df = EXACT_QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(actual_df, load_statement(name), awkward_dir) > 0
