"""Test sketches against their error bounds and sigma clipping against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.plans.analysis import estimates
from crosstab_metrics.plans.analysis.clipping import sigma_clipped_statistics
from crosstab_metrics.sources import tables
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    """Return the edge-case facts plus one segment and country that exceed every sketch's capacity."""
    large_df = spark.range(120_000, numPartitions=6).selectExpr(
        "id div 2 AS source_id",
        "make_timestamp_ntz(2015 + id div 60000, 1 + id % 3, 1, 0, 0, 0) AS date",
        "'Large' AS segment",
        "IF(id % 2 = 0, 'x', NULL) AS period",
        "IF(id % 2 = 0, NULL, 'x') AS type",
        "'SE' AS subtype",
        "exp(5 + 1.5 * randn(3)) * IF(id % 50 = 0, -1, 1) AS value",
        "TIMESTAMP_NTZ '2017-01-01 00:00:00' AS loaded_at",
    )
    return tables.billing_facts(spark, awkward_dir).union(large_df)


@pytest.fixture(scope="module")
def table(facts):
    rows = facts.toArrow().to_pandas()
    return rows.assign(year=rows.date.dt.year)


def assert_within_rank_error(quartiles, values, rank_error: float) -> None:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    for estimate, p in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        min_rank = max(math.floor(last_index * p - rank_error * len(values)), 0)
        max_rank = min(math.ceil(last_index * p + rank_error * len(values)), last_index)
        assert sorted_values[min_rank] <= estimate <= sorted_values[max_rank]


def test_segment_quartiles(facts, table):
    actual = {
        row[0]: row[1:] for row in collect_rows(estimates.segment_quartiles(facts))
    }
    assert set(actual) == set(table.segment.dropna())
    for segment, values in table.groupby("segment").value:
        count, min_value, *quartiles, max_value = actual[segment]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_within_rank_error(quartiles, values, 0.001)


def test_quartiles_from_small_stored_sketches(facts, table, tmp_path):
    sketches_df = estimates.write_monthly_sketches(facts, str(tmp_path)).read(
        "sketches"
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000

    dated_facts = table.dropna(subset="year")
    groups = dict(iter(dated_facts.groupby(["segment", "year"]).value))
    groups |= {
        (segment, None): values
        for segment, values in dated_facts.groupby("segment").value
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.roll_up_quartiles(sketches_df))
    }
    assert set(actual) == set(groups)
    for key, (count, *quartiles) in actual.items():
        assert count == len(groups[key])
        assert_within_rank_error(quartiles, groups[key], 0.02)


def test_country_distinct_count_estimates(facts, table):
    counts_df = estimates.estimate_country_distinct_counts(facts)
    actual = {row[:2]: row[2:] for row in collect_rows(counts_df)}
    country_facts = table[table.subtype.str.contains(r"\b[A-Z]{2}\b", na=False)]
    groups = dict(iter(country_facts.groupby(["subtype", "year"])))
    assert set(actual) == set(groups)
    for key, rows in groups.items():
        fact_count, source_count, series_count = actual[key]
        assert fact_count == len(rows)
        assert source_count == pytest.approx(rows.source_id.nunique(), rel=0.05)
        assert series_count == pytest.approx(
            len(rows.drop_duplicates(list(SERIES_KEYS))), rel=0.05
        )
    counts_with_duplicates_df = estimates.estimate_country_distinct_counts(
        facts.union(facts).repartition(5)
    )
    assert_rows_equal(counts_with_duplicates_df.drop("facts"), counts_df.drop("facts"))


@pytest.mark.parametrize(("sigmas", "most_steps"), [(3, 10), (1.5, 3)])
def test_sigma_clipping_matches_brute_force(
    facts, table, any_limits, sigmas, most_steps
):
    def compute_clipped_stats(values) -> tuple:
        retained, iterations = values, 0
        while iterations < most_steps and retained.nunique() > 1:
            inliers = retained[
                (retained - retained.mean()).abs() <= sigmas * retained.std()
            ]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        std = retained.std() if len(retained) > 1 else None
        return (
            len(values),
            len(retained),
            iterations,
            retained.mean(),
            std,
            retained.min(),
            retained.max(),
        )

    assert_rows_equal(
        sigma_clipped_statistics(facts, sigmas, most_steps),
        [
            (segment, *compute_clipped_stats(values))
            for segment, values in table.groupby("segment").value
        ],
    )
