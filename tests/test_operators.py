"""Tests comparing the distributed operators with brute-force pandas implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.groups import GroupLookup, apply_by_group_size
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.moments import (
    MOMENT_STATISTICS,
    merge_moments_over_window,
    moments,
    sample_statistics,
)
from crosstab_metrics.operators.ordered import OrderedScan
from crosstab_metrics.operators.ranks import values_at_ranks
from crosstab_metrics.operators.summary import summarize, summarize_many
from crosstab_metrics.settings import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    changed_settings,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows

RNG = np.random.default_rng(1)
GROUPS = {
    "one": [1],
    "two": [1, 2],
    "three": [1, 2, 4],
    "four": [1, 2, 4, 8],
    "five": [1, 2, 4, 8, 100],
    "flat": [0.1] * 50,
    "signs": [-3, -0.0, 0, 0, 2, -1e-9, 1e-9] * 5,
    "skewed": RNG.lognormal(5, 2, 500).tolist(),
    "narrow": (1_250_000 + RNG.exponential(4, 300)).tolist(),
    None: [7, 7, 7, 9, 11, 7],
}


def make_groups_df(spark, groups):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return make_df(spark, rows, "key string, value double").repartition(3)


def reference_statistics(values, quartiles=(0.25, 0.5, 0.75)) -> list:
    s = pd.Series(values, dtype=float)
    stats = [s.count(), s.mean(), s.min(), *map(s.quantile, quartiles), s.max()]
    stats += [s.sem(), s.var(), s.std(), s.skew(), s.kurt()]
    return [None if np.isnan(stat) else float(stat) for stat in stats]


@pytest.mark.parametrize("operator", [summarize, summarize_many])
def test_summary_statistics_match_pandas(spark, any_limits, operator):
    expected = [(key, *reference_statistics(values)) for key, values in GROUPS.items()]
    assert_rows_equal(operator(make_groups_df(spark, GROUPS), ["key"]), expected)


def test_ranks_are_exact_for_adjacent_and_extreme_doubles(spark):
    groups = {
        "neighbours": [1.02, *(1 + 2.0**-bits for bits in (15, 28, 40))]
        + [1 + step * 2.0**-52 for step in range(40)],
        "extremes": [-1.7e308, -1e-320, 0, 5e-324, 1e-323, 1e-300, 1.7e308] * 4,
    }
    ranks = {
        "low": F.lit(0),
        "third": F.expr("count div 3"),
        "high": F.expr("count - 1"),
    }
    with changed_settings(spark, {MAX_GROUP_ROWS.key: 2}):
        result = collect_rows(
            values_at_ranks(make_groups_df(spark, groups), ["key"], ranks)
        )
    expected = [
        (k, len(v), min(v), sorted(v)[len(v) // 3], max(v)) for k, v in groups.items()
    ]
    assert sorted(result) == sorted(expected)


def test_merged_moments_match_full_group_statistics(spark):
    df = make_groups_df(spark, GROUPS).withColumn(
        "part", F.monotonically_increasing_id() % 7
    )
    partial_moments = df.groupBy("key", "part").agg(*moments())
    merged = merge_moments_over_window(
        partial_moments, ["key", "part"], Window.partitionBy("key")
    ).dropDuplicates(["key"])
    assert_rows_equal(
        merged.withColumns(sample_statistics()).select("key", *MOMENT_STATISTICS),
        [
            (key, *reference_statistics(values, quartiles=()))
            for key, values in GROUPS.items()
        ],
    )


def test_ordered_scan_matches_pandas_across_long_runs_of_nulls(spark, any_limits):
    pdf = pd.DataFrame(
        {"key": ["hot"] * 60 + [None] * 9 + ["a", "a", "b"], "time": range(72)}
    )
    pdf["value"] = pdf.time.astype(float).where(pdf.time.isin([4, 5, 30, 62, 69, 71]))
    by_key = pdf.groupby("key", dropna=False)
    pdf["number"] = by_key.cumcount() + 1
    pdf["before"] = by_key.value.transform(lambda values: values.shift().ffill())
    pdf["after"] = by_key.value.transform(lambda values: values.shift(-1).bfill())
    expected = pdf.astype(object).where(pdf.notna(), None).values.tolist()

    df = make_df(
        spark, [row[:3] for row in expected[::-1]], "key string, time int, value double"
    )
    scan = OrderedScan(
        ["key"], ["time"], "number", {"before": "value"}, {"after": "value"}
    )
    assert_rows_equal(scan.apply(df).select(*pdf.columns), expected)


def test_apply_by_group_size_routes_groups_by_row_limit(spark, tiny_limits):
    def make_tagged_count(method):
        return lambda df: df.groupBy("key").agg(
            F.count("*"), F.lit(method).alias("method")
        )

    result = apply_by_group_size(
        make_groups_df(spark, GROUPS),
        ["key"],
        make_tagged_count("small"),
        make_tagged_count("large"),
    )
    group_sizes = {key: len(values) for key, values in GROUPS.items()}
    assert_rows_equal(
        result,
        [(key, n, "large" if n > 3 else "small") for key, n in group_sizes.items()],
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("hot", 1, "x"), ("hot", 1, "y")] * 40 + [(None, 2, "z")]),
        (
            "left",
            [("hot", 1, "x"), ("hot", 1, "y")] * 40 + [(None, 2, "z"), ("", 3, None)],
        ),
        ("left_semi", [("hot", 1)] * 40 + [(None, 2)]),
        ("left_anti", [("", 3)]),
    ],
)
def test_lookup_join_is_null_safe(spark, any_limits, how, expected):
    df = make_groups_df(spark, {"hot": [1] * 40, None: [2], "": [3]})
    lookup_rows = [("hot", "x"), ("hot", "y"), (None, "z"), ("unused", "w")]
    lookup_df = make_df(spark, lookup_rows, "key string, note string")
    assert_rows_equal(Lookup(lookup_df, ["key"]).join(df, how), expected)


def test_lookup_over_broadcast_limit_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "-id AS note")
    overrides = {
        MAX_BROADCAST_BYTES.key: 1000,
        MAX_GROUP_ROWS.key: 1000,
        "spark.sql.adaptive.enabled": False,
    }
    with changed_settings(spark, overrides):
        joined = (
            Lookup(lookup_df, ["key"])
            .join(df)
            .withColumn("task", F.spark_partition_id())
        )
        partition_sizes = [
            count for _, count in collect_rows(joined.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 20_000


def test_group_lookup_does_not_shuffle_large_groups_despite_long_tail(spark):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS key", "id"
    )
    with changed_settings(
        spark, {MAX_BROADCAST_BYTES.key: 1000, MAX_GROUP_ROWS.key: 100}
    ):
        joined = GroupLookup(df.groupBy("key").count(), ["key"]).join(df)
        result = collect_rows(joined.withColumn("task", F.spark_partition_id()))
    assert sorted((n, count) for _, n, count, _ in result) == [
        (n, 2700 if n % 10 else 1) for n in range(3000)
    ]
    assert all(
        partition_id == n // 750 for key, n, _, partition_id in result if key is None
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
