"""Tests for fitted models, evaluated on held-out data and synthetic series with known ground truth."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.timeline import forward_fill_amounts
from crosstab_metrics.plans.exports.validation import check_exports
from crosstab_metrics.plans.models.forecast import forecast_accuracy, forecast_series
from crosstab_metrics.plans.models.imputation import (
    impute_missing_amounts,
    understated_billings,
)
from crosstab_metrics.plans.models.seasons import seasonal_clusters
from crosstab_metrics.sources import tables
from tests.helpers import (
    assert_rows_equal,
    make_fact,
    make_facts_df,
    make_lines_df,
    collect_rows,
)
from tests.samples import make_export


def month(month_offset: int) -> str:
    return f"{2014 + month_offset // 12}-{month_offset % 12 + 1:02d}-01"


def true_amount(month_offset: int) -> float:
    return (1000 + 10 * month_offset) * (1 + 0.3 * math.sin(month_offset * math.pi / 6))


def test_forecasts_ignore_outliers_gaps_and_future_data(spark):
    history = [
        *(
            make_fact(true_amount(n) * (100 if n == 40 else 1), month(n))
            for n in range(48)
            if n % 7
        ),
        *(make_fact(0, month(n), subtype="zero") for n in range(24)),
        *(make_fact(-5, month(n), subtype=None) for n in range(24)),
        *(
            make_fact(90 if n % 12 == 11 else 10, month(n), subtype="peak")
            for n in range(36)
        ),
        *(make_fact(1, month(n), subtype="too short") for n in range(23)),
        make_fact(1e9, None),
    ]
    expected = {
        "DE": [true_amount(48 + n) for n in range(12)],
        "zero": [0] * 12,
        None: [-5] * 12,
    }
    expected["peak"] = [10] * 11 + [90]
    forecasts = forecast_series(make_facts_df(spark, history), 2018)
    result = collect_rows(forecasts.select("subtype", "month", "actual", "forecast"))
    assert len(result) == 48
    for subtype, month_start, actual, forecast in result:
        assert actual is None
        assert forecast == pytest.approx(
            expected[subtype][month_start.month - 1], rel=0.05
        )

    future_facts = [
        make_fact(7, month(n), subtype=name)
        for n in (48, 60)
        for name in ("DE", "too short")
    ]
    forecasts_with_future = forecast_series(
        make_facts_df(spark, history + future_facts), 2018
    )
    assert_rows_equal(
        forecasts_with_future.drop("actual"), forecasts.drop("actual"), tolerance=0
    )
    assert_rows_equal(
        forecasts_with_future.select("subtype", "actual").dropna(), [("DE", 7)]
    )


def test_forecasts_beat_the_baseline_on_a_held_out_year(spark, data_root):
    forecasts = forecast_series(
        tables.billing_facts(spark, f"{data_root}/sf0.01"), 2018
    )
    forecasts_pdf = forecasts.toArrow().to_pandas().dropna(subset="actual")
    errors = (
        forecasts_pdf[["baseline", "forecast"]].sub(forecasts_pdf.actual, axis=0).abs()
    )
    assert errors.forecast.median() < 0.5 * errors.baseline.median()
    assert_rows_equal(
        forecast_accuracy(forecasts),
        [
            (month_start, method, len(error), error.median(), error.quantile(0.9))
            for month_start, month_errors in errors.groupby(forecasts_pdf.month)
            for method, error in month_errors.items()
        ],
    )


def test_k_means_converges_and_is_no_worse_than_peak_quarter_baseline(spark, data_root):
    facts = tables.billing_facts(spark, f"{data_root}/sf0.01")
    facts_pdf = facts.toArrow().to_pandas().dropna(subset="date").fillna("(none)")
    medians = (
        facts_pdf.groupby([*SERIES_KEYS, facts_pdf.date.dt.month])
        .value.median()
        .unstack()
    )
    medians = medians[(medians > 0).all(axis=1)]
    profiles = medians.div(medians.mean(axis=1), axis=0)

    result = (
        seasonal_clusters(facts)
        .toArrow()
        .to_pandas()
        .fillna("(none)")
        .set_index(list(SERIES_KEYS))
    )
    assert sorted(result.index) == sorted(profiles.index)
    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert result.distance.values == pytest.approx(
        distances[range(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.998
    baseline_residuals = profiles - profiles.groupby(
        profiles.values.argmax(axis=1) // 3
    ).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals.values**2).sum()


@pytest.mark.parametrize("shapes", [1, 4])
def test_clustering_is_scale_invariant_and_separates_peaks_within_a_quarter(
    spark, any_limits, shapes
):
    peaks = [(0,), (1,), (2,), (0, 1, 2)][:shapes]
    facts = [
        make_fact(
            scale * (9 if n in peak else 1),
            month(n),
            segment=str(peak),
            source_id=scale,
        )
        for peak in peaks
        for scale in (1, 3, 700)
        for n in range(12)
    ]
    facts += [make_fact(n, month(n), segment="has a zero") for n in range(12)]
    facts += [make_fact(1, month(n), segment="lacks December") for n in range(11)]
    result = seasonal_clusters(make_facts_df(spark, facts)).toArrow().to_pandas()
    assert len(result) == 3 * shapes
    assert (
        result.cluster.nunique()
        == len(result.groupby(["segment", "cluster"]))
        == shapes
    )
    assert result.distance.max() < 1e-9


def test_imputation_beats_forward_fill_on_masked_amounts(spark, any_limits):
    rng = random.Random(5)
    ground_truth = pd.DataFrame(
        [
            [true_amount(n) * scale * rng.gauss(1, 0.03) for scale in range(1, 7)]
            for n in range(48)
        ]
    )
    observed = ground_truth.mask(ground_truth.map(lambda _: rng.random() < 0.15))
    observed.iloc[20, 0] = ground_truth.iloc[20, 0] * 100
    body = [
        f"{month(n)},," + ",".join(map(str, amounts))
        for n, amounts in observed.iterrows()
    ]
    text = make_export(
        *body, labels=",".join(["A - P"] * 6), subtypes="DE,FR,IT,ES,SE,NO"
    )

    result = impute_missing_amounts(check_exports(make_lines_df(spark, {1: text})))
    errors = [
        abs(estimate / ground_truth.iloc[record_no - 7, col_no - 2] - 1)
        for record_no, col_no, estimate in collect_rows(
            result.select("record_no", "col_no", "estimate")
        )
    ]
    forward_fill_error = (
        (observed.ffill() / ground_truth - 1).abs()[observed.isna()].stack().median()
    )
    assert len(errors) == observed.isna().values.sum()
    assert np.median(errors) < min(0.05, forward_fill_error / 2)
    assert max(errors) < 0.3


def test_imputation_recovers_masked_amounts_in_sample_exports(spark, data_root):
    lines = tables.export_lines(spark, f"{data_root}/sf0.01")
    without_last_amount = F.regexp_replace("line", ",[0-9.]+$", ",")
    masked_line = F.when(
        F.expr("line_no > 15 AND line_no % 4 = 0"), without_last_amount
    )
    validated = check_exports(lines.withColumn("line", F.coalesce(masked_line, "line")))
    join_keys = ["export_id", "record_no", "col_no"]
    masked_pdf = (
        build_facts(check_exports(lines))
        .selectExpr(*join_keys, "value AS truth")
        .join(
            impute_missing_amounts(validated).select(*join_keys, "estimate"), join_keys
        )
        .join(
            forward_fill_amounts(validated).selectExpr(*join_keys, "value AS carried"),
            join_keys,
        )
        .toArrow()
        .to_pandas()
    )
    errors = (
        masked_pdf[["estimate", "carried"]]
        .div(masked_pdf.truth, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(masked_pdf) > 500
    assert errors.estimate < 0.75 * errors.carried


def test_imputation_methods_and_understated_billings(spark):
    text = make_export(
        "2016-01-01,,10,100,5,,-1",
        "2016-02-01,,40,400,5,,-3",
        "2016-03-01,,,400,5,,",
        "2016-04-01,,20,100,NA,,-8",
        ",,20,200,5,,",
        labels="A - P,A - P,A - P,A - P,B - P",
        subtypes="DE,FR,IT,ES,SE",
    )
    validated = check_exports(make_lines_df(spark, {1: text}))
    signed_geometric_mean = -((1 * 3 * 8) ** (1 / 3))
    assert_rows_equal(
        impute_missing_amounts(validated).select(
            "record_no", "subtype", "estimate", "method"
        ),
        [
            (9, "DE", 40, "siblings"),
            (10, "IT", 5, "flat_fee"),
            (9, "SE", -3, "neighbours"),
            (11, "SE", signed_geometric_mean, "level"),
            *((record_no, "ES", None, "no_history") for record_no in range(7, 12)),
        ],
    )
    assert_rows_equal(
        understated_billings(validated),
        [
            ("DE", 90, 1, 1, 40, 40 / 130),
            ("FR", 1200, 0, 0, 0, 0),
            ("IT", 20, 1, 1, 5, 0.2),
            ("ES", 0, 5, 0, 0, None),
            ("SE", -12, 2, 2, signed_geometric_mean - 3, None),
        ],
    )


def test_spacer_rows_are_not_counted_as_missing_billings(spark):
    body = ["2016-01-01,,100", "2016-02-01,,100", ",,", ",,", "NA,a remark,N/A"]
    validated = check_exports(
        make_lines_df(spark, {1: make_export(*body, subtypes="DE,Total")})
    )
    spacers = impute_missing_amounts(validated).where("record_no > 8")
    assert_rows_equal(spacers.select("estimate", "method"), [(None, "spacer")] * 6)
    assert_rows_equal(understated_billings(validated), [("DE", 200, 0, 0, 0, 0)])


def test_level_estimate_uses_majority_sign(spark):
    amounts = ["-500,0", "-520,0", "3,40", "-510,0", ","]
    text = make_export(
        *(f"2016-0{month}-01,,{pair}" for month, pair in enumerate(amounts, 1))
    )
    result = impute_missing_amounts(check_exports(make_lines_df(spark, {1: text})))
    assert_rows_equal(
        result.select("subtype", "estimate"), [("DE", -510), ("FR", 0)], tolerance=0.1
    )
