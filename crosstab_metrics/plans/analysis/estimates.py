"""Single-pass, sketch-based estimates for cases where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.functions.dates import truncate_date
from crosstab_metrics.operators.joins import key_hash
from crosstab_metrics.operators.quantiles import QUARTILES
from crosstab_metrics.plans.report.results import drop_null_segments
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.store import Store

# A KLL sketch of this size retains about 2,000 values (16 kB) and has a rank error below 0.5%.
_KLL_SIZE = 640
# A theta sketch is exact up to 2**14 distinct values; above that, its standard error is 0.8%.
_THETA_LG_NOM_ENTRIES = 14


def segment_quartiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each segment's exact count, min and max, and its quartiles within ``rank_error``."""
    # Request four times the accuracy to allow for the discrete step between adjacent ranks.
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), int(4 / rank_error)
    )
    grouped = drop_null_segments(facts).groupBy("segment")
    return grouped.agg(
        F.count("*").alias("count"),
        F.min("value").alias("min"),
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("value").alias("max"),
    )


def write_monthly_sketches(facts: DataFrame, output_path: str) -> Store:
    """Write a mergeable KLL sketch of amounts per segment and month to the ``sketches`` table."""
    dated_facts = drop_null_segments(facts).where("date IS NOT NULL")
    sketches = dated_facts.groupBy(
        "segment", truncate_date(F.col("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("count"),
        F.kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
    )
    store = Store(facts.sparkSession, output_path)
    store.replace("sketches", sketches)
    store.commit()
    return store


def roll_up_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches into yearly and all-time quartiles per segment. All-time rows have a null year."""
    with_year = sketches.withColumn("year", F.year("month"))
    merged = with_year.groupingSets(
        [("segment", "year"), ("segment",)], "segment", "year"
    ).agg(
        F.sum("count").alias("count"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quartiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in QUARTILES.items()
    }
    return merged.withColumns(quartiles).drop("sketch")


def estimate_country_distinct_counts(
    facts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Estimate the number of distinct sources and series per country and year.

    Theta sketches depend only on the set of values, so row order and duplicates have no effect.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _THETA_LG_NOM_ENTRIES))

    country_facts = facts.where(F.col("date").isNotNull() & rules.is_country())
    return country_facts.groupBy(
        F.col("subtype").alias("country"), F.year("date").alias("year")
    ).agg(
        F.count("*").alias("facts"),
        estimate_distinct(F.col("source_id")).alias("sources"),
        estimate_distinct(key_hash(SERIES_KEYS)).alias("series"),
    )
