"""Version history of corrected cells and point-in-time totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.columns import CELL_KEYS
from crosstab_metrics.operators.joins import Lookup, null_safe_join
from crosstab_metrics.operators.ordered import OrderedScan
from crosstab_metrics.plans.master.corrections import (
    corrected_value,
    latest_corrections,
)
from crosstab_metrics.plans.report.results import sum_subtotals, count_and_sum
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import checkpoint


def cell_history(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each corrected cell, with its validity interval and previous value.

    The first version's previous value is the sum of the cell's facts, or null if it had none.
    """
    deduplicated = corrections.withColumn("value", corrected_value()).distinct()
    scan = OrderedScan(
        CELL_KEYS,
        ["issued_at", "correction_id"],
        number="version",
        previous={"replaced": "stated"},
        following={"valid_to": "issued_at"},
    )
    # Wrap the value in a non-null struct so the scan does not skip deletes (null values).
    versions = scan.apply(deduplicated.withColumn("stated", F.struct("value")))

    corrected_keys = Lookup(corrections.select(*CELL_KEYS).distinct(), CELL_KEYS)
    matched_facts = corrected_keys.matching(facts.select(*CELL_KEYS, "value"))
    original_values = matched_facts.groupBy(*CELL_KEYS).agg(
        F.sum("value").alias("original"), F.expr("1L AS version")
    )
    return null_safe_join(
        versions, original_values, [*CELL_KEYS, "version"], "left"
    ).select(
        "correction_id",
        *CELL_KEYS,
        F.col("version").cast("int"),
        F.coalesce("replaced.value", "original").alias("previous_value"),
        "value",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
    )


def country_totals_as_of(
    facts: DataFrame, corrections: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute country totals as of the end of each year that had a load or correction.

    Each amount is valid from its start year until the year a correction supersedes it. Amounts
    are pre-aggregated by that interval, which avoids exploding individual facts by year or
    applying the country filter to them. At most, the facts of corrected cells are shuffled.
    """
    country_corrections = corrections.where(rules.is_country()).withColumn(
        "since", F.year("issued_at")
    )
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("since")
    yearly_corrections = latest_corrections(country_corrections, "since").withColumn(
        "until", F.lead("since").over(cell_window)
    )
    first_correction_years = Lookup(
        country_corrections.groupBy(*CELL_KEYS).agg(F.min("since").alias("until")),
        CELL_KEYS,
    )
    loaded_facts = facts.selectExpr(*CELL_KEYS, "value", "year(loaded_at) AS since")

    interval_keys = ["subtype", "since", "until"]
    original_amounts = first_correction_years.attached_to(loaded_facts).select(
        *interval_keys, "value"
    )
    corrected_amounts = yearly_corrections.where("value IS NOT NULL").select(
        *interval_keys, "value"
    )
    interval_totals = checkpoint(
        original_amounts.union(corrected_amounts)
        .groupBy(*interval_keys)
        .agg(*count_and_sum())
    )

    years = (
        interval_totals.select("since")
        .union(corrections.select(F.year("issued_at")))
        .distinct()
    )
    return (
        interval_totals.where(rules.is_country())
        .withColumn("years", years.agg(F.collect_list("since")).scalar())
        .withColumn("as_of_year", F.explode("years"))
        .where("as_of_year >= since AND (until IS NULL OR as_of_year < until)")
        .groupBy("as_of_year", F.col("subtype").alias("country"))
        .agg(*sum_subtotals())
    )
