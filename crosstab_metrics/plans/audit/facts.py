"""Data-quality checks on the master table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import CELL_KEYS, LABEL_COLUMNS, SERIES_KEYS
from crosstab_metrics.functions.binding import let
from crosstab_metrics.functions.dates import month_index_to_date
from crosstab_metrics.functions.labels import fold_label
from crosstab_metrics.functions.money import amounts_differ
from crosstab_metrics.operators.groups import aggregate_sparse_groups
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.monthly import monthly_series
from crosstab_metrics.plans.report.results import sum_subtotals, count_and_sum
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import checkpoint


def report_coverage(facts: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count the facts that each report section includes, and those it excludes by reason."""
    period_exclusion = (
        F.when(F.isnull("type"), "no_type")
        .when(~rules.is_market(), "not_market")
        .when(F.isnull("date"), "no_date")
        .when(~rules.is_recent(), "before_cutoff")
        .when(F.isnull("period"), "no_period")
    )
    segment_exclusion = F.when(F.isnull("segment"), "no_segment")
    country_exclusion = F.when(F.isnull("subtype"), "no_subtype").when(
        ~rules.is_country(), "not_country"
    )
    subtotals = facts.groupBy(
        "subtype", period_exclusion.alias("period"), segment_exclusion.alias("segment")
    ).agg(*count_and_sum())
    outcomes = subtotals.withColumn("country", country_exclusion).unpivot(
        ["facts", "billings"], ["country", "period", "segment"], "section", "outcome"
    )
    return (
        outcomes.fillna({"outcome": "counted"})
        .groupBy("section", "outcome")
        .agg(*sum_subtotals())
    )


def find_unreconciled_subtotals(
    facts: DataFrame, total_label: str = "Total"
) -> DataFrame:
    """Find source subtotals that differ from the sum of their detail facts by a cent or more."""
    is_total = F.col("subtype").eqNullSafe(total_label)
    value = F.col("value")
    totals = facts.groupBy("source_id", "date", "segment", "period", "type").agg(
        F.sum(F.when(is_total, value)).alias("stated"),
        F.sum(F.when(is_total, 0.0).otherwise(value)).alias("detail"),
        F.count_if(~is_total).alias("detail_facts"),
    )
    return totals.where(amounts_differ(F.col("stated"), F.col("detail")))


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Find dated cells with multiple facts.

    One distinct value indicates a duplicate load; more than one indicates a conflict.

    A single aggregation resolves most cells: with two facts, or all values equal, min and max
    determine the distinct count. Only the remaining cells need the costlier ``count_distinct``.
    """
    dated_facts = facts.where("date IS NOT NULL")
    distinct_columns = {"distinct_values": "value", "loads": "loaded_at"}

    def build_aggregates(count_distinct: Callable[[str], Column]) -> tuple[Column, ...]:
        return (
            F.count("*").alias("facts"),
            *(
                count_distinct(column).cast("long").alias(name)
                for name, column in distinct_columns.items()
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    def infer_distinct_count(column: str) -> Column:
        return F.when(F.min(column) == F.max(column), 1).when(F.count("*") == 2, 2)

    cell_stats = aggregate_sparse_groups(
        dated_facts, CELL_KEYS, *build_aggregates(infer_distinct_count)
    )
    duplicates = checkpoint(cell_stats.where("facts > 1"))
    is_resolved = F.expr("distinct_values + loads IS NOT NULL")
    unresolved_keys = Lookup(
        duplicates.where(~is_resolved).select(*CELL_KEYS), CELL_KEYS
    )
    if unresolved_keys.is_empty:
        return duplicates
    recounted = (
        unresolved_keys.matching(dated_facts)
        .groupBy(*CELL_KEYS)
        .agg(*build_aggregates(F.count_distinct))
    )
    return duplicates.where(is_resolved).union(recounted)


def label_variants(facts: DataFrame) -> DataFrame:
    """Find labels that differ only in case or whitespace, with their most frequent spelling."""
    combination_counts = facts.groupBy(*LABEL_COLUMNS).count()
    label_counts = checkpoint(
        combination_counts.unpivot("count", list(LABEL_COLUMNS), "field", "label")
        .where("label IS NOT NULL")
        .groupBy("field", "label")
        .agg(F.sum("count").alias("facts"))
        .withColumn("folded", fold_label(F.col("label")))
    )
    group_keys = ["field", "folded"]
    label_groups = label_counts.groupBy(*group_keys).agg(
        F.min_by("label", F.struct(-F.col("facts"), "label")).alias("preferred"),
        F.count("*").alias("spellings"),
    )
    variants = Lookup(label_groups.where("spellings > 1"), group_keys).join(
        label_counts
    )
    return variants.select("field", "label", "facts", "preferred")


def series_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing months between the reported months of each series."""

    def zip_with_next(months: Column) -> Column:
        return F.arrays_zip(months, F.slice(months, 2, F.size(months)))

    month_pairs = let(F.col("months.month"), zip_with_next)
    intervals = monthly_series(facts).select(
        *SERIES_KEYS, F.inline(month_pairs).alias("before", "after")
    )
    prev_month = F.col("before")
    next_month = F.col("after")
    return intervals.where(next_month - prev_month > 1).select(
        *SERIES_KEYS,
        month_index_to_date(prev_month + 1).alias("first_month"),
        month_index_to_date(next_month - 1).alias("last_month"),
        (next_month - prev_month - 1).alias("months"),
    )
