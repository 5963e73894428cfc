"""Queries that apply corrections and loads to the master table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.plans.master import corrections, history, reissue
from crosstab_metrics.plans.report.job import publish_report
from crosstab_metrics.plans.report.publish import unpivot_report, read_report
from crosstab_metrics.sources.scratch import checkpoint, new_scratch_path
from crosstab_metrics.sources.tables import (
    billing_facts,
    export_files,
    export_lines,
    fact_corrections,
)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into a stored copy of the master table, and return that table."""
    root = new_scratch_path(spark, "master")
    corrections.create_master(root, billing_facts(spark, data_dir))
    return corrections.merge_corrections(root, fact_corrections(spark, data_dir)).read(
        "facts"
    )


def reissue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published metric before and after applying deliveries and corrections."""
    facts = billing_facts(spark, data_dir)
    destination = new_scratch_path(spark, "report")
    previous = checkpoint(
        unpivot_report(read_report(publish_report(facts, destination)))
    )
    update_tables = (
        read_table(spark, data_dir)
        for read_table in (export_lines, export_files, fact_corrections)
    )
    current = unpivot_report(
        read_report(reissue.reissue_report(facts, *update_tables, destination))
    )
    join_keys = ["section", "label", "measure"]
    return previous.withColumnRenamed("value", "previous_value").join(
        current, join_keys, "full"
    )


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of every corrected cell."""
    return history.cell_history(
        billing_facts(spark, data_dir), fact_corrections(spark, data_dir)
    )


def country_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country totals as of each year end."""
    facts = billing_facts(spark, data_dir)
    return history.country_totals_as_of(facts, fact_corrections(spark, data_dir))
