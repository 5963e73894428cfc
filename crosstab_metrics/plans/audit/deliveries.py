"""Detect duplicate exports and changes between successive deliveries of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import FILE_KEYS, LABEL_COLUMNS
from crosstab_metrics.functions.money import amounts_differ, safe_ratio
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.operators.ordered import OrderedScan
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.records import Exports
from crosstab_metrics.plans.exports.series import series_catalog
from crosstab_metrics.plans.report.results import compute_country_totals
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.scratch import checkpoint

_ARRIVAL_ORDER = ["received_at", "export_id"]
# Identify the pair of deliveries being compared and which side a row comes from.
_PAIR_COLUMNS = ["later_id", "previous_export_id", "is_later"]


def find_duplicate_exports(exports: Exports, deliveries: DataFrame) -> DataFrame:
    """Find deliveries that duplicate an earlier one's content, ignoring file name and preamble.

    Each row references the earliest matching delivery. The ``copies`` count includes that original.
    """
    fingerprints = checkpoint(
        compute_fingerprints(exports).join(
            deliveries.select(*_ARRIVAL_ORDER), "export_id"
        )
    )
    content_keys = ["fingerprint", "lines"]
    content_groups = fingerprints.groupBy(*content_keys).agg(
        F.min_by("export_id", F.struct(*_ARRIVAL_ORDER)).alias("original_export_id"),
        F.count("*").alias("copies"),
    )
    duplicates = Lookup(content_groups.where("copies > 1"), content_keys).join(
        fingerprints
    )
    return duplicates.where("export_id != original_export_id").select(
        "export_id", "original_export_id", "copies", "lines"
    )


def compute_fingerprints(exports: Exports) -> DataFrame:
    """Compute a 240-bit ``fingerprint`` and record count per export, excluding the preamble.

    Each record is hashed together with its position and the hashes are combined with XOR.
    The result is order-sensitive but still allows partial aggregation of exports of any length.
    """
    records = exports.records().where(
        F.col("record_no") >= exports.layout.preamble_records
    )
    hashed = records.withColumn(
        "digest", F.sha2(F.concat_ws(":", "record_no", "line"), 256)
    )
    digest_parts = (
        F.conv(F.substring("digest", pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31, 46)
    )
    return hashed.groupBy("export_id").agg(
        F.concat_ws("-", *(F.hex(F.bit_xor(part)) for part in digest_parts)).alias(
            "fingerprint"
        ),
        F.count("*").alias("lines"),
    )


def header_drift(checked_exports: Exports, deliveries: DataFrame) -> DataFrame:
    """Find series whose column count differs from the file's previous accepted delivery."""
    catalog = series_catalog(
        checked_exports.join(_pair_successive_deliveries(checked_exports, deliveries)),
        *_PAIR_COLUMNS,
    )
    column_counts = catalog.groupBy(
        "later_id", "previous_export_id", *LABEL_COLUMNS
    ).agg(
        F.count_if(~F.col("is_later")).alias("columns_before"),
        F.count_if("is_later").alias("columns_after"),
    )
    drifted_series = column_counts.where("columns_before != columns_after")
    return drifted_series.withColumnRenamed("later_id", "export_id")


def restated_cells(checked_exports: Exports, deliveries: DataFrame) -> DataFrame:
    """Find amounts added, removed or changed since the file's previous accepted delivery.

    Amounts with the same date and labels are summed first. Both deliveries are compared in a
    single aggregation, which avoids a fact-to-fact join.
    """
    facts = build_facts(
        checked_exports.join(_pair_successive_deliveries(checked_exports, deliveries)),
        *_PAIR_COLUMNS,
    )
    cell_totals = facts.groupBy(
        "later_id", "previous_export_id", "date", *LABEL_COLUMNS
    ).agg(
        F.sum(F.when(~F.col("is_later"), F.col("value"))).alias("old_value"),
        F.sum(F.when(F.col("is_later"), F.col("value"))).alias("new_value"),
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(amounts_differ(old_value, new_value), "changed")
    )
    return cell_totals.where(change_type.isNotNull()).select(
        F.col("later_id").alias("export_id"),
        "previous_export_id",
        "date",
        *LABEL_COLUMNS,
        change_type.alias("change"),
        old_value,
        new_value,
    )


def overstated_billings(
    checked_exports: Exports, deliveries: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute how much of each country's total comes from superseded deliveries.

    A report over a folder includes every accepted export, so it double-counts redelivered files.
    """
    superseded = _pair_successive_deliveries(checked_exports, deliveries).where(
        "NOT is_later"
    )
    headers = checked_exports.headers().join(superseded, "export_id", "left")
    flagged_exports = checked_exports.join(
        headers.select("export_id", F.isnotnull("later_id").alias("superseded"))
    )
    totals = compute_country_totals(
        build_facts(flagged_exports, "superseded"), "superseded", rules=rules
    )
    country_totals = totals.groupBy("country").agg(
        F.sum("billings").alias("billings"),
        F.expr("sum(IF(superseded, facts, 0)) AS superseded_facts"),
        F.expr("sum(IF(superseded, billings, 0)) AS superseded_billings"),
    )
    share = safe_ratio(F.col("superseded_billings"), F.col("billings"))
    return country_totals.withColumn("superseded_share", share)


def _pair_successive_deliveries(
    checked_exports: Exports, deliveries: DataFrame
) -> DataFrame:
    """Pair successive accepted deliveries, returning one row per side with ``_PAIR_COLUMNS``."""
    accepted_deliveries = deliveries.join(
        checked_exports.where("accepted").headers(), "export_id", "left_semi"
    )
    scan = OrderedScan(
        FILE_KEYS, _ARRIVAL_ORDER, previous={"previous_export_id": "export_id"}
    )
    pairs = scan.apply(accepted_deliveries).where("previous_export_id IS NOT NULL")
    return pairs.selectExpr("export_id AS later_id", "previous_export_id").selectExpr(
        "*",
        "stack(2, later_id, true, previous_export_id, false) AS (export_id, is_later)",
    )
