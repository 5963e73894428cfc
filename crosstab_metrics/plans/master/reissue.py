"""Rebuild and republish the report from the master table, deliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosstab_metrics.columns import CELL_KEYS, LABEL_COLUMNS
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.exports.validation import (
    check_exports,
    get_rejected_exports,
)
from crosstab_metrics.plans.master.corrections import apply_corrections
from crosstab_metrics.plans.master.loads import (
    get_accepted_deliveries,
    get_latest_deliveries,
)
from crosstab_metrics.plans.report.job import publish_report
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.publication import Published
from crosstab_metrics.sources.scratch import temporary_spools


@temporary_spools()
def reissue_report(
    facts: DataFrame,
    lines: DataFrame,
    delivered: DataFrame,
    corrections: DataFrame,
    destination: str,
    *,
    file_format: str = "parquet",
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
) -> Published:
    """Overwrite the report at ``destination`` with an up-to-date version.

    The report covers ``facts`` and each file's latest accepted delivery, with ``corrections``
    applied to both. The ``rejected`` output lists invalid deliveries and their rejection reasons.
    """
    checked_exports = check_exports(lines, layout).join(delivered.select("export_id"))
    current_exports = checked_exports.join(
        get_latest_deliveries(get_accepted_deliveries(checked_exports, delivered))
    )
    new_facts = build_facts(current_exports, "source_id").select(*CELL_KEYS, "value")
    corrected_facts = apply_corrections(
        facts.select(*CELL_KEYS, "value").union(new_facts), corrections
    )
    return publish_report(
        corrected_facts.select("date", *LABEL_COLUMNS, "value"),
        destination,
        file_format=file_format,
        rules=rules,
        rejected=get_rejected_exports(checked_exports, delivered),
    )
