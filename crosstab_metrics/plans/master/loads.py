"""Incrementally load delivered exports into a stored master table.

Each store has the tables ``facts``, ``ledger`` (all processed exports) and ``quarantine``
(rejected exports with their reasons). All are committed together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import EXPORT_FACT_COLUMNS, FILE_KEYS, LABEL_COLUMNS
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.plans.exports.facts import build_facts
from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.exports.records import Exports
from crosstab_metrics.plans.exports.validation import check_exports, verdicts
from crosstab_metrics.plans.report.results import count_and_sum
from crosstab_metrics.sources.scratch import materialize, temporary_spools
from crosstab_metrics.sources.store import Store


def load_new_exports(
    root: str, lines: DataFrame, delivered: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> Store:
    """Append the facts of the ``delivered`` exports that are not yet in the ledger."""
    store = stage_new_exports(root, lines, delivered, layout)
    store.commit()
    return store


def stage_new_exports(
    root: str, lines: DataFrame, delivered: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> Store:
    """Stage the same load as ``load_new_exports`` without committing, so it can be inspected."""
    store = Store(lines.sparkSession, root)
    _ingest_new_deliveries(
        store,
        lines,
        delivered,
        layout,
        lambda new_exports: store.append("facts", build_facts(new_exports)),
    )
    return store


def get_load_status(store: Store) -> DataFrame:
    """Return the ``status``, stored fact count and total billings of each export in the ledger."""
    export_totals = store.read("facts").groupBy("export_id").agg(*count_and_sum())
    status = F.when(F.col("accepted"), "loaded").otherwise("rejected")
    ledger = store.read("ledger").select("export_id", status.alias("status"))
    return ledger.join(export_totals, "export_id", "left").fillna(
        {"facts": 0, "billings": 0.0}
    )


def summarize_loaded_series(store: Store) -> DataFrame:
    """Aggregate the stored facts by export and labels, including the first and last date."""
    date_bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    return (
        store.read("facts")
        .groupBy("export_id", *LABEL_COLUMNS)
        .agg(*count_and_sum(), *date_bounds)
    )


def merge_deliveries(
    root: str, lines: DataFrame, delivered: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> Store:
    """Merge each file's latest accepted delivery into a master table.

    The small ``current`` table maps each file to its active export. Updating that row switches all
    of the file's facts atomically, so a merge only appends new facts and never rewrites old ones.
    Read the result with ``read_current_facts``.
    """
    store = Store(lines.sparkSession, root)

    def merge(new_exports: Exports) -> None:
        candidates = get_accepted_deliveries(new_exports, delivered)
        if "current" in store:
            candidates = candidates.unionByName(store.read("current"))
        store.replace("current", get_latest_deliveries(candidates))
        store.append(
            "facts", build_facts(new_exports.join(store.read("current")), *FILE_KEYS)
        )

    _ingest_new_deliveries(store, lines, delivered, layout, merge)
    store.commit()
    return store


def get_accepted_deliveries(
    checked_exports: Exports, delivered: DataFrame
) -> DataFrame:
    """Return the file keys, ``received_at`` and ``export_id`` of each valid delivery."""
    accepted = checked_exports.where("accepted").headers()
    return delivered.select(*FILE_KEYS, "received_at", "export_id").join(
        accepted, "export_id", "semi"
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each file's most recently received delivery, breaking ties by highest export id."""
    latest = F.max(F.struct("received_at", "export_id")).alias("latest")
    return deliveries.groupBy(*FILE_KEYS).agg(latest).select(*FILE_KEYS, "latest.*")


def read_current_facts(store: Store) -> DataFrame:
    """Read the facts of each file's current export, as maintained by ``merge_deliveries``."""
    current_ids = Lookup(store.read("current").select("export_id"), ["export_id"])
    return current_ids.join(store.read("facts"), "left_semi").select(
        *FILE_KEYS, *EXPORT_FACT_COLUMNS
    )


def compact_deliveries(store: Store) -> None:
    """Rewrite the facts without superseded deliveries. Run this when they start to slow reads."""
    store.replace("facts", read_current_facts(store))
    store.commit()


@temporary_spools()
def _ingest_new_deliveries(
    store: Store,
    lines: DataFrame,
    delivered: DataFrame,
    layout: Layout,
    load: Callable[[Exports], object],
) -> None:
    """Validate deliveries not yet in the ledger, record the results and call ``load`` on them."""
    unprocessed_ids = delivered.select("export_id").distinct()
    has_ledger = "ledger" in store
    if has_ledger:
        ledger = store.read(
            "ledger", store.parts_spanning("ledger", delivered.select("export_id"))
        )
        unprocessed_ids = unprocessed_ids.join(ledger, "export_id", "left_anti")
    new_ids = Lookup(
        unprocessed_ids,
        ["export_id"],
        first=F.min("export_id"),
        last=F.max("export_id"),
    )
    if new_ids.is_empty and has_ledger:
        return
    # The id range filter lets the scan skip most of an archive. The lines are read three times,
    # so materialize them if selecting them requires a shuffle.
    in_range = F.col("export_id").between(
        new_ids.measures["first"], new_ids.measures["last"]
    )
    new_lines = new_ids.join(lines.where(in_range), "left_semi")
    checked_exports = check_exports(
        new_lines if new_ids.is_small else materialize(new_lines, "lines"), layout
    )

    def write_validation_results() -> None:
        results = verdicts(checked_exports, new_ids.table)
        store.append("quarantine", results.where("NOT accepted").drop("accepted"))
        store.append("ledger", results, key="export_id")

    run_concurrently(
        store.spark, lambda: load(checked_exports), write_validation_results
    )
