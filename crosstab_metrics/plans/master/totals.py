"""Incrementally maintained report totals, with an update cost that depends only on the batch.

Each batch subtracts the previous amount of every corrected cell and adds the new one. Original
amounts come from the ``counted`` table, pruned to the partitions that the batch affects.

The ``sums`` table stores one decimal sum per label and order of magnitude. This makes subtraction
exact for any finite amount, so rounding error does not accumulate across batches.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import CELL_KEYS
from crosstab_metrics.operators.concurrency import run_concurrently
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.plans.master.corrections import (
    cell_partition,
    configure_partitioning,
    find_newer_corrections,
    upsert_correction_records,
)
from crosstab_metrics.plans.report.results import explode_by_section
from crosstab_metrics.plans.report.rules import STANDARD_RULES, Rules
from crosstab_metrics.sources.store import PARTITION_COLUMN, Store

# Each amount is stored as a multiple (1 to 2**16) of a power of two. The decimal type preserves
# every digit of that multiple and can sum 10**15 of them without overflow.
_BITS_PER_MAGNITUDE = 16
_MIN_EXPONENT = -1072
_MULTIPLE_TYPE = "decimal(38, 18)"


def initialize_totals(
    root: str,
    facts: DataFrame,
    rules: Rules = STANDARD_RULES,
    buckets: int | None = None,
) -> Store:
    """Write the ``totals`` of ``facts``, partitioned by section, and snapshot them as ``opening``.

    See ``create_master`` for ``buckets``.
    """
    store = Store(facts.sparkSession, root)
    if "totals" in store:
        raise FileExistsError(f"{root} already holds totals")
    store.properties["rules"] = asdict(rules)
    configure_partitioning(store, facts, "quarter", buckets)
    eligible_facts = facts.where(rules.counts_for_a_total()).select(*CELL_KEYS, "value")
    store.replace_parts(
        "counted",
        eligible_facts.withColumn(PARTITION_COLUMN, cell_partition(store)),
        [],
    )
    _write_totals(store, _build_deltas(store.read("counted"), +1, rules))
    store.replace("opening", store.read("totals"))
    store.commit()
    return store


def refresh_totals(root: str, corrections: DataFrame) -> Store:
    """Apply a batch of corrections to the totals created by ``initialize_totals``.

    Only corrections that supersede the stored ones are applied, so replaying a batch is idempotent.
    """
    store = Store(corrections.sparkSession, root)
    sums = store.read("sums")
    rules = Rules(**store.properties["rules"])
    updates = find_newer_corrections(
        store, corrections.where(rules.counts_for_a_total())
    )
    first_update_keys = Lookup(
        updates.where("replaced IS NULL").select(*CELL_KEYS),
        CELL_KEYS,
        parts=F.collect_set(cell_partition(store)),
    )
    original_amounts = first_update_keys.matching(
        store.read("counted", first_update_keys.measures["parts"])
    )
    previous_amounts = original_amounts.union(
        updates.select(*CELL_KEYS, "replaced.value")
    )
    entries = sums.union(_build_deltas(previous_amounts, -1, rules)).union(
        _build_deltas(updates, +1, rules)
    )
    run_concurrently(
        store.spark,
        lambda: _write_totals(store, entries),
        lambda: upsert_correction_records(store, updates),
    )
    store.commit()
    return store


def get_total_movements(store: Store) -> DataFrame:
    """Return each label's opening and current total. ``billings`` is null if no facts remain."""
    opening = store.read("opening").selectExpr(
        "section", "label", "billings AS billings_before"
    )
    return opening.join(store.read("totals"), ["section", "label"], "full").fillna(
        {"facts": 0}
    )


def _build_deltas(facts: DataFrame, sign: int, rules: Rules) -> DataFrame:
    """Build delta rows for ``sums``. A positive ``sign`` adds amounts; a negative one subtracts."""
    magnitude = F.floor(F.log2(F.abs("value")) / _BITS_PER_MAGNITUDE)
    unit = F.pow(2.0, F.greatest(magnitude * _BITS_PER_MAGNITUDE, F.lit(_MIN_EXPONENT)))
    return explode_by_section(facts.where("value IS NOT NULL"), rules).select(
        "section",
        "label",
        unit.alias("unit"),
        F.lit(sign).cast("long").alias("facts"),
        (sign * F.col("value") / unit).cast(_MULTIPLE_TYPE).alias("units"),
    )


def _write_totals(store: Store, entries: DataFrame) -> None:
    fact_count = F.sum("facts").alias("facts")
    sums = entries.groupBy("section", "label", "unit").agg(
        fact_count, F.sum("units").alias("units")
    )
    store.replace("sums", sums.where("facts > 0"))
    billings = F.sum(F.col("units").cast("double") * F.col("unit")).alias("billings")
    totals = store.read("sums").groupBy("section", "label").agg(fact_count, billings)
    store.replace_parts(
        "totals",
        totals.withColumn(PARTITION_COLUMN, F.col("section")),
        store.parts("totals"),
    )
