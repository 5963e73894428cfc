"""Tests for incremental jobs: results must not depend on batching, batch order or interruptions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crosstab_metrics.operators.moments import MOMENT_STATISTICS
from crosstab_metrics.plans.master import (
    corrections,
    loads,
    reissue,
    statistics,
    totals,
)
from crosstab_metrics.plans.report.results import segment_statistics
from crosstab_metrics.settings import MAX_BROADCAST_BYTES, changed_settings
from crosstab_metrics.sources import tables
from crosstab_metrics.sources.store import Store
from crosstab_metrics.sql import load_statement
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_correction,
    make_corrections_df,
    make_deliveries_df,
    make_fact,
    make_facts_df,
    make_lines_df,
    measured,
    sorts_spill_at,
    stop_before_commit,
)
from tests.samples import make_export


def test_interrupted_load_does_not_lose_or_duplicate_facts(spark, tmp_path):
    root = str(tmp_path)
    # Export 2 is corrupted on purpose, 4 has no lines and 5 is never delivered.
    texts = {
        1: make_export(",,1,2"),
        2: make_export(",,x"),
        3: make_export(",,4"),
        5: make_export(",,8"),
    }
    lines = make_lines_df(spark, texts)
    deliveries = make_deliveries_df(
        spark, [(n, 1, "a.csv", "2019-01-01") for n in (1, 2, 3, 4)]
    )

    loads.load_new_exports(root, lines, deliveries.where("export_id = 1"))
    with stop_before_commit():
        loads.load_new_exports(root, lines, deliveries)
    assert_rows_equal(Store(spark, root).read("facts").select("value"), [(1,), (2,)])

    store = loads.load_new_exports(root, lines, deliveries)
    assert_rows_equal(
        loads.get_load_status(store),
        [
            (1, "loaded", 2, 3),
            (2, "rejected", 0, 0),
            (3, "loaded", 1, 4),
            (4, "rejected", 0, 0),
        ],
    )
    assert_rows_equal(
        store.read("quarantine").select("export_id", "reasons"),
        [(2, ["bad_amounts"]), (4, ["no_body", "no_split_label"])],
    )
    assert loads.load_new_exports(root, lines, deliveries).parts(
        "facts"
    ) == store.parts("facts")


def test_only_newer_valid_delivery_replaces_file(spark, tmp_path):
    root = str(tmp_path)
    # Export 4, the newest, is corrupted on purpose.
    bodies = {1: ",,1,1", 2: ",,2,2", 3: ",,3", 4: ",,x", 5: ",,5"}
    lines = make_lines_df(spark, {n: make_export(body) for n, body in bodies.items()})
    delivery_dates = {
        1: "2019-01-01",
        2: "2019-02-01",
        3: "2019-02-01",
        4: "2019-03-01",
        5: "2019-01-01",
    }
    deliveries = make_deliveries_df(
        spark, [(n, 1 + (n == 5), "a.csv", day) for n, day in delivery_dates.items()]
    )

    def merge_exports(*export_ids):
        loads.merge_deliveries(
            root, lines, deliveries.where(F.col("export_id").isin(*export_ids))
        )

    def read_current():
        return loads.read_current_facts(Store(spark, root)).select(
            "source_id", "export_id", "value"
        )

    merge_exports(2, 5)
    with stop_before_commit():
        merge_exports(3, 4)
    assert_rows_equal(read_current(), [(1, 2, 2), (1, 2, 2), (2, 5, 5)])
    merge_exports(3, 4)
    merge_exports(1, 2)
    assert_rows_equal(read_current(), [(1, 3, 3), (2, 5, 5)])
    loads.compact_deliveries(Store(spark, root))
    assert Store(spark, root).read("facts").count() == 2
    assert_rows_equal(read_current(), [(1, 3, 3), (2, 5, 5)])


def test_merge_corrections_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    root = str(tmp_path)
    facts = tables.billing_facts(spark, awkward_dir)
    corrections_df = tables.fact_corrections(spark, awkward_dir)
    corrections.create_master(root, facts, part_by="year")
    with stop_before_commit():
        corrections.merge_corrections(root, corrections_df)
    assert_rows_equal(
        Store(spark, root).read("facts").drop("correction_id"), facts.drop("loaded_at")
    )

    for batch_filter in ("year(issued_at) > 2016", "correction_id % 2 = 0", "true"):
        store = corrections.merge_corrections(root, corrections_df.where(batch_filter))
    assert_matches_sql(
        store.read("facts"), load_statement("upsert_corrections"), awkward_dir
    )
    assert_rows_equal(
        corrections.apply_corrections(facts, corrections_df), store.read("facts")
    )
    assert corrections.merge_corrections(root, corrections_df).parts(
        "facts"
    ) == store.parts("facts")
    with pytest.raises(FileExistsError):
        corrections.create_master(root, facts)


def test_refresh_totals_applies_corrections_without_drift(spark, tmp_path):
    root = str(tmp_path)
    fact_rows = [
        make_fact(1e17),
        make_fact(5),
        make_fact(0.01, source_id=2),
        make_fact(7, None, subtype="FR"),
    ]
    facts = make_facts_df(spark, fact_rows)
    first_batch = [
        make_correction(1, 20.0, "2017-06-01"),
        make_correction(2, 3.0, "2017-01-01", subtype="IT"),
    ]
    second_batch = [
        make_correction(3, 99.0, "2017-01-01"),
        make_correction(4, float("nan"), "2017-01-01", date=None, subtype="FR"),
        make_correction(5, 4.0, "2017-01-01", subtype="IT"),
    ]
    totals.initialize_totals(root, facts)
    with stop_before_commit():
        totals.refresh_totals(root, make_corrections_df(spark, first_batch))
    for batch in (first_batch, second_batch, first_batch + second_batch):
        store = totals.refresh_totals(root, make_corrections_df(spark, batch))
    assert_rows_equal(
        totals.get_total_movements(store),
        [
            ("country", "DE", 1e17, 2, 20.01),
            ("country", "FR", 7, 0, None),
            ("country", "IT", None, 1, 4),
            ("period", "Monthly", 1e17, 3, 24.01),
        ],
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_totals_preserve_amounts_of_any_magnitude(spark, tmp_path, ansi):
    amounts = {"AT": 1e27, "BE": 4e-13, "CH": -1.7e308, "DK": 5e-324, "ES": 0.0}
    fact_rows = [
        make_fact(value, type=None, subtype=country)
        for country, value in amounts.items()
    ]
    fact_rows.append(make_fact(5, None, type=None, subtype="AT"))
    corrections_df = make_corrections_df(
        spark, [make_correction(1, 1e-3, "2017-01-01", type=None, subtype="AT")]
    )
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        totals.initialize_totals(str(tmp_path), make_facts_df(spark, fact_rows))
        movements = totals.get_total_movements(
            totals.refresh_totals(str(tmp_path), corrections_df)
        ).collect()
    assert {row.label: row.billings_before for row in movements} == amounts
    assert {row.label: row.billings for row in movements} == amounts | {"AT": 5.001}


def test_single_correction_reads_and_rewrites_one_partition(spark, tmp_path):
    days = ("2016-01-01", "2016-04-01")
    facts = make_facts_df(
        spark, [make_fact(1, day, source_id=n) for n in range(2000) for day in days]
    )
    corrections_df = make_corrections_df(spark, [make_correction(1, 9.0, "2017-01-01")])
    partitions_before = corrections.create_master(
        str(tmp_path / "master"), facts, buckets=8
    ).parts("facts")
    totals.initialize_totals(str(tmp_path / "totals"), facts, buckets=8)
    with measured(spark) as merge_metrics:
        partitions_after = corrections.merge_corrections(
            str(tmp_path / "master"), corrections_df
        ).parts("facts")
    with measured(spark) as refresh_metrics:
        store = totals.refresh_totals(str(tmp_path / "totals"), corrections_df)
    assert (
        len(partitions_before) == 16
        and len(partitions_after.items() - partitions_before.items()) == 1
    )
    assert 0 < merge_metrics["read"] < 400 and 0 < refresh_metrics["read"] < 400
    assert_rows_equal(store.read("totals").select("billings"), [(4008,), (4008,)])


def test_unchanged_facts_are_not_shuffled_when_corrections_exceed_broadcast_limit(
    spark, tmp_path
):
    facts = make_facts_df(spark, [make_fact(1, source_id=n) for n in range(20_000)])
    correction_rows = [
        make_correction(n, 2.0, "2017-01-01", source_id=n)
        for n in range(0, 20_000, 100)
    ]
    corrections.create_master(str(tmp_path), facts)
    overrides = {
        MAX_BROADCAST_BYTES.key: 1000,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, overrides), measured(spark) as metrics:
        store = corrections.merge_corrections(
            str(tmp_path), make_corrections_df(spark, correction_rows)
        )
    assert metrics["shuffled"] < 4000
    assert_rows_equal(
        store.read("facts").groupBy("value").count(), [(1, 19_800), (2, 200)]
    )


@pytest.mark.parametrize(("open_files", "shuffles"), [(3, 0), (2, 1)])
def test_master_table_is_written_and_merged_without_sorting(
    spark, tmp_path, open_files, shuffles
):
    days = ("2016-01-01", "2016-04-01", None)
    fact_rows = [
        make_fact(1, day, source_id=n // 2) for n in range(2000) for day in days
    ]
    correction_rows = [
        make_correction(n, 2.0, "2017-01-01", date=day) for n, day in enumerate(days)
    ] * 2
    overrides = {
        "spark.crosstab.maxOpenFiles": open_files,
        "spark.sql.files.minPartitionNum": len(days),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with changed_settings(spark, overrides), sorts_spill_at(spark, 500), measured(
        spark
    ) as metrics:
        corrections.create_master(
            str(tmp_path), make_facts_df(spark, fact_rows).coalesce(1)
        )
        store = corrections.merge_corrections(
            str(tmp_path), make_corrections_df(spark, correction_rows)
        )
    unchanged_rows = [(*row[:7], None) for row in fact_rows if row[0] != 1]
    assert_rows_equal(
        store.read("facts"),
        unchanged_rows + [(*row[1:8], row[0]) for row in correction_rows[:3]],
    )
    assert metrics["spilled"] == 0
    assert metrics["shuffled"] // len(fact_rows) == shuffles


@pytest.fixture(params=[2**25, 64, 1], ids=["broadcast", "sifted", "shuffled"])
def any_join(request, spark):
    with changed_settings(spark, {MAX_BROADCAST_BYTES.key: request.param}):
        yield


def test_reissue_report_computes_facts_once(spark, tmp_path, any_join):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    facts = make_facts_df(spark, [make_fact(1, source_id=n) for n in range(100)])
    correction_rows = [
        make_correction(n, 2.0, "2017-01-01", source_id=n) for n in range(10)
    ]
    store = reissue.reissue_report(
        facts.mapInArrow(count_rows, facts.schema),
        make_lines_df(spark, {1: make_export("2016-02-01,,1000,7")}),
        make_deliveries_df(spark, [(1, 1, "a.csv", "2019-01-01")]),
        make_corrections_df(spark, correction_rows),
        str(tmp_path / "report"),
    )
    assert_rows_equal(
        store.read("countries").drop("Display"), [("DE", 1110), ("FR", 7)]
    )
    assert rows_computed.value == 100


def test_apply_corrections_handles_null_keys_duplicates_and_empty_tables(
    spark, any_join
):
    null_keys = dict.fromkeys(("date", "segment", "period", "type", "subtype"))
    unchanged_rows = [
        make_fact(3, source_id=2, **null_keys),
        make_fact(4, subtype=""),
        make_fact(4, subtype=""),
    ]
    matched_rows = [
        make_fact(1, **null_keys),
        make_fact(1, **null_keys),
        make_fact(2),
        make_fact(2, subtype=None),
    ]
    correction_rows = [
        make_correction(1, 9.0, "2017-01-01", **null_keys),
        make_correction(1, 9.0, "2017-01-01", **null_keys),
        make_correction(2, None, "2017-01-01"),
        make_correction(3, float("nan"), "2017-01-01", subtype=None),
    ]
    upserted_rows = [(*make_fact(9, **null_keys)[:7], 1)]

    def correct_facts(facts):
        return corrections.apply_corrections(
            make_facts_df(spark, facts), make_corrections_df(spark, correction_rows)
        )

    assert_rows_equal(
        correct_facts(unchanged_rows + matched_rows),
        [(*row[:7], None) for row in unchanged_rows] + upserted_rows,
    )
    assert_rows_equal(correct_facts(matched_rows), upserted_rows)
    assert_rows_equal(correct_facts([]), upserted_rows)


def test_statistics_include_new_facts_for_existing_quarter_and_skip_replayed_batches(
    spark, tmp_path
):
    batches = {
        "a": make_fact(1, loaded_at="2016-01-05"),
        "b": make_fact(100, loaded_at="2016-03-05"),
    }
    for batch_id in "abab":
        store = statistics.add_batch(
            str(tmp_path), batch_id, make_facts_df(spark, [batches[batch_id]])
        )
    assert_rows_equal(
        statistics.read_quarterly_snapshots(store).select("count", "mean", "var"),
        [(2, 50.5, 4900.5)],
    )


def test_statistics_apply_each_batch_exactly_once_in_any_order(
    spark, awkward_dir, tmp_path
):
    facts = tables.billing_facts(spark, awkward_dir)
    late = "year(loaded_at) > 2015"
    early = "year(loaded_at) <= 2015"
    for batch_filter in (
        late,
        f"{early} AND source_id = 1",
        late,
        f"{early} AND source_id != 1",
    ):
        store = statistics.add_batch(
            str(tmp_path), batch_filter, facts.where(batch_filter)
        )
    snapshots_by_segment = (
        statistics.read_quarterly_snapshots(store)
        .where("load_quarter < '2017-01-01'")
        .groupBy("segment")
    )
    full_recompute = segment_statistics(facts.where("year(loaded_at) < 2017"))
    assert_rows_equal(
        snapshots_by_segment.agg(
            *(F.max_by(name, "load_quarter") for name in MOMENT_STATISTICS)
        ),
        full_recompute.select("segment", *MOMENT_STATISTICS),
    )
