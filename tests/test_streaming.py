"""Tests that streaming jobs match batch results after failing around a commit and restarting."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crosstab_metrics.operators.moments import MOMENT_STATISTICS
from crosstab_metrics.plans.report.results import segment_statistics
from crosstab_metrics.settings import changed_settings
from crosstab_metrics.sources import tables
from crosstab_metrics.sources.csv_files import by_number
from crosstab_metrics.sources.scratch import get_scratch_root
from crosstab_metrics.sources.store import Store
from crosstab_metrics.sql import load_statement
from crosstab_metrics.streaming import facts as streams
from crosstab_metrics.streaming.batches import read_table_stream
from crosstab_metrics.streaming.corrections import stream_latest_corrections
from crosstab_metrics.streaming.exports import stream_exports
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_fact,
    make_facts_df,
    measured,
    stop_before_commit,
    write_files,
)
from tests.samples import GOLDEN_EXPORT, make_export


def run_with_restarts(start_query) -> None:
    """Fail a streaming query just before a commit, then just after one, then run it to completion."""
    original_commit = Store.commit

    def commit_then_fail(store: Store) -> None:
        original_commit(store)
        raise RuntimeError("stopped by the test")

    with stop_before_commit():
        start_query().awaitTermination()
    with patch.object(Store, "commit", commit_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def run_streaming_job(job, first_df, second_df, tmp_path) -> Store:
    spark = first_df.sparkSession
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def start_query():
        return job(
            read_table_stream(
                spark, input_dir, first_df.schema.toDDL(), files_per_batch=1
            ),
            output_dir,
        )

    first_df.coalesce(1).write.parquet(input_dir)
    start_query().awaitTermination()
    second_df.coalesce(1).write.mode("append").parquet(input_dir)
    run_with_restarts(start_query)
    return Store(spark, output_dir)


def split_by_hash(df):
    return df.where(F.hash("*") > 0), df.where(F.hash("*") <= 0)


def test_exports_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def start_query():
        return stream_exports(spark, str(input_dir), output_dir, identify=by_number)

    # Export 2 is corrupted on purpose.
    write_files(input_dir, {"1.csv": GOLDEN_EXPORT, "2.csv": make_export("soon,,1")})
    start_query().awaitTermination()
    write_files(input_dir, {"3.csv": make_export(",,1,2")})
    old_timestamp = 10**9
    os.utime(input_dir / "3.csv", (old_timestamp, old_timestamp))
    run_with_restarts(start_query)
    store = Store(spark, output_dir)
    assert_rows_equal(
        store.read("facts").groupBy("export_id").sum("value"), [(1, 849.5), (3, 3)]
    )
    assert_rows_equal(
        store.read("quarantine").select("export_id", "reasons"), [(2, ["bad_dates"])]
    )


def test_micro_batch_coalesces_small_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    contents = {f"{n}.csv": make_export(",,1,2") for n in range(100 * parallelism)}
    input_dir = write_files(tmp_path / "in", contents)
    output_dir = str(tmp_path / "out")
    with measured(spark) as metrics:
        query = stream_exports(spark, input_dir, output_dir, identify=by_number)
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.awaitTermination()
    assert Store(spark, output_dir).read("facts").count() == 2 * len(contents)
    assert metrics["most_tasks"] <= max(2 * parallelism, 8)


def test_empty_files_are_quarantined_and_batches_leave_no_scratch_data(spark, tmp_path):
    contents = {
        "a ü.csv": "",
        "b 100%.csv": make_export(',"two\nlines",1'),
        "c.csv": "",
    }
    input_dir = write_files(tmp_path / "in", contents)
    output_dir = str(tmp_path / "out")
    scratch_root = Path(get_scratch_root(spark))
    before = set(scratch_root.rglob("part-*"))
    with changed_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}
    ):
        stream_exports(
            spark, input_dir, output_dir, files_per_batch=1
        ).awaitTermination()
    assert set(scratch_root.rglob("part-*")) <= before
    store = Store(spark, output_dir)
    assert_rows_equal(store.read("facts").select("value"), [(1,)])
    assert_rows_equal(store.read("ledger").select("records"), [(0,), (8,), (0,)])
    assert store.read("quarantine").count() == 2


def test_report_totals_match_batch(spark, awkward_dir, tmp_path):
    facts_df = tables.billing_facts(spark, awkward_dir)
    store = run_streaming_job(
        streams.stream_report_totals, *split_by_hash(facts_df), tmp_path
    )
    assert_matches_sql(
        store.read("totals"), load_statement("section_totals"), awkward_dir
    )


def test_segment_moments_match_batch(spark, awkward_dir, tmp_path):
    facts_df = tables.billing_facts(spark, awkward_dir)
    store = run_streaming_job(
        streams.stream_segment_moments, *split_by_hash(facts_df), tmp_path
    )
    expected_df = segment_statistics(facts_df).select("segment", *MOMENT_STATISTICS)
    assert_rows_equal(store.read("segments"), expected_df)


def test_late_arriving_facts_update_monthly_totals(spark, tmp_path):
    on_time = [
        make_fact(1, loaded_at="2016-02-29 23:59:59"),
        make_fact(2, "2016-02-15"),
    ]
    on_time.append(make_fact(4, "2015-12-31"))
    late = [
        make_fact(8, "2016-01-31", loaded_at="2016-03-01"),
        make_fact(16, loaded_at="2030-01-01"),
    ]
    batches = make_facts_df(spark, on_time), make_facts_df(spark, late)
    assert_rows_equal(
        run_streaming_job(streams.stream_market_months, *batches, tmp_path).read(
            "months"
        ),
        [
            ("Monthly", date(2016, 1, 1), 3, 25, 2, 24),
            ("Monthly", date(2016, 2, 1), 1, 2, 0, 0),
        ],
    )


def test_handles_duplicate_and_out_of_order_corrections(spark, awkward_dir, tmp_path):
    corrections_df = tables.fact_corrections(spark, awkward_dir)
    out_of_order_batches = (
        corrections_df.where("year(issued_at) > 2013"),
        corrections_df,
    )
    cells_df = run_streaming_job(
        stream_latest_corrections, *out_of_order_batches, tmp_path
    ).read("cells")
    latest_sql = f"SELECT *, value IS NULL AS withdrawn FROM ({load_statement('latest_corrections')})"
    assert_matches_sql(
        cells_df,
        f"SELECT {', '.join(cells_df.columns)} FROM ({latest_sql})",
        awkward_dir,
    )
