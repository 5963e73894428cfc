"""Tests for CSV ingestion, the table store and the shared scratch directory."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crosstab_metrics.operators.upsert import upsert
from crosstab_metrics.plans.exports.records import export_grid, open_exports
from crosstab_metrics.settings import changed_settings
from crosstab_metrics.sources import scratch
from crosstab_metrics.sources.csv_files import by_number, read_export_files
from crosstab_metrics.sources.store import PARTS_PER_TIER, ConcurrentCommitError, Store
from tests.helpers import assert_rows_equal, evaluate, make_df, write_files


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    record_counts = {1: 3000, 2: 1, 3: 700}
    contents = {
        f"{n}.csv": "".join(f"{i},x\n\n" for i in range(size))
        for n, size in record_counts.items()
    }
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        files = read_export_files(spark, write_files(tmp_path, contents), by_number)
    assert_rows_equal(
        export_grid(open_exports(files.lines)),
        [
            (n, i, [str(i), "x"], False)
            for n, size in record_counts.items()
            for i in range(size)
        ],
    )


def test_small_files_are_coalesced_on_read(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    export_ids = range(100 * parallelism)
    source = write_files(tmp_path, {f"{n}.csv": f"{n}\nend\n" for n in export_ids})
    files = read_export_files(spark, source, by_number)
    assert len(files.lines.inputFiles()) <= 2 * parallelism
    assert_rows_equal(files.listed, [(n,) for n in export_ids])
    assert_rows_equal(
        export_grid(open_exports(files.lines)),
        [
            (n, i, [cell], False)
            for n in export_ids
            for i, cell in enumerate([str(n), "end"])
        ],
    )


def test_reader_handles_line_endings_bom_compression_and_special_filenames(
    spark, tmp_path
):
    contents = {
        "umsätze [1] 50%.csv": '\ufeff"a,b",c\r\nd\r\n',
        "a/old.csv": "a\rb",
        "empty.csv": "",
    }
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"z\n"))
    files = read_export_files(spark, write_files(tmp_path, contents))
    records_df = export_grid(open_exports(files.lines))
    assert_rows_equal(
        files.listed.join(records_df, "export_id", "full").select("record_no", "cells"),
        [
            (0, ["a,b", "c"]),
            (1, ["d", None]),
            (0, ["a"]),
            (1, ["b"]),
            (0, ["z"]),
            (None, None),
        ],
    )


def test_by_number_extracts_export_id_from_path(spark):
    paths = [
        "file:/in/2019/17.csv",
        "s3a://bucket/-4.csv.gz",
        "hdfs:/in/export_id=8/part-0.txt",
    ]
    assert evaluate(spark, by_number, paths) == [17, -4, 8]
    with pytest.raises(Exception, match="No export number in file:/in/2019/march.csv"):
        evaluate(spark, by_number, ["file:/in/2019/march.csv"])


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("log", spark.range(1))
    store.replace("latest", spark.range(1))
    assert Store(spark, str(tmp_path)).tables == []
    store.commit()

    store.append("log", spark.range(1, 2))
    store.replace("latest", spark.range(1, 2))
    reader = Store(spark, str(tmp_path))
    store.commit()
    assert_rows_equal(reader.read("log").union(reader.read("latest")), [(0,), (0,)])
    assert_rows_equal(Store(spark, str(tmp_path)).read("log"), [(0,), (1,)])
    assert_rows_equal(Store(spark, str(tmp_path)).read("latest"), [(1,)])


def test_conflicting_commit_fails_without_deleting_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "someone else's file"})
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    orphaned_dir = Path(stale_writer.replace("numbers", spark.range(5))).parent
    writer.replace("numbers", spark.range(1))
    assert writer.unused_editions() == []
    writer.commit()
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit()
    assert_rows_equal(Store(spark, str(tmp_path)).read("numbers"), [(0,)])
    assert writer.unused_editions() == [str(orphaned_dir)]
    assert orphaned_dir.exists() and (tmp_path / "notes.txt").exists()


def test_appends_are_compacted_and_parts_are_pruned_by_key_range(spark, tmp_path):
    for i in range(100):
        store = Store(spark, str(tmp_path))
        store.append("ids", spark.range(i, i + 1, numPartitions=1), key="id")
        store.commit()
        assert len(store.parts("ids")) <= 2 * PARTS_PER_TIER
    assert_rows_equal(store.read("ids"), spark.range(100))
    lookup_keys_df = spark.range(70, 200, 100)
    assert_rows_equal(
        store.read("ids", store.parts_spanning("ids", lookup_keys_df)),
        spark.range(64, 72),
    )


def test_compaction_skips_full_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crosstab_metrics.sources.store.PARTS_PER_TIER", 2)
    monkeypatch.setattr("crosstab_metrics.sources.store.FULL_PART_ROWS", 2)
    store, snapshots = Store(spark, str(tmp_path)), []
    for i in range(5):
        store.append("ids", spark.range(i, i + 1))
        store.commit()
        snapshots.append(store.parts("ids"))
    assert (
        list(map(len, snapshots)) == [1, 1, 2, 2, 3]
        and snapshots[1].items() <= snapshots[4].items()
    )
    assert_rows_equal(store.read("ids"), spark.range(5))


def test_upsert_rewrites_only_affected_parts(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def upsert_and_commit(*rows):
        changes_df = make_df(spark, rows, "key string, value int")
        upsert(
            store,
            "t",
            changes_df,
            ["key"],
            F.left("key", F.lit(1)),
            deletes=F.isnull("value"),
        )
        store.commit()
        return store.parts("t")

    before = upsert_and_commit(("a1", 1), ("a2", 2), ("b1", 3), ("c1", 4))
    after = upsert_and_commit(("a1", 10), ("c1", None), ("d1", 5))
    assert_rows_equal(store.read("t"), [("a1", 10), ("a2", 2), ("b1", 3), ("d1", 5)])
    assert after["b"] == before["b"] and after["a"] != before["a"] and "c" not in after


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert scratch.new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_job_cleans_up_only_its_own_scratch_data(spark):
    scratch_root = Path(scratch.get_scratch_root(spark))
    existing_df = scratch.materialize(spark.range(1), "earlier")
    with scratch.temporary_spools():
        scratch.materialize(spark.range(1), "own")
        assert list(scratch_root.glob("own-*"))
    assert not list(scratch_root.glob("own-*"))
    assert existing_df.count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
