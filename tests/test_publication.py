"""Tests that a rerun replaces published output and an interrupted run leaves it unchanged."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pytest

from crosstab_metrics.plans.exports.job import normalize_files
from crosstab_metrics.plans.exports.pivot import write_crosstabs
from crosstab_metrics.plans.report.job import publish_report
from crosstab_metrics.sources.folder import Folder
from crosstab_metrics.sources.publication import Draft, publishing
from tests.helpers import assert_rows_equal, make_fact, make_facts_df, write_files


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def publish_numbers(spark, destination: Path, number: int) -> None:
    with publishing(spark, str(destination)) as draft:
        for name in ("a", "b"):
            draft.write(name, spark.range(number, number + 1, numPartitions=1))


def inject_rename_failures(should_fail):
    """Patch ``Folder.move_to`` to raise when ``should_fail`` is true for its 1-based call number."""
    original_move, calls = Folder.move_to, []

    def move_or_fail(folder: Folder, path: str) -> None:
        calls.append(path)
        if should_fail(len(calls)):
            raise RuntimeError("stopped by the test")
        original_move(folder, path)

    return patch.object(Folder, "move_to", move_or_fail)


def test_republishing_replaces_report_and_preserves_unrelated_files(spark, tmp_path):
    destination = tmp_path / "the report"
    publish_report(
        make_facts_df(spark, [make_fact(10)]), str(destination), rejected=spark.range(1)
    )
    user_files = {"notes.txt": "mine", "countries/_comment.txt": "mine too"}
    write_files(destination, user_files)
    published = publish_report(make_facts_df(spark, [make_fact(11)]), str(destination))

    assert_rows_equal(
        spark.read.parquet(f"{destination}/countries"), [("DE", 11, "€ 11.00")]
    )
    combined_df = pd.concat(map(pd.read_parquet, destination.rglob("*.parquet")))
    assert combined_df.Billings.dropna().tolist() == [11, 11]
    assert published.names == ["countries", "periods", "segments"]
    assert all(
        (destination / name).read_text() == text for name, text in user_files.items()
    )
    (archived_dir,) = Path(published.archive.removeprefix("file:")).iterdir()
    assert pd.read_parquet(archived_dir / "countries").Billings.tolist() == [10]


def test_rewriting_crosstabs_leaves_no_stale_data(spark, tmp_path):
    for facts in ([make_fact(10), make_fact(5, segment="Gone")], [make_fact(11)]):
        write_crosstabs(make_facts_df(spark, facts), str(tmp_path / "tabs"))
    normalized = normalize_files(
        spark, str(tmp_path / "tabs"), str(tmp_path / "master")
    )
    assert_rows_equal(normalized.read("facts").select("subtype", "value"), [("DE", 11)])
    assert_rows_equal(normalized.read("quarantine"), [])


@pytest.mark.parametrize("failing", [1, 2, 3, 4])
def test_rename_failure_preserves_previous_output(spark, tmp_path, failing):
    publish_numbers(spark, tmp_path / "out", 1)
    before = read_folder_contents(tmp_path)
    with inject_rename_failures(lambda call_no: call_no == failing), pytest.raises(
        RuntimeError
    ):
        publish_numbers(spark, tmp_path / "out", 2)
    assert read_folder_contents(tmp_path) == before


def test_interrupted_write_preserves_previous_output(spark, tmp_path):
    publish_numbers(spark, tmp_path / "out", 1)
    before = read_folder_contents(tmp_path)
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, str(tmp_path / "out")
    ) as draft:
        draft.write("a", spark.range(5))
        raise KeyboardInterrupt
    assert read_folder_contents(tmp_path) == before


def test_next_run_completes_swap_after_crash(spark, tmp_path):
    publish_numbers(spark, tmp_path / "out", 1)
    with inject_rename_failures(lambda call_no: call_no > 3), patch.object(
        Draft, "discard"
    ):
        with pytest.raises(RuntimeError):
            publish_numbers(spark, tmp_path / "out", 2)
    with publishing(spark, str(tmp_path / "out")):
        pass
    assert [pd.read_parquet(tmp_path / "out" / name).id.item() for name in "ab"] == [
        2,
        2,
    ]


def test_publishing_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    write_files(tmp_path, {"b/mine.txt": "mine"})
    before = read_folder_contents(tmp_path)
    with pytest.raises(FileExistsError):
        publish_numbers(spark, tmp_path, 1)
    assert read_folder_contents(tmp_path) == before
