"""Tests for multiline CSV records. The hand-edited and corrupted files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pandas as pd

from crosstab_metrics.functions.cells import MISSING_TOKENS
from crosstab_metrics.plans.exports.job import normalize_files
from crosstab_metrics.plans.exports.records import build_multiline_grid
from crosstab_metrics.sources.csv_files import by_number
from crosstab_metrics.sources.tables import edited_export_lines
from tests.helpers import assert_rows_equal, make_lines_df, collect_rows, write_files
from tests.samples import make_export


def parse_reference_grid(export_id: int, text: str) -> list[tuple]:
    """Parse the grid with Python's CSV reader, appending a sentinel line to detect unclosed quotes."""
    lines = [*text.split("\n"), "end"]
    reader = csv.reader(io.StringIO("\n".join(lines)))
    csv.field_size_limit(2**30)
    rows, lines_read, width = [], 0, None
    for cells in reader:
        first_line_no = lines_read + 1
        line_count = reader.line_num - lines_read
        lines_read = reader.line_num
        if lines_read == len(lines):
            return (
                rows
                if line_count == 1
                else [(export_id, len(rows), first_line_no, line_count - 1, None, True)]
            )
        if lines[first_line_no - 1].strip(" \t"):
            width = width or len(cells)
            values = [None if cell in ("", *MISSING_TOKENS) else cell for cell in cells]
            padded = values + [None] * (width - len(cells))
            rows.append(
                (export_id, len(rows), first_line_no, line_count, padded, False)
            )
    raise AssertionError("The last line was never read")


def expected_grid(data_dir: str) -> list[tuple]:
    lines = pd.read_parquet(f"{data_dir}/edited_export_lines.parquet").sort_values(
        "line_no"
    )
    texts = lines.groupby("export_id").line.agg("\n".join)
    return [
        row
        for export_id, text in texts.items()
        for row in parse_reference_grid(export_id, text)
    ]


def test_grid_matches_csv_reader_on_sample_exports(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    grid = build_multiline_grid(edited_export_lines(spark, data_dir))
    assert sorted(collect_rows(grid)) == expected_grid(data_dir)


def test_grid_matches_csv_reader_on_random_quoting(spark, any_limits):
    rng = random.Random(5)
    texts = {n: "".join(rng.choices('""",,a \n\n', k=n)) for n in range(1, 250)}
    expected = [
        row for n, text in texts.items() for row in parse_reference_grid(n, text)
    ]
    assert_rows_equal(build_multiline_grid(make_lines_df(spark, texts)), expected)


def test_normalize_files_auto_detects_multiline_cells_of_any_length(
    spark, tmp_path, any_limits
):
    long_remark = '"' + '2016-01-01,""looks like a record"",1,2\n\n' * 2_500 + '"'
    texts = {
        "1.csv": make_export(
            '2016-01-01,5" disk,1', f"2016-02-01,{long_remark},2", ',3" disk,4'
        ),
        "2.csv": make_export(",,8,16", labels='"A\nB - P","C - Q\nR" too'),
        "3.csv": make_export(',5" disk,32', ',3" disk,64'),
        "4.csv": make_export(",,128", ',"never closed,256', ",,512"),
    }
    source = write_files(tmp_path / "in", texts)
    store = normalize_files(spark, source, str(tmp_path / "out"), identify=by_number)
    assert_rows_equal(
        store.read("facts").select(
            "export_id", "record_no", "segment", "period", "value"
        ),
        [
            *((1, 7 + offset, "A", "P", 2**offset) for offset in range(3)),
            (2, 7, "A\nB", "P", 8),
            (2, 7, "C", "Q\nR too", 16),
            (3, 7, "A", "P", 32),
            (3, 8, "A", "P", 64),
        ],
    )
    quarantine = store.read("quarantine")
    assert_rows_equal(
        quarantine.select("export_id", "reasons"), [(4, ["unclosed_quote"])]
    )
