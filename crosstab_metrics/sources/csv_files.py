"""Read directories of CSV exports as numbered lines.

Each export has its own column count and headers, and record position is significant, so files
are read as text and parsed into cells later. Large files are split across tasks as usual.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosstab_metrics.functions.cells import ends_inside_quotes
from crosstab_metrics.sources.folder import list_input_paths, scan_small_files
from crosstab_metrics.sources.multiline import join_quoted_lines
from crosstab_metrics.sources.scratch import materialize

# Derives an export ID from a file path. IDs must be unique across files.
ExportIdFunction = Callable[[Column], Column]

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
# Line numbers reserved per byte of a file split, far more than a task can use.
_LINE_NUMBERS_PER_BYTE = 2**16


class ExportFiles(NamedTuple):
    """The lines (``export_id``, ``line_no``, ``line``) and export IDs of a set of files.

    Multiline records in ``lines`` are merged by ``join_quoted_lines``. ``listed`` holds the
    ``export_id`` of every file, including empty files, which have no lines.
    """

    lines: DataFrame
    listed: DataFrame


def by_path(path: Column) -> Column:
    """Use the full file path as the export ID."""
    return path


def by_number(path: Column) -> Column:
    """Extract a numeric export ID from the file name (``17.csv``) or directory (``id=17/``)."""
    file_id = F.regexp_extract(path, r"/(-?\d+)(?:\.[A-Za-z]\w*)*$", 1)
    folder_id = F.regexp_extract(path, r"id=(-?\d+)/[^/]+$", 1)
    export_id = F.coalesce(file_id.try_cast("long"), folder_id.try_cast("long"))
    return F.coalesce(
        export_id, F.raise_error(F.concat(F.lit("No export number in "), path))
    )


def read_export_files(
    spark: SparkSession, source: str, export_id_fn: ExportIdFunction = by_path
) -> ExportFiles:
    """Read all UTF-8 files at or under ``source``, skipping names that start with ``.`` or ``_``."""
    text_df = _read_text(spark, source)
    return export_files(text_df, list_input_paths(text_df), export_id_fn)


def export_files(
    text_df: DataFrame, paths_df: DataFrame, export_id_fn: ExportIdFunction = by_path
) -> ExportFiles:
    """Build ``ExportFiles`` from the output of ``with_file_metadata`` and its input file paths."""
    observation = Observation()
    open_quote_count = F.count_if(ends_inside_quotes(F.col("line"))).alias("opening")
    lines_df = number_lines(
        text_df.observe(observation, open_quote_count), export_id_fn
    )
    export_ids_df = paths_df.select(
        export_id_fn(_normalize_path(F.col("path"))).alias("export_id")
    )
    return ExportFiles(
        join_quoted_lines(lines_df) if observation.get["opening"] else lines_df,
        export_ids_df,
    )


def read_file_lines(
    spark: SparkSession, source: str, export_id_fn: ExportIdFunction = by_path
) -> DataFrame:
    """Read the same lines as ``read_export_files`` without merging multiline records."""
    return number_lines(_read_text(spark, source), export_id_fn)


def number_lines(
    text_df: DataFrame, export_id_fn: ExportIdFunction = by_path
) -> DataFrame:
    """Number the output of ``with_file_metadata`` in file order, without a shuffle.

    Line numbers have gaps and depend on how Spark splits the files, which can vary between
    scans. The lines are therefore read once and materialized in the shared scratch directory.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    lines_df = text_df.select(
        export_id_fn(_normalize_path(F.col("path"))).alias("export_id"),
        (F.col("split_start") * _LINE_NUMBERS_PER_BYTE + row_index).alias("line_no"),
        "line",
    )
    return materialize(lines_df, "lines")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text scan or stream with its file ``path`` and ``split_start``."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def _read_text(spark: SparkSession, source: str) -> DataFrame:
    return scan_small_files(
        spark,
        lambda session: with_file_metadata(
            session.read.text(source, recursiveFileLookup=True)
        ),
    )


def _normalize_path(path: Column) -> Column:
    """Normalize URIs without a host, which Spark reports as either ``file:///a`` or ``file:/a``."""
    return F.replace(path, F.lit(":///"), F.lit(":/"))
