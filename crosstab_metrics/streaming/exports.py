"""Load CSV exports into the master table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosstab_metrics.plans.exports.layout import STANDARD_LAYOUT, Layout
from crosstab_metrics.plans.master.loads import load_new_exports
from crosstab_metrics.sources.csv_files import (
    ExportIdFunction,
    by_path,
    export_files,
    with_file_metadata,
)
from crosstab_metrics.sources.folder import scan_small_files
from crosstab_metrics.streaming.batches import (
    build_file_stream_reader,
    list_batch_files,
    start_foreach_batch,
)


def stream_exports(
    spark: SparkSession,
    input_dir: str,
    root: str,
    *,
    every: str | None = None,
    files_per_batch: int = 10_000,
    layout: Layout = STANDARD_LAYOUT,
    identify: ExportIdFunction = by_path,
) -> StreamingQuery:
    """Validate each file that arrives under ``input_dir`` and append its facts to the store.

    Invalid or empty files are quarantined without stopping the stream. The store's ledger
    prevents a replayed micro-batch from being loaded twice.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = export_files(
            batch_df, list_batch_files(batch_df.sparkSession, root, batch_id), identify
        )
        load_new_exports(root, files.lines, files.listed, layout)

    def read_stream(session: SparkSession) -> DataFrame:
        return with_file_metadata(
            build_file_stream_reader(session, files_per_batch).text(input_dir)
        )

    return start_foreach_batch(
        scan_small_files(spark, read_stream), root, "append", load_batch, every
    )
