"""Helpers for reading file streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from crosstab_metrics.settings import changed_settings
from crosstab_metrics.sources.folder import Folder
from crosstab_metrics.sources.scratch import temporary_checkpoints, temporary_spools


def read_table_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving under ``input_dir``; see ``sources.tables`` for schemas."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(input_dir)
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a reader that reads each file once, so producers must move files into place when complete.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def list_batch_files(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Read the ``path`` of each file in a micro-batch from a stateless stream's source log.

    Empty files produce no rows, so they cannot be detected from the batch itself.
    """
    log_dir = f"{root}/_stream/sources/0"
    log_file = (
        str(batch_id)
        if Folder(spark, log_dir).has(str(batch_id))
        else f"{batch_id}.compact"
    )
    entries_df = spark.read.schema("path string, batchId long").json(
        f"{log_dir}/{log_file}"
    )
    return entries_df.where(F.col("batchId") == batch_id).select("path")


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, then clean up the batch's scratch data.

    ``every`` is the trigger interval. If unset, the query processes all available input and stops.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_spools(), temporary_checkpoints():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with changed_settings(stream_df.sparkSession, settings or {}):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{root}/_stream")
            .foreachBatch(write_with_cleanup)
            .trigger(**trigger)
            .start()
        )
