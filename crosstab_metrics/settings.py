"""Size limits that control how work is distributed. They affect query plans, never results.

Each is a Spark setting, so it can be passed to ``spark-submit`` or changed on a running session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum rows per group that a task may sort or hold in memory. Larger groups are split.
MAX_GROUP_ROWS = Limit("spark.crosstab.maxGroupRows", 100_000)

# Target rows per task when it must buffer every row, or an aggregate for nearly every row.
TASK_ROWS = Limit("spark.crosstab.taskRows", 500_000)

# Size of the line number range in each chunk of an export. One task lists all chunks of an export,
# so increase this if a single export's line numbers reach the tens of billions.
CHUNK_LINES = Limit("spark.crosstab.chunkLines", 10_000)

# Maximum measured size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES = Limit("spark.crosstab.maxBroadcastBytes", 32 * 1024 * 1024)

# Maximum partitions that a task writes concurrently, to avoid sorting its rows by partition.
MAX_OPEN_FILES = Limit("spark.crosstab.maxOpenFiles", 128)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let writes keep one file open per partition, up to ``MAX_OPEN_FILES``.

    By default, each task first buffers all its rows uncompressed and sorts them by partition.
    """
    settings = {
        # Spark falls back to sorting as soon as this limit is reached.
        "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES.of(spark) + 1,
        # Each open file allocates a one-page buffer, 1 MB by default.
        "parquet.page.size": 256 * 1024,
    }
    return changed_settings(spark, settings)


def task_sized_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each output file to ``TASK_ROWS`` rows."""
    return changed_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": TASK_ROWS.of(spark)}
    )


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each scan task to at most one file.

    By default, Spark packs files into tasks by compressed size, which does not bound the row count.
    """
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return changed_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
