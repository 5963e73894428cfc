"""Persist intermediate results in a shared scratch directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crosstab_metrics.settings import unsorted_writes
from crosstab_metrics.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "spools_made", default=None
)
_CHECKPOINT_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "checkpoints_made", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, the context's own checkpoint folder serves. Only a session that runs
    on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="crosstab-")
    scratch_root = scratch_root.rstrip("/")
    if not checkpoint_dir or urlsplit(scratch_root).path not in checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (tracked_folders := _CHECKPOINT_FOLDERS.get()) is not None:
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        tracked_folders.append(Folder(rows.sparkSession, path))
    return checkpointed_df


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_cols))
    return checkpointed_df, observation.get


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, for large results that benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.mode("errorifexists").parquet(path)
    if (tracked_folders := _MATERIALIZED_FOLDERS.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_split(
    rows: DataFrame, flag_col: str, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` in one pass and return two DataFrames: ``flag_col`` true, then false."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with unsorted_writes(spark):
        rows.write.mode("errorifexists").parquet(path, partitionBy=flag_col)
    if (tracked_folders := _MATERIALIZED_FOLDERS.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    df = spark.read.schema(rows.schema).parquet(path)
    return df.where(df[flag_col]).drop(flag_col), df.where(~df[flag_col]).drop(flag_col)


@contextmanager
def temporary_spools() -> Iterator[None]:
    """On exit, delete only the directories materialized inside the block."""
    yield from _cleanup_on_exit(_MATERIALIZED_FOLDERS)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete only the directories created by ``checkpoint`` inside the block."""
    yield from _cleanup_on_exit(_CHECKPOINT_FOLDERS)


def _cleanup_on_exit(registry: ContextVar[list[Folder] | None]) -> Iterator[None]:
    tracked_folders: list[Folder] = []
    token = registry.set(tracked_folders)
    try:
        yield
    finally:
        registry.reset(token)
        for folder in tracked_folders:
            folder.remove()
