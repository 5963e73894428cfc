"""A table store on plain Parquet with atomic multi-table commits and partition-level updates.

A run writes its tables to a new version (``edition-*``) directory, then commits by adding a small
manifest that lists the directories making up each table::

    root/edition-00000002-5f3a9c1e/facts/part-*.parquet
    root/_commits/00000002.json

Readers use the latest manifest, so an interrupted run is invisible and can safely be retried.
Nothing is ever deleted; ``unused_editions`` lists the directories that can be cleaned up.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstab_metrics.sources.folder import Folder

PARTITION_COLUMN = "part"

# Compact this many appended partitions of a tier into one of the next tier, skipping full ones.
PARTS_PER_TIER = 8
FULL_PART_ROWS = 2_000_000

_VERSION_PATTERN = re.compile(r"edition-(\d{8})-[0-9a-f]{8}")


class ConcurrentCommitError(RuntimeError):
    """Another run committed to the store after this one opened it."""


class Store:
    """A snapshot of the tables under ``root`` at the last commit, plus this run's uncommitted writes.

    A table consists of named partitions, so a run can add or replace some without rewriting the
    rest. ``properties`` holds small JSON values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        manifest = {"number": 0, "tables": {}, "properties": {}}
        if latest_version := self._latest_commit():
            manifest = json.loads(
                self._commits.read_text(_manifest_name(latest_version))
            )
        self._tables = manifest["tables"]
        self.properties = manifest["properties"]
        self._begin_edition(manifest["number"] + 1)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def require(self, table: str) -> None:
        if table not in self:
            raise FileNotFoundError(
                f"No table {table} has been committed under {self.root}"
            )

    def parts(self, table: str) -> dict[str, str]:
        """Return a table's partition paths, keyed by partition name."""
        partitions = self._tables[table]["parts"] if table in self else {}
        return {name: f"{self.root}/{path}" for name, path in partitions.items()}

    def parts_spanning(self, table: str, keys_df: DataFrame) -> list[str]:
        """Return the partitions that may contain a key from single-column ``keys_df``; see ``append``."""
        partition_stats = self._tables[table].get("appended", {})
        key_ranges = {
            name: stats["span"]
            for name, stats in partition_stats.items()
            if stats["span"]
        }
        range_checks = [
            F.bool_or(keys_df[0].between(*bounds)).alias(name)
            for name, bounds in key_ranges.items()
        ]
        matches = keys_df.agg(*range_checks).first().asDict() if range_checks else {}
        return [name for name in self.parts(table) if matches.get(name, True)]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given ``partitions``."""
        self.require(table)
        schema = StructType.fromJson(self._tables[table]["schema"])
        locations = self.parts(table)
        paths = [
            locations[name]
            for name in (locations if partitions is None else partitions)
            if name in locations
        ]
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Append ``df`` as a new partition, recording the min/max of the numeric or string column ``key``.

        Small partitions are merged by tiered compaction, so both their count and the number of
        times a row is rewritten grow logarithmically with the number of appends.
        """
        entry = self._entry(table, df)
        partition_stats = entry.setdefault("appended", {})
        tier, to_compact = 0, []
        while (
            len(candidates := _find_undersized_partitions(partition_stats, tier)) + 1
            >= PARTS_PER_TIER
        ):
            tier = tier + 1
            to_compact = to_compact + candidates
        if to_compact:
            df = self.read(table, to_compact).unionByName(df).hint("rebalance")

        observation = Observation()
        range_aggs = [F.min(key).alias("low"), F.max(key).alias("high")] if key else []
        path = self._write(
            table, df.observe(observation, F.count("*").alias("rows"), *range_aggs)
        )
        for name in to_compact:
            del entry["parts"][name], partition_stats[name]
        if row_count := observation.get["rows"]:
            bounds = [observation.get["low"], observation.get["high"]] if key else None
            entry["parts"][self._edition] = path
            partition_stats[self._edition] = {
                "tier": tier,
                "rows": row_count,
                "span": bounds,
            }

    def replace(self, table: str, df: DataFrame) -> str:
        """Overwrite a table with ``df`` and return the output path."""
        path = self._write(table, df)
        self._entry(table, df).update(parts={self._edition: path}, appended={})
        return f"{self.root}/{path}"

    def replace_parts(
        self, table: str, df: DataFrame, replaced: Collection[str]
    ) -> None:
        """Drop the ``replaced`` partitions and add one for each value of ``df[PARTITION_COLUMN]``.

        Partition names become directory names, so use only letters, digits, ``-`` and ``_``.
        """
        path = self._write(table, df, PARTITION_COLUMN)
        partitions = self._entry(table, df.drop(PARTITION_COLUMN))["parts"]
        for name in replaced:
            partitions.pop(name, None)
        for partition_dir in Folder(self.spark, f"{self.root}/{path}").names():
            partitions[partition_dir.removeprefix(f"{PARTITION_COLUMN}=")] = (
                f"{path}/{partition_dir}"
            )

    def commit(self) -> None:
        """Atomically commit all writes made since the store was opened or last committed."""
        if not self._written:
            return
        manifest = {
            "number": self._number,
            "tables": self._tables,
            "properties": self.properties,
        }
        try:
            self._commits.create_text(
                _manifest_name(self._number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has changed; run the job again"
            ) from error
        self._begin_edition(self._number + 1)

    def unused_editions(self) -> list[str]:
        """List version directories from earlier or abandoned runs that no current table references."""
        tables = self._tables.values()
        referenced = {
            path.split("/")[0] for table in tables for path in table["parts"].values()
        }
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, Folder(self.spark, self.root).names())
        )
        older_versions = (match[0] for match in matches if int(match[1]) < self._number)
        return [
            f"{self.root}/{name}" for name in older_versions if name not in referenced
        ]

    def _latest_commit(self) -> int:
        """Find the latest version by exponential search; commits are numbered from 1 without gaps."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _begin_edition(self, version: int) -> None:
        self._number = version
        self._written = False
        self._edition = f"edition-{version:08d}-{uuid.uuid4().hex[:8]}"

    def _entry(self, table: str, df: DataFrame) -> dict:
        entry = self._tables.setdefault(table, {"parts": {}})
        entry["schema"] = df.schema.jsonValue()
        return entry

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        path = f"{self._edition}/{table}"
        df.write.parquet(f"{self.root}/{path}", partitionBy=partition_by)
        self._written = True
        return path


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _find_undersized_partitions(
    partition_stats: dict[str, dict], tier: int
) -> list[str]:
    partitions = partition_stats.items()
    return [
        name
        for name, stats in partitions
        if stats["tier"] == tier and stats["rows"] < FULL_PART_ROWS
    ]
