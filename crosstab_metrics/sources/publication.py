"""Publish results to stable paths for users and tools that read directories directly.

Each job result is stored at ``destination/NAME`` as plain Parquet or CSV. A run first writes all
results to a hidden staging directory, then swaps them in by renaming directories and rolls back
if the swap fails. A failed run therefore leaves the previous results unchanged. If the process is
killed between renames, the next run completes the swap.

Replaced results are moved to a hidden archive next to the destination, so any previous version
can be inspected or restored. Files not written by a publication are preserved.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstab_metrics.sources.folder import Folder

FORMAT_OPTIONS = {
    "parquet": {"format": "parquet"},
    # These options keep spaces, quotes and line breaks in labels intact.
    "csv": {
        "format": "csv",
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # A single column of preformatted CSV lines, written verbatim with no per-file record limit.
    "csv_lines": {
        "format": "csv",
        "sep": "\r",
        "quote": "",
        "escapeQuotes": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 0,
    },
}

# Overrides the default archive directory. Must be on the same file system as the destination.
ARCHIVE_DIR_KEY = "spark.crosstab.archiveDir"

_METADATA_FILE = "_result.json"
_MOVES_FILE = "moves.json"
_COMPLETED_MARKER = "completed"
_DRAFT_PREFIX = "_draft-"


class Published:
    """The results currently published at ``destination``."""

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination.rstrip("/")

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).has(_METADATA_FILE)

    @property
    def names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.destination).names()
            if name in self
        ]

    @property
    def archive(self) -> str:
        """The archive directory for replaced results."""
        parent, _, name = Folder(self.spark, self.destination).uri.rpartition("/")
        return (
            self.spark.conf.get(ARCHIVE_DIR_KEY, None) or f"{parent}/_{name}-replaced"
        )

    def path(self, name: str) -> str:
        return f"{self.destination}/{name}"

    def about(self, name: str) -> dict[str, Any]:
        """Return a result's ``format``, ``schema``, ``entries`` and any extra metadata."""
        if name not in self:
            raise FileNotFoundError(f"Nothing has been published at {self.path(name)}")
        return json.loads(Folder(self.spark, self.path(name)).read_text(_METADATA_FILE))

    def read(self, name: str) -> DataFrame:
        metadata = self.about(name)
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            self.path(name), schema=schema, **FORMAT_OPTIONS[metadata["format"]]
        )


class Draft:
    """The results of one run, staged for publication; see ``publishing``."""

    def __init__(self, published: Published):
        self._published = published
        self._edition = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        self._folder = Folder(
            published.spark, published.path(_DRAFT_PREFIX + self._edition)
        )
        self._written: list[str] = []
        self._withdrawn: list[str] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: str | None = None,
        **extra_metadata: Any,
    ) -> None:
        """Stage ``df`` as the result ``name``, optionally partitioned by the column ``by``."""
        path = f"{self._folder.uri}/{name}"
        df.write.save(path, partitionBy=by, **FORMAT_OPTIONS[file_format])
        result_dir = Folder(df.sparkSession, path)
        metadata = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            **extra_metadata,
        }
        result_dir.create_text(
            _METADATA_FILE,
            json.dumps({**metadata, "entries": result_dir.names(hidden=True)}),
        )
        self._written.append(name)

    def withdraw(self, name: str) -> None:
        """Mark a published result, if it exists, to be archived without a replacement."""
        if name in self._published:
            self._withdrawn.append(name)

    def swap_in(self) -> None:
        """Move the staged results into place, rolling back on failure."""
        moves = [
            move
            for name in (*self._written, *self._withdrawn)
            for move in self._moves(name)
        ]
        self._folder.create_text(_MOVES_FILE, json.dumps(moves))
        completed_moves = []
        try:
            for source, target in moves:
                Folder(self._published.spark, source).move_to(target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                Folder(self._published.spark, target).move_to(source)
            raise

    def discard(self) -> None:
        """Delete this run's staging directory, which never contains data from earlier runs."""
        self._folder.remove()

    def _moves(self, name: str) -> Sequence[tuple[str, str]]:
        published = self._published
        result_dir = Folder(published.spark, published.path(name))
        publish_moves = [(f"{self._folder.uri}/{name}", result_dir.uri)] * (
            name in self._written
        )
        if not result_dir.exists():
            return publish_moves
        if name not in published:
            raise FileExistsError(
                f"{result_dir.uri} is in the way, and no publication wrote it"
            )
        archive_path = f"{published.archive}/{self._edition}/{name}"
        unmanaged = set(result_dir.names(hidden=True)) - {
            _METADATA_FILE,
            *published.about(name)["entries"],
        }
        restore_moves = [
            (f"{archive_path}/{entry}", f"{result_dir.uri}/{entry}")
            for entry in sorted(unmanaged)
        ]
        return [(result_dir.uri, archive_path), *publish_moves, *restore_moves]


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[Draft]:
    """Yield a ``Draft`` and publish its staged results if the block exits without an error."""
    published = Published(spark, destination)
    _recover_interrupted_swaps(published)
    draft = Draft(published)
    try:
        yield draft
        draft.swap_in()
    finally:
        draft.discard()


def _recover_interrupted_swaps(published: Published) -> None:
    spark = published.spark
    names = Folder(spark, published.destination).names(hidden=True)
    for staging_dir in (
        Folder(spark, published.path(n)) for n in names if n.startswith(_DRAFT_PREFIX)
    ):
        if staging_dir.has(_MOVES_FILE) and not staging_dir.has(_COMPLETED_MARKER):
            for source, target in json.loads(staging_dir.read_text(_MOVES_FILE)):
                if (
                    Folder(spark, source).exists()
                    and not Folder(spark, target).exists()
                ):
                    Folder(spark, source).move_to(target)
            staging_dir.create_text(_COMPLETED_MARKER, "")
