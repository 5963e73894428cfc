"""Directory listing and small-file utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Estimated cost of opening a file, in bytes. Lets a task read up to about 1,000 small files.
_OPEN_COST_BYTES = 128 * 1024


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def names(self, hidden: bool = False) -> list[str]:
        """Return sorted entry names. Set ``hidden`` to include those starting with ``.`` or ``_``."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch a single string to avoid one Py4J call per array element.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(
            name for name in names if hidden or not name.startswith((".", "_"))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._path_of(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path_of(self._path, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not already exist."""
        target = self._path_of(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Cannot move {self.uri} to {path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created by this run."""
        self._files.delete(self._path, True)


def scan_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a batch or streaming scan with ``read_fn``, tuned for large numbers of small files.

    By default, Spark lists a micro-batch's files with one task per file and reads at most 32 files
    per task. It takes both settings at execution time from the session that created the reader,
    so the reader gets a dedicated session. The caller's settings still take precedence.
    """
    reader_session = spark.newSession()
    defaults = {
        _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism,
        _OPEN_COST_KEY: _OPEN_COST_BYTES,
    }
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    view = f"scan_{uuid.uuid4().hex}"
    read_fn(reader_session).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files.

    Reuses Spark's existing listing, like ``df.inputFiles()``, but keeps it in the JVM to avoid
    one Py4J call per path.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")
