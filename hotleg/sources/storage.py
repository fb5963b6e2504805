"""Shared storage helpers, and file operations that Spark's writers do not provide.

Paths go through the Hadoop FileSystem API, so any location that supports streaming checkpoints
can be used.
"""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hotleg.session import session_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Without this, Spark keeps a completed job's shuffle files until garbage collection runs.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hotleg-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run in the shared directory."""
    return (
        out_dir
        or f"{get_shared_dir(spark).rstrip('/')}/hotleg/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as a Parquet table that is deleted when the application exits.

    This has slightly more startup overhead than :func:`checkpoint_to_shared_dir`, but enables
    column pruning and gives the optimiser the table's actual size. A checkpoint retains the size
    estimate, which grows with each iteration in a loop of joins. Upstream shuffle files are
    cleaned up immediately.
    """
    spark = rows.sparkSession
    staging_dir = AtomicDirectory(spark, resolve_output_dir(spark, None, "staged"))
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        staging_dir.add(
            "rows", rows.write.format("parquet").option("compression", "zstd")
        )
    staging_dir.discard("rows", at_exit=True)
    return spark.read.schema(rows.schema).parquet(staging_dir.child("rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class AtomicDirectory:
    """A directory whose children are committed atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._added: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of a child."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the child exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self, subdir: str = "") -> list[str]:
        """List the names visible to Spark in this directory or ``subdir``; empty if missing."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.child(subdir)))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def address(self) -> str:
        """Return the fully qualified URI, for libraries unaware of the default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self, name: str = "") -> None:
        """Create this directory, or the named subdirectory, if it does not exist."""
        if not self._files.mkdirs(self._hadoop_path(self.child(name))):
            raise OSError(f"could not create {self.child(name)}")

    def add(self, name: str, writer: DataFrameWriter) -> None:
        """Write to a hidden staging directory, then atomically rename it to ``name``."""
        self.reveal(self.draft(writer), name)

    def draft(self, writer: DataFrameWriter) -> str:
        """Write to a staging directory that is hidden from readers, and return its name."""
        name = f"_draft-{uuid.uuid4().hex}"
        self._added.add(name)
        writer.save(self.child(name))
        return name

    def reveal(self, staging_name: str, name: str) -> None:
        """Commit a staging directory, or a path within one, by renaming it to ``name``."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        source, target = (
            self._hadoop_path(self.child(child)) for child in (staging_name, name)
        )
        if not self._files.rename(source, target):
            raise OSError(f"could not commit {self.child(name)}")
        self._added.discard(staging_name)
        self._added.add(name)

    def date_files(self, staging_name: str) -> None:
        """Set the staged files' modification times so a file stream reads them in name order."""
        names = self.names(staging_name)
        base_mtime_ms = time.time_ns() // 10**6 - len(names)
        for index, name in enumerate(names):
            path = self._hadoop_path(self.child(f"{staging_name}/{name}"))
            self._files.setTimes(path, base_mtime_ms + index, -1)

    def discard(self, name: str, at_exit: bool = False) -> None:
        """Delete a child if this instance added it; otherwise do nothing."""
        if name not in self._added:
            return
        self._added.remove(name)
        if at_exit:
            self._files.deleteOnExit(self._hadoop_path(self.child(name)))
        else:
            self._files.delete(self._hadoop_path(self.child(name)), True)
