"""Write-once folders on any Hadoop file system, and shared scratch space.

Data is never overwritten. Output is written to a staging folder and renamed into place, so readers
never see partial output, even if a job fails. As with Structured Streaming checkpoints, this
requires a file system with atomic renames and a single writer per location.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: "WeakKeyDictionary[DataFrame, Folder]" = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


@dataclass(frozen=True)
class Folder:
    """A Hadoop file system path that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the file system scheme, as required by a catalog."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of non-hidden children that start with ``prefix``."""
        matches = self._fs.globStatus((self / f"{prefix}*")._hadoop_path) or []
        children = (status.getPath().getName() for status in matches)
        return sorted(name for name in children if name[0] not in "_.")

    def create(self) -> None:
        """Create the folder and its parents, if they are missing."""
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete this folder; use only on temporary folders the caller just created."""
        self._fs.delete(self._hadoop_path, True)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging folder and delete anything left in it on exit."""
        staging_folder = self / "_staging" / uuid4().hex
        try:
            yield staging_folder
        finally:
            staging_folder.discard()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "Folder":
        """Atomically publish the output of ``write_fn(path)`` as the child ``name``.

        The write is skipped if the child already exists, so retries are idempotent.
        """
        target = self / name
        if not target.exists():
            with self.staging() as staging_folder:
                write_fn(staging_folder.path)
                staging_folder.move_to(target)
        return target

    def latest_version(self) -> "Folder | None":
        """Return the latest version created by :meth:`publish_version`, if any."""
        versions = self.names("version-")
        return self / versions[-1] if versions else None

    def publish_version(self, write_fn: Callable[[str], None]) -> "Folder":
        """Publish the next numbered version of this folder's content, retaining earlier ones."""
        latest = self.latest_version()
        next_version = int(latest.path.rpartition("-")[2]) + 1 if latest else 1
        return self.publish(f"version-{next_version:08d}", write_fn)


def shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new location under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwright-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"{purpose}-{uuid4().hex}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write it to shared storage for reuse by downstream steps.

    The table survives executor loss, truncates the lineage and gives the optimiser accurate size
    statistics. Spark can therefore clean up the upstream shuffle files immediately. The table is
    deleted by :func:`release`, on exit from a :func:`scratch_scope`, or when the application ends.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark, "scratch")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized_df = write_and_read(rows, folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    folder._fs.deleteOnExit(folder._hadoop_path)
    _scratch_folders[materialized_df] = folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`; they must not be read afterwards."""
    for table in tables:
        folder = _scratch_folders.pop(table)
        folder.discard()
        folder._fs.cancelDeleteOnExit(folder._hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's materialised tables on exit, to bound disk usage in long-running jobs."""
    token = _scope.set(scoped_tables := [])
    try:
        yield
    finally:
        _scope.reset(token)
        release(*(table for table in scoped_tables if table in _scratch_folders))
