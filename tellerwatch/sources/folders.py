"""Folders on shared storage, and the scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellerwatch.sessions import session_settings

# By default, the file stream source ignores new files whose timestamp is over a week old.
UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. The path does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is locally mounted, as opposed to HDFS or object storage."""
        return self._file_system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names that start with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop moves the folder *into* it.
        if (target / self._location.getName()).exists():
            raise FileExistsError(
                f"{target.path} was written by another job at the same time"
            )

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder owned exclusively by this run."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)


class ManagedFolder(Folder):
    """A folder created by this run. These are the only folders that the library deletes."""

    def __truediv__(self, name: str) -> ManagedFolder:
        return ManagedFolder(self.spark, f"{self.path}/{name}")

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> ManagedFolder:
        self.create()
        self._file_system.deleteOnExit(self._location)
        return self


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """A fresh folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tellerwatch-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root).new_child("tellerwatch").remove_on_exit()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the output folder at ``path``, or a scratch folder if no path is given."""
    return Folder(spark, path or create_scratch_folder(spark).path)


class ScratchSpace:
    """Materializes intermediate results on shared storage so they are computed only once.

    Unlike a cache, the data survives executor loss. Unlike an RDD checkpoint, it supports column
    pruning and has accurate size statistics, which Spark uses to plan broadcasts. The data is kept
    until the ``with`` block exits, or until the application exits if there is no block. Upstream
    shuffle files are cleaned up as soon as each result is written.
    """

    def __init__(
        self, spark: SparkSession, folder: ManagedFolder | None = None
    ) -> None:
        self._folder = folder or create_scratch_folder(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        path = self._folder.new_child("rows").path
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self._folder.spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
        """Materialize ``df`` and return it, followed by the metrics observed in the same pass."""
        observation = Observation()
        names = [f"value{i}" for i in range(len(metrics))]
        aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
        return self.store(df.observe(observation, *aliased_metrics)), *map(
            observation.get.get, names
        )

    def pile(self, schema: str) -> AppendOnlyScratchTable:
        """Create an empty table that a loop can append to without rewriting earlier rows."""
        return AppendOnlyScratchTable(self._folder.new_child("pile").create(), schema)


@dataclass(frozen=True)
class AppendOnlyScratchTable:
    """A table in scratch space that stores each append in its own subfolder."""

    folder: ManagedFolder
    schema: str

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Append ``df`` and return the materialized DataFrame and its row count."""
        return ScratchSpace(self.folder.spark, self.folder).store_measured(
            df, F.count("*")
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that reuse does not recompute it."""
    return ScratchSpace(df.sparkSession).store(df)
