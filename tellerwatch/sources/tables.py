"""Read input tables, and write Parquet tables that job failures and retries cannot corrupt.

Every write goes to a hidden staging folder that is renamed into place on completion. Committed
data is never overwritten or deleted. Like streaming checkpoints, this requires a file system
with atomic renames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch import schemas
from tellerwatch.sources.folders import Folder, resolve_output_folder

# Spark ignores folders whose names start with an underscore.
SUPERSEDED_DIR = "_superseded"


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the table's location in ``data_dir``, either a single file or a folder of files."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from `schemas.TABLE_SCHEMAS`."""
    path = get_table_folder(spark, data_dir, name).path
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def commit(
    df: DataFrame,
    parent: Folder,
    name: str,
    partition_by: Sequence[str] = (),
    keep_empty: bool = True,
) -> int:
    """Atomically write ``df`` to the new subfolder ``name`` and return the row count."""
    staging = parent.new_child("_staging")
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.parquet(staging.path, partitionBy=list(partition_by) or None)
    row_count = observation.get["rows"]
    if row_count or keep_empty:
        staging.move_to(parent / name)
    else:
        staging.remove()
    return row_count


def list_folder_numbers(folder: Folder, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the entries whose names start with ``prefix``."""
    return sorted(int(name.removeprefix(prefix)) for name in folder.names(prefix))


def get_latest_version(folder: Folder) -> int:
    """Return the highest ``version=N`` number in the folder, or 0 if there is none."""
    return max(list_folder_numbers(folder, "version="), default=0)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one ``batch_id=N`` partition per batch."""

    folder: Folder
    schema: str
    keep_empty: bool = False

    def batch_ids(self) -> list[int]:
        return list_folder_numbers(self.folder, "batch_id=")

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> int:
        """Append the batch unless it is already committed, and return the number of rows added."""
        if self.has(batch_id):
            return 0
        return commit(
            df, self.folder, f"batch_id={batch_id}", partition_by, self.keep_empty
        )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return _read_if_present(self.folder, f"{self.schema}, batch_id bigint")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the others. A missing batch gives an empty DataFrame."""
        return _read_if_present(self.batch_folder(batch_id), self.schema)

    def read_stream(self) -> DataFrame:
        """Stream the rows of each batch as it is committed."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(
            self.folder.create().path
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that is fully replaced on each write.

    Only the current ``version=N`` is visible, so a direct read of the folder returns one snapshot.
    A new version may be derived from the current one. Older versions move to ``_superseded``, and
    their cleanup is left to the storage retention policy.
    """

    folder: Folder
    schema: StructType | str

    def version(self) -> int:
        return get_latest_version(self.folder) or get_latest_version(
            self.folder / SUPERSEDED_DIR
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current snapshot by default."""
        name = f"version={version or self.version()}"
        version_folder = self.folder / name
        return _read_if_present(
            (
                version_folder
                if version_folder.exists()
                else self.folder / SUPERSEDED_DIR / name
            ),
            self.schema,
        )

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the current snapshot, or return ``initial`` if nothing has been written yet."""
        return self.read() if self.version() else initial

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), keep_empty: bool = True
    ) -> DataFrame:
        """Write ``df`` as the new snapshot and read it back with all of its columns."""
        name = f"version={self.version() + 1}"
        staging = self.folder.new_child("_ready")
        try:
            if commit(df, staging, name, partition_by, keep_empty) or keep_empty:
                for old_version in self.folder.names("version="):
                    (self.folder / old_version).move_to(
                        (self.folder / SUPERSEDED_DIR).create() / old_version
                    )
                (staging / name).move_to(self.folder / name)
        finally:
            staging.remove()
        return _read_if_present(self.folder / name, df.schema).select(*df.columns)


def write_table(
    df: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the snapshot table at ``path`` (scratch space if None) and read it back.

    Rebalancing produces a few well-sized files per partition and splits skewed partitions.
    """
    table = SnapshotTable(resolve_output_folder(df.sparkSession, path), df.schema)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    return table.replace(output_df, partition_by)


def _read_if_present(folder: Folder, schema: StructType | str) -> DataFrame:
    paths = [folder.path] if folder.exists() else []
    return folder.spark.read.schema(schema).parquet(*paths)
