"""A table range-partitioned by a string key, so that an update rewrites only the affected files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.text import count_up_to, text_array
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.tables import (
    SUPERSEDED_DIR,
    SnapshotTable,
    commit,
    list_folder_numbers,
)

# Data file paths have the form write=N/run=R/NAME, relative to the table root.
_PATH_PARTS = 3


@dataclass(frozen=True)
class RangeTable:
    """A copy-on-write table whose files cover disjoint key ranges.

    An index lists the current files and their minimum keys, and replacing it commits an update.
    It has one row per file, like the file listing that Spark keeps for any scan. After a commit,
    unreferenced files are moved to ``_superseded``, where a direct read of the folder skips them.
    """

    folder: Folder
    schema: str
    key: str

    def files(self) -> list[tuple[str, str]]:
        """Return the minimum key and path of each current file, sorted by key."""
        return (
            sorted(map(tuple, self._index.read().collect()))
            if self._index.version()
            else []
        )

    def read(self) -> DataFrame:
        return self._read([path for _, path in self.files()])

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        initial: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the key ranges affected by ``changes``. Return the rewritten and unchanged rows.

        ``merge_fn`` receives the existing rows in those ranges, or ``initial`` for a new table. It
        must return their new contents, range-partitioned and sorted by the key.
        """
        files, affected_ids = self.files(), set()
        if files:
            range_id = count_up_to(
                [min_key for min_key, _ in files[1:]], F.col(self.key)
            )
            affected_ids = {i for (i,) in changes.select(range_id).distinct().collect()}
        unchanged_files = [
            file for i, file in enumerate(files) if i not in affected_ids
        ]
        merged_df = merge_fn(
            self._read([files[i][1] for i in affected_ids]) if files else initial
        )

        # Split the output at each unchanged file so that key ranges never overlap.
        run_id = count_up_to(
            [min_key for min_key, _ in unchanged_files], F.col(self.key)
        )
        sorted_df = merged_df.withColumn("run", run_id).sortWithinPartitions(
            "run", self.key
        )
        name = f"write={max(list_folder_numbers(self.folder, 'write='), default=0) + 1}"
        commit(sorted_df, self.folder, name, ["run"])
        written_df = self.folder.spark.read.schema(merged_df.schema).parquet(
            (self.folder / name).path
        )

        path = F.substring_index("_metadata.file_path", "/", -_PATH_PARTS).alias("path")
        added_files = written_df.groupBy(path).agg(F.min(self.key)).collect()
        self._commit(
            [*unchanged_files, *((min_key, path) for path, min_key in added_files)]
        )
        return written_df.select(merged_df.columns), self._read(
            [path for _, path in unchanged_files]
        )

    @property
    def _index(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "_index", "first_key string, path string")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(*((self.folder / path).path for path in paths))

    def _commit(self, files: Sequence[tuple[str, str]]) -> None:
        spark = self.folder.spark
        paths = [path for _, path in files]
        entries = F.arrays_zip(
            text_array([min_key for min_key, _ in files]), text_array(paths)
        )
        index_df = spark.range(1, numPartitions=1).select(F.inline(entries))
        self._index.replace(index_df.toDF("first_key", "path"))

        existing_uris = (
            spark.read.schema(self.schema).parquet(self.folder.path).inputFiles()
        )
        for path in {
            "/".join(uri.split("/")[-_PATH_PARTS:]) for uri in existing_uris
        } - set(paths):
            superseded_path = (self.folder / SUPERSEDED_DIR).create() / path.replace(
                "/", "-"
            )
            (self.folder / path).move_to(superseded_path)
