"""A landing folder that receives decoded messages in chunks and is read as a file stream."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tellerwatch.schemas import DECODED_MESSAGE_SCHEMA
from tellerwatch.sources.folders import UNLIMITED_FILE_AGE, Folder
from tellerwatch.sources.tables import BatchTable

_DELIVERY_PREFIX = "delivery="
_LABEL_PREFIX = "label="


@dataclass(frozen=True)
class Inbox:
    """A file stream source with one atomically published subfolder per delivery.

    A file stream can limit micro-batches only by file count or size. Delivering a whole folder
    lets a micro-batch hold any subset of the messages and still be read in parallel. Staging
    progress is tracked by the checkpoint of the upstream query.
    """

    folder: Folder

    @property
    def staged(self) -> BatchTable:
        return BatchTable(
            self.folder / "staged", DECODED_MESSAGE_SCHEMA, keep_empty=True
        )

    @property
    def _delivered(self) -> Folder:
        return (self.folder / "delivered").create()

    def stage(self, messages: DataFrame, batch_id: int) -> None:
        """Write the messages to the staging table, partitioned by ``label``."""
        self.staged.append(messages, batch_id, partition_by=["label"])

    def labels(self) -> list[str]:
        """Return each delivery's label, in order. A label repeats if it spans several batches."""
        return [
            name.partition("-")[2] for name in self._delivered.names(_DELIVERY_PREFIX)
        ]

    def deliver(self) -> Iterator[None]:
        """Deliver staged partitions in order, yielding after each so the stream can process it.

        If deliveries already exist, yield once first. The previous run may have been interrupted,
        and its last delivery must finish processing on its own.
        """
        delivered_folder = self._delivered
        if self.labels():
            yield
        for batch_id in self.staged.batch_ids():
            batch_folder = self.staged.batch_folder(batch_id)
            for name in batch_folder.names(_LABEL_PREFIX):
                delivery_name = f"{_DELIVERY_PREFIX}{batch_id:010d}-{name.removeprefix(_LABEL_PREFIX)}"
                (batch_folder / name).move_to(delivered_folder / delivery_name)
                yield

    def read_stream(self) -> DataFrame:
        """Stream messages as they are delivered."""
        reader = self.folder.spark.readStream.schema(DECODED_MESSAGE_SCHEMA)
        return reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        ).parquet(self._delivered.path)
