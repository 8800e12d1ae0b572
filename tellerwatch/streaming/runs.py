"""Three ways to run the same streaming job: live, over a backlog, or replayed batch by batch.

The state partition count and state store provider come from the session, regardless of input size.
"""

import logging
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.operators.messages import decode
from tellerwatch.sessions import session_settings
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.inbox import Inbox
from tellerwatch.sources.tables import BatchTable
from tellerwatch.sources.topic import repartition_for_decoding, stream_messages

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class QueryStoppedEarlyError(RuntimeError):
    """A query over bounded input was stopped before it finished. Rerun the job to resume it."""


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the table that its micro-batches are written to.

    The checkpoint is stored inside the table's folder, so an existing table is never paired with a
    new checkpoint, whose batch IDs would restart and be mistaken for replays.

    Attributes:
        write: Writes one batch; by default appends it unchanged. Must commit to ``table`` last.
        forward: Sends a committed batch to a downstream system. It may receive the same batch
            again after a failure.
    """

    name: str
    rows: DataFrame
    table: BatchTable
    output_mode: str = "append"
    write: Callable[[DataFrame, int], object] | None = None
    forward: Callable[[DataFrame, int], object] | None = None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed batch writes nothing, but must run in full for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            (self.write or self.table.append)(batch, batch_id)
        if self.forward and self.table.has(batch_id):
            self.forward(self.table.read_batch(batch_id), batch_id)

    @property
    def checkpoint(self) -> Folder:
        return self.table.folder / "_checkpoint"

    def is_inside_a_batch(self) -> bool:
        """Whether the checkpoint has a batch that was started but not committed."""
        last_started_id, last_committed_id = (
            max(
                map(int, filter(str.isdigit, (self.checkpoint / log_dir).names())),
                default=-1,
            )
            for log_dir in ("offsets", "commits")
        )
        return last_started_id > last_committed_id

    def start(self, **trigger: object) -> StreamingQuery:
        checkpoint = self.checkpoint.path
        return (
            self.rows.writeStream.queryName(
                f"{self.name}-{zlib.crc32(checkpoint.encode()):08x}"
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.handle)
            .trigger(**trigger)
            .start()
        )


class Source(ABC):
    """A stream of ``rows`` that defines its own batch boundaries and termination.

    Attributes:
        closes_windows: Whether a no-data micro-batch runs after the watermark advances. It evicts
            the state of closed windows immediately, but consumes a batch ID.
    """

    rows: DataFrame
    closes_windows: bool = True

    def decoded(self) -> DataFrame:
        """Return the source's messages with their eight decoded transaction columns."""
        return decode(self.rows)

    @abstractmethod
    def run(self, *stages: Sequence[Sink]) -> None:
        """Run the sinks. Each stage may read the output of the previous stage.

        If one query fails or is stopped, all are stopped. Failures are propagated, and
        `QueryStoppedEarlyError` is raised if a bounded source was not fully processed.
        """

    @contextmanager
    def _started(
        self, sinks: Sequence[Sink], **trigger: object
    ) -> Iterator[list[StreamingQuery]]:
        """Start a query for each sink and stop them all on exit.

        A query copies the session config at startup, so the overrides are only needed until then.
        """
        spark = self.rows.sparkSession
        settings = {_NO_DATA_BATCHES_KEY: str(self.closes_windows).lower()}
        if all(sink.checkpoint.is_mounted() for sink in sinks):
            # On a mounted file system the default manager spawns several processes for each rename.
            settings[_CHECKPOINT_MANAGER_KEY] = (
                spark.conf.get(_CHECKPOINT_MANAGER_KEY, None)
                or _FILESYSTEM_CHECKPOINT_MANAGER
            )
        with ExitStack() as stack:
            queries = []
            with session_settings(spark, settings):
                for sink in sinks:
                    queries.append(sink.start(**trigger))
                    stack.callback(queries[-1].stop)
            yield queries
        for sink, query in zip(sinks, queries):
            state_operators = (
                op
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            if dropped_count := sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                log.warning(
                    "%s: %d updates came for windows that had closed",
                    sink.name,
                    dropped_count,
                )


@dataclass(frozen=True)
class LiveSource(Source):
    """An unbounded stream, such as a Kafka topic or a folder that keeps receiving files."""

    rows: DataFrame
    trigger_seconds: int = 10

    def run(self, *stages: Sequence[Sink]) -> None:
        trigger = f"{self.trigger_seconds} seconds"
        with self._started(list(chain(*stages)), processingTime=trigger) as queries:
            while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
                continue


@dataclass(frozen=True)
class Backlog(Source):
    """All data currently available in a source, processed as one batch."""

    rows: DataFrame
    closes_windows: bool = True

    @classmethod
    def of_messages(cls, folder: Folder) -> "Backlog":
        size_bytes = folder.size()
        return cls(repartition_for_decoding(stream_messages(folder), size_bytes))

    def run(self, *stages: Sequence[Sink]) -> None:
        for sinks in stages:
            # Recover an interrupted batch first, or a stop just after it could look like completion.
            if any(sink.is_inside_a_batch() for sink in sinks):
                self._drain(sinks)
            self._drain(sinks)

    def _drain(self, sinks: Sequence[Sink]) -> None:
        with self._started(sinks, availableNow=True) as queries:
            running = list(zip(sinks, queries))
            while running:
                sink, query = running.pop(0)
                if not query.awaitTermination(_POLL_SECONDS):
                    running.append((sink, query))
                elif query.lastProgress is None or sink.is_inside_a_batch():
                    raise QueryStoppedEarlyError(
                        f"{sink.name} was stopped before the end of its input"
                    )


class ReplaySource(Source):
    """Replays a stored topic as one batch per ``label`` value, in label order.

    Each run first decodes the files added since the last run into the inbox. Messages whose label
    was already replayed form an additional batch. The rows exclude the raw key and value.

    If ``restarts`` is true, all queries stop after each batch and restart for the next.
    """

    closes_windows = False

    def __init__(
        self, topic: Folder, inbox: Inbox, label: Column, restarts: bool = False
    ) -> None:
        self._topic = topic
        self._inbox = inbox
        self._label = label
        self._restarts = restarts
        self.rows = inbox.read_stream()

    def decoded(self) -> DataFrame:
        return self.rows

    def run(self, *stages: Sequence[Sink]) -> None:
        backlog = Backlog.of_messages(self._topic)
        labelled = backlog.decoded().select(
            *self.rows.columns, self._label.alias("label")
        )
        backlog.run(
            [Sink("inbox", labelled, self._inbox.staged, write=self._inbox.stage)]
        )
        if self._restarts:
            for _ in self._inbox.deliver():
                Backlog(self.rows, self.closes_windows).run(*stages)
            return
        sinks = list(chain(*stages))
        with self._started(sinks, processingTime="0 seconds") as queries:
            for _ in self._inbox.deliver():
                for sink, query in zip(sinks, queries):
                    query.processAllAvailable()
                    if not query.isActive:
                        query.awaitTermination()
                        raise QueryStoppedEarlyError(
                            f"{sink.name} was stopped before the end of its input"
                        )
