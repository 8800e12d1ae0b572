"""Topic consumers that maintain their own tables, independently of the detector."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators.archive import deduplicate_messages, filter_unarchived
from tellerwatch.operators.messages import classify, decode, encode
from tellerwatch.operators.repairs import repair_messages
from tellerwatch.operators.transactions import filter_valid_transactions
from tellerwatch.sources.folders import Folder, ScratchSpace
from tellerwatch.sources.tables import BatchTable
from tellerwatch.streaming.runs import Sink, Source

# Micro-batch IDs start at 0, so -1 is reserved for a table's initial rows.
INITIAL_BATCH_ID = -1


def consume_from(
    source: Source, backlog: DataFrame, start_time: datetime, folder: Folder
) -> DataFrame:
    """Consume past each partition's latest offset at ``start_time`` and return valid transactions.

    ``start_time`` only applies to the first run. Each batch commits its per-partition offsets, and
    later runs resume from them. Gaps in the offsets are tolerated.
    """
    offsets_table = BatchTable(
        folder / "positions", "partition_no bigint, position bigint", keep_empty=True
    )
    transactions_table = BatchTable(
        folder / "transactions",
        f"partition_no bigint, msg_offset bigint, {schemas.VALID_TRANSACTION_SCHEMA}",
    )
    columns = ["partition_no", "msg_offset", *schemas.TRANSACTION_COLUMNS, "event_time"]

    def get_latest_offsets(messages: DataFrame) -> DataFrame:
        return messages.groupBy("partition_no").agg(
            F.max("msg_offset").alias("position")
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        committed_offsets = offsets_table.read_batch(batch_id - 1)
        new_messages = batch.join(committed_offsets, "partition_no", "left").filter(
            "position IS NULL OR msg_offset > position"
        )
        with ScratchSpace(folder.spark) as scratch:
            decoded = scratch.store(decode(new_messages).drop("msg_key", "msg_value"))
            transactions_table.append(
                filter_valid_transactions(decoded).select(columns), batch_id
            )
            offsets = decoded.select("partition_no", "msg_offset").union(
                committed_offsets
            )
            offsets_table.append(get_latest_offsets(offsets), batch_id)

    rows = source.rows
    is_backlog = F.col("broker_time") < timestamp_literal(start_time)
    if offsets_table.append(
        get_latest_offsets(backlog.filter(is_backlog)), INITIAL_BATCH_ID
    ):
        # No backlog message is past its partition's committed offset, so the scan can skip them.
        rows = rows.filter(~is_backlog)
    source.run([Sink("consumer", rows, offsets_table, write=write_batch)])
    return transactions_table.read().drop("batch_id")


def archive_messages(
    source: Source, initial_rows: DataFrame, folder: Folder
) -> DataFrame:
    """Append unseen transactions to an archive seeded with ``initial_rows``.

    Returns the full archive, where ``batch_id`` distinguishes initial rows from inserted ones.
    """
    archive_table = BatchTable(folder, schemas.ARCHIVED_TRANSACTION_SCHEMA)
    archive_table.append(initial_rows, INITIAL_BATCH_ID)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(folder.spark) as scratch:
            candidates = scratch.store(deduplicate_messages(batch))
            archive_table.append(
                filter_unarchived(candidates, archive_table.read()), batch_id
            )

    transactions = filter_valid_transactions(source.decoded()).drop(
        "msg_key", "msg_value", "event_time"
    )
    source.run([Sink("archiver", transactions, archive_table, write=write_batch)])
    return archive_table.read()


def redrive(source: Source, folder: Folder) -> DataFrame:
    """Repair rejected messages, write them to ``retry``, and return all those written so far.

    Repaired messages are keyed by account and keep their partition and offset, so the detector can
    read that folder like any topic. Unrepairable messages go to ``quarantine`` unchanged, along
    with their ``fault``. No message is processed twice.
    """
    retry_table = BatchTable(
        folder / "retry", f"{schemas.MESSAGE_SCHEMA}, repairs string", keep_empty=True
    )
    quarantine_table = BatchTable(
        folder / "quarantine",
        f"{schemas.MESSAGE_SCHEMA}, fault string",
        keep_empty=True,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(folder.spark) as scratch:
            repair_results = scratch.store(repair_messages(batch))
            repaired = encode(repair_results.filter("repairs IS NOT NULL"))
            retry_table.append(
                repaired.select(*schemas.MESSAGE_COLUMNS, "repairs"), batch_id
            )
            quarantine_table.append(
                repair_results.filter("repairs IS NULL").select(batch.columns), batch_id
            )

    rejected = classify(source.rows).filter("fault IS NOT NULL")
    rows = rejected.select(*schemas.MESSAGE_COLUMNS, "fault")
    source.run([Sink("redrive", rows, quarantine_table, write=write_batch)])
    return retry_table.read().drop("batch_id")
