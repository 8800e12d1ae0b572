"""Jobs that deduplicate, append to, correct and reconcile the transaction archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.times import utc_date
from tellerwatch.operators import archive
from tellerwatch.operators.messages import decode
from tellerwatch.operators.skew import last_per_key
from tellerwatch.operators.transactions import filter_valid_transactions
from tellerwatch.plans.inputs import (
    read_archived_transactions,
    read_stored_messages,
    stream_topic_backlog,
)
from tellerwatch.schemas import ARCHIVED_TRANSACTION_SCHEMA, TRANSACTION_COLUMNS
from tellerwatch.sources.exports import parse_export_lines
from tellerwatch.sources.folders import ScratchSpace, resolve_output_folder
from tellerwatch.sources.tables import SnapshotTable, read_table, write_table
from tellerwatch.streaming import consumers


def deduplicate_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each transaction's first arrival and duplicate counts, partitioned by event date."""
    deduplicated = archive.first_arrivals(read_archived_transactions(spark, data_dir))
    with_event_date = deduplicated.withColumn("event_date", utc_date("event_time"))
    written = write_table(with_event_date, output, ["event_date"])
    return written.select(*TRANSACTION_COLUMNS, "arrived_at", "copies", "variants")


def archive_new_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the topic into a copy of the archive, and return the newly added transactions."""
    updated_archive = consumers.archive_messages(
        stream_topic_backlog(spark, data_dir),
        read_table(spark, data_dir, "bank_transactions"),
        resolve_output_folder(spark, output),
    )
    return updated_archive.filter(F.col("batch_id") > consumers.INITIAL_BATCH_ID).drop(
        "batch_id"
    )


def merge_csv_corrections(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert branch exports into a copy of the archive, using the last line per transaction id."""
    target_table = SnapshotTable(
        resolve_output_folder(spark, output), ARCHIVED_TRANSACTION_SCHEMA
    )
    current = target_table.read_or(read_table(spark, data_dir, "bank_transactions"))
    corrections = parse_export_lines(read_table(spark, data_dir, "csv_lines")).drop(
        "event_time"
    )
    with ScratchSpace(spark) as scratch:
        latest_corrections = scratch.store(
            last_per_key(corrections, ["transaction_id"], ["file_name", "line_no"])
        )
        merged = target_table.replace(
            archive.apply_corrections(current, latest_corrections)
        )
    return merged.select(*TRANSACTION_COLUMNS, "outcome")


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the topic and the archive hold the same records for each transaction id."""
    topic_transactions = filter_valid_transactions(
        decode(read_stored_messages(spark, data_dir))
    )
    return archive.reconcile(
        topic_transactions, read_archived_transactions(spark, data_dir)
    )
