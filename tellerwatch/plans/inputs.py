"""Batch and streaming inputs shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tellerwatch.functions.times import utc_date
from tellerwatch.operators.alerts import row_key
from tellerwatch.operators.skew import is_hot_key
from tellerwatch.operators.transactions import (
    filter_valid_transactions,
    filter_valid_withdrawals,
)
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.inbox import Inbox
from tellerwatch.sources.tables import read_table, get_table_folder
from tellerwatch.sources.topic import repartition_for_decoding
from tellerwatch.streaming.runs import Backlog, ReplaySource


def read_archived_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid transactions from the archive."""
    return filter_valid_transactions(read_table(spark, data_dir, "bank_transactions"))


def read_archived_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid withdrawals from the archive."""
    return filter_valid_withdrawals(read_table(spark, data_dir, "bank_transactions"))


def is_hot_account(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate for potential hot accounts in the archive. Reads only ``account_id``."""
    return is_hot_key(read_table(spark, data_dir, "bank_transactions"), "account_id")


def read_pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rule outputs queued for the alert writer and add their row keys."""
    pending_alerts = read_table(spark, data_dir, "pending_alerts")
    return pending_alerts.withColumnRenamed("window_start", "alert_time").withColumn(
        "row_key", row_key()
    )


def read_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored topic as a batch DataFrame, repartitioned for decoding."""
    size_bytes = get_table_folder(spark, data_dir, "topic_messages").size()
    return repartition_for_decoding(
        read_table(spark, data_dir, "topic_messages"), size_bytes
    )


def stream_topic_backlog(spark: SparkSession, data_dir: str) -> Backlog:
    """Stream the stored topic as a single micro-batch, so no rows are treated as late."""
    return Backlog.of_messages(get_table_folder(spark, data_dir, "topic_messages"))


def replay_topic_by_day(
    spark: SparkSession, data_dir: str, work_folder: Folder
) -> ReplaySource:
    """Replay the stored topic as one micro-batch per day, staged under ``work_folder``."""
    topic_folder = get_table_folder(spark, data_dir, "topic_messages")
    return ReplaySource(
        topic_folder, Inbox(work_folder / "inbox"), utc_date("broker_time")
    )
