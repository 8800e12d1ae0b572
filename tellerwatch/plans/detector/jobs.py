"""Jobs that run all or part of the streaming detector on the stored topic.

Each job resumes from its checkpoint when given the ``output`` of a previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.text import comma_list
from tellerwatch.functions.times import timestamp_literal, parse_instant
from tellerwatch.operators import rules
from tellerwatch.operators.alerts import ALERT_KEY_COLUMNS, alert_summary_columns
from tellerwatch.operators.cells import CELL_KEY, from_cells
from tellerwatch.operators.transactions import (
    filter_valid_transactions,
    filter_valid_withdrawals,
)
from tellerwatch.plans.inputs import stream_topic_backlog, replay_topic_by_day
from tellerwatch.sources.folders import resolve_output_folder
from tellerwatch.sources.hbase import HBaseStore
from tellerwatch.sources.inbox import Inbox
from tellerwatch.sources.tables import SnapshotTable, read_table, get_table_folder
from tellerwatch.sources.topic import stream_kafka
from tellerwatch.streaming import consumers
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.lateness import SkippedRowLog
from tellerwatch.streaming.runs import LiveSource, ReplaySource


def detect_stream_to_alert_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the feed and all four rules on the topic backlog and return the current alerts."""
    detector = Detector(resolve_output_folder(spark, output), settings)
    detector.run(stream_topic_backlog(spark, data_dir))
    return detector.alerts.current().select(alert_summary_columns())


def detect_stream_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Simulate a restart by stopping the detector mid-window and resuming from its checkpoint.

    The first run processes messages with an event time before ``stop_at``, and the second
    processes the rest. ``first_run`` identifies the run that first stored each alert. The results
    otherwise match an uninterrupted run.
    """
    detector = Detector(resolve_output_folder(spark, output), settings, shown_rows=0)
    inbox = Inbox(detector.folder / "inbox")
    run_number = F.when(
        parse_instant(F.col("txn_time")) < timestamp_literal(stop_at), 1
    ).otherwise(2)
    detector.run(
        ReplaySource(
            get_table_folder(spark, data_dir, "topic_messages"),
            inbox,
            run_number,
            restarts=True,
        )
    )

    # Each non-empty run processes one micro-batch, and batch IDs continue across restarts.
    batch_run_number = F.lit(inbox.labels()).cast("array<int>")[F.col("batch_id")]
    versions = detector.alerts.history().select(
        *ALERT_KEY_COLUMNS,
        rules.alert_measure().alias("measure"),
        batch_run_number.alias("first_run"),
        "batch_id",
    )
    is_high_value = F.col("reason") == rules.HIGH_VALUE.reason
    window_alerts = (
        versions.filter(~is_high_value)
        .groupBy(*ALERT_KEY_COLUMNS)
        .agg(F.max_by("measure", "batch_id"), F.min_by("first_run", "batch_id"))
    )
    return versions.filter(is_high_value).drop("batch_id").union(window_alerts)


def detect_stream_to_cell_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the detector on the backlog and write its alerts as cells sorted by row key.

    This is the layout needed to bulk load a key-value store. Returns one row per row key, read
    back from the written cells.
    """
    detector = Detector(resolve_output_folder(spark, output), settings, shown_rows=0)
    detector.run(stream_topic_backlog(spark, data_dir))
    cell_table = SnapshotTable(detector.folder / "cells", schemas.CELL_SCHEMA)
    stored_alerts = from_cells(
        cell_table.replace(detector.alerts.cells().orderBy(*CELL_KEY))
    )
    measure = rules.alert_measure().alias("measure")
    return stored_alerts.select(
        "row_key",
        "account_id",
        "reason",
        "transaction_id",
        measure,
        "total_amount",
        "cities",
    )


def live_detector_alert_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    servers: str | None = None,
    hbase_host: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the full detector as messages arrive and return every alert version.

    If ``servers`` is set, consume the Kafka topic from the latest offsets until a query stops.
    Otherwise, replay the stored topic in daily batches and stop after the last one. Each version
    is stored under its row key as it is emitted, and also written to HBase if ``hbase_host`` is set.
    """
    store = HBaseStore(hbase_host) if hbase_host else None
    detector = Detector(resolve_output_folder(spark, output), settings, store=store)
    if servers:
        detector.run(LiveSource(stream_kafka(spark, servers)))
    else:
        detector.run(replay_topic_by_day(spark, data_dir, detector.folder))
    return detector.alerts.history().select(
        "row_key", "batch_id", *alert_summary_columns()
    )


def stream_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    shown_rows: int = 20,
) -> DataFrame:
    """Decode messages into a feed of valid transactions, printing the first rows of each batch."""
    detector = Detector(resolve_output_folder(spark, output), shown_rows=shown_rows)
    source = stream_topic_backlog(spark, data_dir)
    source.run([detector.feed_sink(filter_valid_transactions(source.decoded()))])
    return detector.feed.read().select(*schemas.TRANSACTION_COLUMNS)


def stream_high_value_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Store an alert for each high-value withdrawal on the day it arrives, even if it is late."""
    alerts = _replay_rule(spark, data_dir, rules.HIGH_VALUE, output, settings)
    return alerts.select("row_key", "batch_id", *schemas.TRANSACTION_COLUMNS)


def stream_multiple_withdrawals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Store daily updates to withdrawal burst alerts, dropping late rows for closed windows."""
    return _replay_window_versions(
        spark, data_dir, rules.MULTIPLE_WITHDRAWALS, output, settings
    )


def stream_multiple_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Store daily updates to multi-city alerts, dropping late rows for closed windows."""
    versions = _replay_window_versions(
        spark, data_dir, rules.MULTIPLE_CITIES, output, settings
    )
    return versions.withColumn("cities", comma_list("cities"))


def stream_repeated_failed_pin(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Store daily updates to failed-PIN alerts. Only failed PIN attempts advance the watermark."""
    return _replay_window_versions(
        spark, data_dir, rules.REPEATED_FAILED_PIN, output, settings
    )


def stream_clock_guarded_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_lead_seconds: int = 60,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the window rules in daily batches, guarding the watermark against terminal clock skew.

    Withdrawals more than ``max_lead_seconds`` ahead of the broker timestamp are skipped. These
    and any late rows are counted and saved under ``passed_over``. Returns the latest version of
    each alert.
    """
    detector = Detector(
        resolve_output_folder(spark, output),
        settings,
        max_lead_seconds=max_lead_seconds,
    )
    detector.run_rules(
        replay_topic_by_day(spark, data_dir, detector.folder), rules.WINDOW_RULES
    )
    alert_count = rules.alert_measure(rules.WINDOW_RULES).alias("alert_count")
    return detector.alerts.current().select(*ALERT_KEY_COLUMNS, alert_count)


def stream_late_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Report the watermark and the number of dropped late rows per day and window rule.

    These are the rows dropped by the three single-rule window jobs. They are saved under ``rows``.
    """
    skipped_row_log = SkippedRowLog(resolve_output_folder(spark, output), settings)
    source = replay_topic_by_day(spark, data_dir, skipped_row_log.folder)
    source.run(
        [skipped_row_log.sink(source, filter_valid_withdrawals(source.decoded()))]
    )
    metrics = skipped_row_log.figures.read()
    return metrics.select("reason", "batch_id", "cutoff", "seen_rows", "dropped_rows")


def stream_from_latest_offsets(
    spark: SparkSession, data_dir: str, start_at: datetime, *, output: str | None = None
) -> DataFrame:
    """Return the messages read by a new consumer starting at the latest offsets at ``start_at``."""
    consumed = consumers.consume_from(
        stream_topic_backlog(spark, data_dir),
        read_table(spark, data_dir, "topic_messages"),
        start_at,
        resolve_output_folder(spark, output),
    )
    return consumed.select(
        "partition_no", "msg_offset", "transaction_id", "account_id", "event_time"
    )


def _replay_rule(
    spark: SparkSession,
    data_dir: str,
    rule: rules.Rule,
    output: str | None,
    settings: RuleSettings,
) -> DataFrame:
    detector = Detector(resolve_output_folder(spark, output), settings)
    detector.run_rules(
        replay_topic_by_day(spark, data_dir, detector.folder), [rule], accounted=False
    )
    return detector.alerts.history().filter(F.col("reason") == rule.reason)


def _replay_window_versions(
    spark: SparkSession,
    data_dir: str,
    rule: rules.Rule,
    output: str | None,
    settings: RuleSettings,
) -> DataFrame:
    versions = _replay_rule(spark, data_dir, rule, output, settings)
    window_start = F.col("alert_time").alias("window_start")
    return versions.select(
        "account_id", window_start, "batch_id", *rule.evidence, "row_key"
    )
