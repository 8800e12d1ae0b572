"""Run the detector on a Kafka topic or a landing folder, and query its stored alerts.

``folder`` holds a detector's feed, alerts and checkpoints. A restart resumes from those
checkpoints, so each source needs its own folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators.lookups import range_lookup
from tellerwatch.sources import hbase
from tellerwatch.sources.alert_table import AlertTable
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.topic import DEFAULT_TOPIC, stream_kafka, stream_messages
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.runs import LiveSource


def detect_kafka_topic(
    spark: SparkSession,
    servers: str,
    folder: str,
    *,
    topic: str = DEFAULT_TOPIC,
    hbase_host: str | None = None,
    hbase_table: str = hbase.DEFAULT_TABLE,
    trigger_seconds: int = 10,
    max_lead_seconds: int | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Consume a Kafka topic from the latest offsets until a query stops, storing every alert.

    If ``hbase_host`` is set, each alert is also written to the HBase table as it is emitted.
    """
    store = hbase.HBaseStore(hbase_host, hbase_table) if hbase_host else None
    detector = Detector(
        Folder(spark, folder), settings, store=store, max_lead_seconds=max_lead_seconds
    )
    detector.run(LiveSource(stream_kafka(spark, servers, topic), trigger_seconds))
    return detector.alerts.history()


def detect_message_folder(
    spark: SparkSession,
    path: str,
    folder: str,
    *,
    trigger_seconds: int = 10,
    max_lead_seconds: int | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Run the detector on Parquet message files as they land in a folder, until a query stops."""
    detector = Detector(
        Folder(spark, folder), settings, max_lead_seconds=max_lead_seconds
    )
    detector.run(LiveSource(stream_messages(Folder(spark, path)), trigger_seconds))
    return detector.alerts.history()


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a detector's high-value alerts and the latest version of each window alert."""
    return _open_alert_table(spark, folder).current()


def look_up_alerts(
    spark: SparkSession, folder: str, start_keys: Sequence[str], *, limit: int = 3
) -> DataFrame:
    """Return the first ``limit`` alerts at or after each start key, such as ``ACCOUNT_``."""
    hits = range_lookup(_open_alert_table(spark, folder).history(), start_keys, limit)
    return hits.orderBy("start_key", "hit_no")


def _open_alert_table(spark: SparkSession, folder: str) -> AlertTable:
    alert_table = Detector(Folder(spark, folder)).alerts
    if not alert_table.folder.exists():
        raise FileNotFoundError(f"no detector has run in {folder}")
    return alert_table
