"""Jobs that publish and consume transaction messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS
from tellerwatch.operators import messages, publishing
from tellerwatch.operators.transactions import with_event_time
from tellerwatch.plans.inputs import read_stored_messages, stream_topic_backlog
from tellerwatch.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS, TRANSACTION_COLUMNS
from tellerwatch.sources.folders import resolve_output_folder
from tellerwatch.sources.tables import SnapshotTable, read_table
from tellerwatch.sources.topic import DEFAULT_PARTITIONS, DEFAULT_TOPIC, send_kafka
from tellerwatch.streaming import consumers


def publish_keyed_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write the archive as JSON messages keyed by account, in arrival order.

    Only records without an account ID are dropped; validation is left to the detector.
    """
    records = read_table(spark, data_dir, "bank_transactions")
    partitioned = messages.assign_partitions(records, partitions)
    encoded = messages.encode(messages.assign_offsets(partitioned))
    topic_table = SnapshotTable(resolve_output_folder(spark, output), MESSAGE_SCHEMA)
    written = topic_table.replace(
        encoded.select("transaction_id", *MESSAGE_COLUMNS), ["partition_no"]
    )
    return written.select(
        "transaction_id",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        F.col("partition_no").cast("int"),
    )


def replay_archive_to_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    servers: str | None = None,
) -> DataFrame:
    """Rebuild the topic log from the archive, assigning partitions and offsets as Kafka would.

    Returns the written messages, read back and decoded. If ``servers`` is set, they are also
    published to the live topic.
    """
    topic_log = publishing.build_topic_log(
        read_table(spark, data_dir, "bank_transactions"), partitions
    )
    written = SnapshotTable(
        resolve_output_folder(spark, output), MESSAGE_SCHEMA
    ).replace(topic_log)
    if servers:
        publish_to_kafka(spark, data_dir, servers)
    message_key = F.col("msg_key").cast("string")
    return messages.decode(written).select(
        "partition_no", "msg_offset", "broker_time", message_key, *TRANSACTION_COLUMNS
    )


def publish_to_kafka(
    spark: SparkSession,
    data_dir: str,
    servers: str,
    *,
    topic: str = DEFAULT_TOPIC,
    slice_seconds: int = DEFAULTS.lateness_seconds,
) -> DataFrame:
    """Publish the archive to a Kafka topic as keyed JSON messages and return the message count.

    Arrival order is preserved within each account. Across accounts, messages may be out of order
    by up to ``slice_seconds``, which defaults to the detector's allowed lateness.
    """
    records = read_table(spark, data_dir, "bank_transactions")
    for batch in publishing.iter_time_slices(records, slice_seconds):
        send_kafka(batch, servers, topic)
    return records.agg(F.count("account_id").alias("messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed fields and an event time. Malformed messages yield nulls."""
    decoded = with_event_time(messages.decode(read_stored_messages(spark, data_dir)))
    return decoded.select(
        "partition_no", "msg_offset", *TRANSACTION_COLUMNS, "event_time"
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split the topic into valid and rejected messages, and return the reason for each rejection.

    Writes the ``status=valid`` and ``status=quarantined`` partitions in a single pass. Only
    quarantined rows retain the raw bytes.
    """
    is_rejected = F.col("fault").isNotNull()
    classified = messages.classify(read_stored_messages(spark, data_dir)).withColumns(
        {
            "msg_key": F.when(is_rejected, F.col("msg_key")),
            "msg_value": F.when(is_rejected, F.col("msg_value")),
            "status": F.when(is_rejected, "quarantined").otherwise("valid"),
        }
    )
    written = SnapshotTable(
        resolve_output_folder(spark, output), classified.schema
    ).replace(classified, ["status"])
    quarantined = written.filter("status = 'quarantined'")
    return quarantined.select("partition_no", "msg_offset", "fault", "field_name")


def redrive_refused_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Repair rejected messages that have only formatting errors and write them to a retry folder.

    The detector can read ``retry`` as a topic. All other rejected messages go to ``quarantine``.
    Reruns process only new messages. Returns the redriven messages, decoded.
    """
    redriven = consumers.redrive(
        stream_topic_backlog(spark, data_dir), resolve_output_folder(spark, output)
    )
    decoded = messages.decode(redriven)
    return decoded.select("partition_no", "msg_offset", "repairs", *TRANSACTION_COLUMNS)
