"""Read and write the message topic, either in Kafka or stored as Parquet.

Both sources use `schemas.MESSAGE_SCHEMA`. Kafka requires Spark's ``spark-sql-kafka-0-10`` package.
"""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch import schemas
from tellerwatch.sources.folders import UNLIMITED_FILE_AGE, Folder

DEFAULT_TOPIC = "bank-transactions"
DEFAULT_PARTITIONS = 3

# Compressed sizes: the minimum that justifies a task, and the size at which a scan creates one.
_MIN_TASK_BYTES = 256 << 10
_SCAN_TASK_BYTES = 3 << 20

_MAX_MESSAGES_PER_TASK = 1_000_000


def build_kafka_options(servers: str, topic: str, tasks: int) -> dict[str, str]:
    """Build Kafka source options that start at the latest offsets and tolerate expired messages.

    ``minPartitions`` spreads decoding over many tasks when partitions are few or skewed.
    ``maxOffsetsPerTrigger`` limits the batch size when catching up after an outage.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": str(tasks),
        "maxOffsetsPerTrigger": str(tasks * _MAX_MESSAGES_PER_TASK),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast Kafka's columns to match the message schema."""
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "CAST(partition AS bigint) AS partition_no",
        "offset AS msg_offset",
        "timestamp AS broker_time",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Select the key and value for Spark's Kafka writer. Kafka assigns partitions by key."""
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


def stream_kafka(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream messages from a Kafka topic."""
    options = build_kafka_options(servers, topic, spark.sparkContext.defaultParallelism)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def send_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Write encoded messages to Kafka, preserving per-task order even if the producer retries."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.enable.idempotence": True,
        "topic": topic,
    }
    to_kafka_records(messages).write.format("kafka").options(**options).save()


def stream_messages(folder: Folder) -> DataFrame:
    """Stream stored messages from one Parquet file, or from a folder as files land in it."""
    path = folder.path
    if folder.is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    is_partitioned = not folder.is_file() and bool(folder.names("partition_no="))
    reader = folder.spark.readStream.schema(schemas.MESSAGE_SCHEMA).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.option("recursiveFileLookup", not is_partitioned).parquet(path)


def repartition_for_decoding(messages: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition stored messages when a scan of ``size_bytes`` would leave cores idle.

    Parsing costs far more than this shuffle. Input that already uses all cores is left unchanged.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    if tasks < 2 or size_bytes >= cores * _SCAN_TASK_BYTES:
        return messages
    return messages.repartition(tasks, "partition_no", "msg_offset")
