"""Order archived records for publishing to a topic."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.routing import broker_partition
from tellerwatch.functions.times import time_bucket_index
from tellerwatch.operators.messages import encode
from tellerwatch.schemas import DEFAULT_PIN_STATUS, MESSAGE_COLUMNS, TRANSACTION_COLUMNS
from tellerwatch.sources.folders import materialize, create_scratch_folder
from tellerwatch.sources.tables import list_folder_numbers

# Ties on arrival time are broken by the transaction columns.
_PUBLISH_ORDER = ("broker_time", *TRANSACTION_COLUMNS)


def build_topic_log(records: DataFrame, num_partitions: int) -> DataFrame:
    """Build a topic's messages in publish order, partitioned by key with offsets starting at 0.

    The records are shuffled once, into evenly sized ranges of the publish order; a unique ID
    splits even large runs of duplicates. Keys are hashed afterwards because Spark evaluates the
    input of a range shuffle twice. Range boundaries are sampled, so the result is materialized.
    """
    topic_partition = broker_partition(
        F.col("account_id").cast("binary"), num_partitions
    )
    indexed = materialize(
        _prepare_for_publishing(records)
        .withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*_PUBLISH_ORDER, "copy")
        .drop("copy")
        .withColumn("partition_no", topic_partition)
        .sortWithinPartitions("partition_no", *_PUBLISH_ORDER)
        .withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    with_shifts = indexed.join(
        F.broadcast(_compute_offset_shifts(indexed)), ["partition_no", "slice"]
    )
    with_offsets = with_shifts.withColumn("msg_offset", F.col("place") + F.col("shift"))
    return encode(with_offsets).select(*MESSAGE_COLUMNS)


def _compute_offset_shifts(indexed: DataFrame) -> DataFrame:
    """Compute the ``shift`` that maps consecutive row IDs to offsets, per partition and slice."""
    slice_stats = indexed.groupBy("partition_no", "slice").agg(
        F.count("*").alias("messages"), F.min("place").alias("first_place")
    )
    running_count = F.sum("messages").over(
        Window.partitionBy("partition_no").orderBy("slice")
    )
    shift = running_count - F.col("messages") - F.col("first_place")
    return slice_stats.select("partition_no", "slice", shift.alias("shift"))


def iter_time_slices(records: DataFrame, slice_seconds: int) -> Iterator[DataFrame]:
    """Yield messages in arrival-time slices, each of which must be published before the next.

    Within a slice, an account's messages are sorted in a single task. This preserves per-key
    ordering without sending a hot account's whole history to one task. The input is scanned once.
    """
    spark = records.sparkSession
    outgoing = _prepare_for_publishing(records)
    scratch = create_scratch_folder(spark)
    try:
        sliced = outgoing.withColumn(
            "slice", time_bucket_index("broker_time", slice_seconds)
        )
        sliced.write.parquet((scratch / "slices").path, partitionBy="slice")
        for slice_id in list_folder_numbers(scratch / "slices", "slice="):
            path = (scratch / f"slices/slice={slice_id}").path
            slice_records = spark.read.schema(outgoing.schema).parquet(path)
            yield encode(
                slice_records.repartition("account_id").sortWithinPartitions(
                    *_PUBLISH_ORDER
                )
            )
    finally:
        scratch.remove()


def _prepare_for_publishing(records: DataFrame) -> DataFrame:
    keyed = records.filter("account_id IS NOT NULL").fillna(
        {"pin_status": DEFAULT_PIN_STATUS}
    )
    return keyed.select(*TRANSACTION_COLUMNS, F.col("arrived_at").alias("broker_time"))
