"""Deduplication, incremental loads, upserts and reconciliation for the transaction archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.membership import bloom_prefilter
from tellerwatch.operators.skew import join_skewed, first_per_key
from tellerwatch.schemas import EXPORT_COLUMNS, TRANSACTION_COLUMNS


def first_arrivals(transactions: DataFrame) -> DataFrame:
    """Return the first valid arrival per ID, with its counts of ``copies`` and ``variants``.

    Exact duplicates are aggregated before the first shuffle, so high resend volumes stay cheap.
    Ties on ``arrived_at`` are broken by the remaining columns in ascending order.
    """
    value_columns = [*TRANSACTION_COLUMNS[1:], "event_time"]
    return (
        transactions.groupBy("transaction_id", *value_columns)
        .agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("copies"))
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("arrived_at", *value_columns)).alias("first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select("transaction_id", "first.*", "copies", "variants")
    )


def filter_unarchived(transactions: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the transactions whose ID matches no archive row, valid or invalid.

    ``transactions`` is scanned twice. Only archived IDs that pass a Bloom filter built from the
    incoming IDs are shuffled.
    """
    candidates = bloom_prefilter(
        archive.select("transaction_id"), transactions, ["transaction_id"]
    )
    return transactions.join(candidates.distinct(), "transaction_id", "anti")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the first valid message per transaction ID, in the archive schema."""
    order_by = ["broker_time", "partition_no", "msg_offset"]
    first_messages = first_per_key(messages, ["transaction_id"], order_by)
    return first_messages.select(
        *TRANSACTION_COLUMNS, F.col("broker_time").alias("arrived_at")
    )


def apply_corrections(archive: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert export records (one per ID) into the archive, tagging each row with its ``outcome``.

    Exports have no PIN status, so updated rows keep their existing value. Inserted rows get the
    current time as ``arrived_at``. Updates and inserts use separate joins because Spark cannot
    split a hot key in a full outer join.
    """
    fields = EXPORT_COLUMNS[1:]
    correction = F.col("correction")
    is_unchanged = correction.isNull() | correction.eqNullSafe(F.struct(*fields))
    corrections_by_id = corrections.select(
        "transaction_id", F.struct(*fields).alias("correction")
    )
    corrected = (
        join_skewed(archive, corrections_by_id, ["transaction_id"], "left")
        .withColumn("outcome", F.when(is_unchanged, "KEPT").otherwise("UPDATED"))
        .withColumns({name: F.coalesce(correction[name], name) for name in fields})
        .drop("correction")
    )
    inserted = filter_unarchived(
        corrections.select(*TRANSACTION_COLUMNS), archive
    ).withColumns({"arrived_at": F.current_timestamp(), "outcome": F.lit("INSERTED")})
    return corrected.unionByName(inserted)


def reconcile(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Count valid rows per ID in the topic and the archive, and compare their distinct records."""
    in_topic = F.col("topic_rows") > 0
    in_archive = F.col("archive_rows") > 0
    status = (
        F.when(~in_archive, "TOPIC_ONLY")
        .when(~in_topic, "ARCHIVE_ONLY")
        .when(F.col("all_shared"), "SAME")
        .otherwise("DIFFERENT")
    )
    return (
        topic.select(*TRANSACTION_COLUMNS, F.lit(True).alias("from_topic"))
        .unionByName(
            archive.select(*TRANSACTION_COLUMNS, F.lit(False).alias("from_topic"))
        )
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.count_if("from_topic").alias("topic_rows"),
            F.count_if(~F.col("from_topic")).alias("archive_rows"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("topic_rows").alias("topic_rows"),
            F.sum("archive_rows").alias("archive_rows"),
            F.bool_and(in_topic & in_archive).alias("all_shared"),
        )
        .select("transaction_id", "topic_rows", "archive_rows", status.alias("status"))
    )
