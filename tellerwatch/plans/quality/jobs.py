"""Jobs that report missing, out-of-order and invalid input that the detector silently ignores."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators import quality
from tellerwatch.operators.messages import decode
from tellerwatch.operators.transactions import filter_valid_transactions
from tellerwatch.plans.inputs import read_stored_messages
from tellerwatch.sources.folders import materialize
from tellerwatch.sources.tables import read_table


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges and when each gap occurred."""
    return quality.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily partition skew and the most frequent key in each partition."""
    return quality.compute_partition_load(read_table(spark, data_dir, "topic_messages"))


def out_of_order_messages(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """List late messages, and future-dated messages whose clock skew closes windows early."""
    transactions = filter_valid_transactions(
        decode(read_stored_messages(spark, data_dir))
    )
    timestamps = transactions.select(
        "partition_no", "msg_offset", "broker_time", "event_time"
    )
    return quality.find_out_of_order_messages(
        materialize(timestamps), settings.lateness_seconds
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing payload fields and JSON types with the declared schema."""
    return quality.profile_schema_drift(read_stored_messages(spark, data_dir))


def field_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and suspect values in the archive by day and field."""
    return quality.profile_field_quality(
        read_table(spark, data_dir, "bank_transactions")
    )
