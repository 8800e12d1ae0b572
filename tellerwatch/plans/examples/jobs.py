"""Example invocations of jobs that take a timestamp or key, for the week of 3 March 2025.

The examples show typical arguments and give reproducible results. The CLI exposes only the
underlying jobs, which do not hard-code any of these values.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.operators.rules import RULES
from tellerwatch.plans.detector import jobs as detector
from tellerwatch.plans.rules import jobs as rules
from tellerwatch.plans.scoring import jobs as scoring
from tellerwatch.plans.store import jobs as store

WEEK_START = datetime(2025, 3, 3)
POOLED_ACCOUNT = "AC1000000000"


def detect_stream_restart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stop the detector mid-window just after noon on Thursday, then resume it."""
    stop_at = datetime(2025, 3, 6, 12, 2, 30)
    return detector.detect_stream_restart(spark, data_dir, stop_at, output=output)


def stream_from_latest_offsets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Subscribe a new consumer to the topic at the start of Tuesday."""
    return detector.stream_from_latest_offsets(
        spark, data_dir, datetime(2025, 3, 4), output=output
    )


def incremental_alert_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update earlier alerts with the records that arrived from Wednesday onward."""
    return rules.incremental_alert_refresh(
        spark, data_dir, datetime(2025, 3, 5), output=output
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a fraud model on weekday data and score the weekend data."""
    return scoring.fraud_score_model(
        spark, data_dir, datetime(2025, 3, 8), output=output
    )


def write_alert_cells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write pending alerts to a new store, using ``WEEK_START`` as the detection time."""
    return store.write_alert_cells(spark, data_dir, output=output, clock=WEEK_START)


def upsert_alert_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert pending alerts into the store, using ``WEEK_START`` as the detection time."""
    return store.upsert_alert_store(spark, data_dir, output=output, clock=WEEK_START)


def alert_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the pooled account's first three alerts for each reason."""
    start_keys = [f"{POOLED_ACCOUNT}_{rule.reason}_" for rule in RULES]
    return store.alert_range_lookup(spark, data_dir, start_keys)


def expire_alert_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Move alerts dated before February out of the live store."""
    return store.expire_alert_store(
        spark, data_dir, datetime(2025, 2, 1), output=output
    )
