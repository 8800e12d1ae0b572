"""Incrementally refresh stored window alerts, recomputing only the affected windows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators.membership import bloom_prefilter, bloom_semi_join
from tellerwatch.operators.rules import (
    ACCOUNT_WINDOW_KEY,
    WINDOW_RULES,
    alert_measure,
    find_alerted_windows,
    explode_fired_rules,
    window_start,
)
from tellerwatch.sources.folders import materialize

COUNTED_ALERT_SCHEMA = (
    "account_id string, reason string, window_start timestamp, alert_count bigint"
)
_ALERT_KEY = ("account_id", "reason", "window_start")


def compute_counted_alerts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute window alerts, each with the ``alert_count`` that triggered it."""
    return _to_counted_alerts(find_alerted_windows(withdrawals, settings), settings)


def find_affected_windows(
    new_withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return the distinct account windows that contain the given withdrawals."""
    return new_withdrawals.select("account_id", window_start(settings)).distinct()


def filter_to_windows(
    withdrawals: DataFrame, windows: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Filter withdrawals to the given account windows, dropping other rows during the scan."""
    windowed = withdrawals.select("*", window_start(settings))
    return bloom_semi_join(windowed, windows, ACCOUNT_WINDOW_KEY).drop("window_start")


def find_changed_alerts(
    stored_alerts: DataFrame,
    withdrawals: DataFrame,
    since: datetime,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Return the alerts to upsert for withdrawals that arrived at or after ``since``.

    Each affected window is recomputed from all its withdrawals rather than incremented, which
    makes the merge idempotent.
    """
    new_withdrawals = withdrawals.filter(
        F.col("arrived_at") >= timestamp_literal(since)
    )
    affected_windows = materialize(find_affected_windows(new_withdrawals, settings))
    recomputed = compute_counted_alerts(
        filter_to_windows(withdrawals, affected_windows, settings), settings
    )
    existing = bloom_prefilter(stored_alerts, affected_windows, ACCOUNT_WINDOW_KEY)
    return recomputed.join(existing, [*_ALERT_KEY, "alert_count"], "anti")


def get_changes_since(versions: DataFrame, batch_id: int) -> DataFrame:
    """Compare each alert's count as of ``batch_id`` with its latest count and label the ``outcome``."""
    old_count = F.col("old_count")
    final_count = F.col("final_count")
    outcome = (
        F.when(old_count.isNull(), "INSERTED")
        .when(old_count != final_count, "UPDATED")
        .otherwise("KEPT")
    )
    as_of_batch_id = F.when(F.col("batch_id") <= batch_id, F.col("batch_id"))
    return (
        versions.groupBy(*_ALERT_KEY)
        .agg(
            F.max_by("alert_count", as_of_batch_id).alias("old_count"),
            F.max_by("alert_count", "batch_id").alias("final_count"),
        )
        .withColumn("outcome", outcome)
    )


def _to_counted_alerts(window_totals: DataFrame, settings: RuleSettings) -> DataFrame:
    alerts = explode_fired_rules(window_totals, settings)
    return alerts.select(*_ALERT_KEY, alert_measure(WINDOW_RULES).alias("alert_count"))
