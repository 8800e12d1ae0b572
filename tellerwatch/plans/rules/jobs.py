"""Batch jobs that validate archived transactions, apply the four fraud rules and write alerts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.text import comma_list
from tellerwatch.functions.times import add_seconds, timestamp_literal, utc_date
from tellerwatch.operators import refresh, reports, rules
from tellerwatch.plans.inputs import (
    read_archived_transactions,
    read_archived_withdrawals,
)
from tellerwatch.schemas import TRANSACTION_COLUMNS
from tellerwatch.sources.folders import resolve_output_folder
from tellerwatch.sources.tables import BatchTable, write_table


def high_value_withdrawals(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return all withdrawals above the amount threshold, regardless of PIN status."""
    alerts = rules.apply_rule(
        rules.HIGH_VALUE, read_archived_withdrawals(spark, data_dir), settings
    )
    return alerts.select(*TRANSACTION_COLUMNS, "event_time")


def multiple_withdrawals(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find accounts with too many withdrawals in one window, along with the total amount."""
    rule = rules.MULTIPLE_WITHDRAWALS
    alerts = rules.apply_rule(
        rule, read_archived_withdrawals(spark, data_dir), settings
    )
    window_end = add_seconds("window_start", settings.window_seconds).alias(
        "window_end"
    )
    return alerts.select(*rules.ACCOUNT_WINDOW_KEY, window_end, *rule.evidence)


def multiple_cities(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find accounts that withdraw in too many cities in one window, and list the cities."""
    alerts = rules.apply_rule(
        rules.MULTIPLE_CITIES, read_archived_withdrawals(spark, data_dir), settings
    )
    return alerts.withColumn("cities", comma_list("cities"))


def multiple_cities_estimate(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Apply the city rule with an approximate distinct count. The city list is still exact."""
    alerts = multiple_cities(
        spark, data_dir, settings=replace(settings, estimate_cities=True)
    )
    return alerts.withColumnRenamed("city_count", "city_estimate")


def repeated_failed_pin(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find accounts with too many failed PINs in one window. A success resets nothing."""
    withdrawals = read_archived_withdrawals(spark, data_dir)
    return rules.apply_rule(rules.REPEATED_FAILED_PIN, withdrawals, settings)


def account_window_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Write activity per account and window, partitioned by date, with no thresholds applied."""
    activity = reports.summarize_window_activity(
        read_archived_transactions(spark, data_dir), settings
    )
    activity_with_date = activity.withColumn("window_date", utc_date("window_start"))
    written_df = write_table(activity_with_date, output, ["window_date"])
    return written_df.withColumn("cities", comma_list("cities")).drop("window_date")


def backfill_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Apply all four rules to the full archive and write alerts partitioned by reason and date.

    The job is idempotent: a rerun replaces the table, so alerts are never duplicated.
    """
    alerts = rules.build_all_alerts(
        read_archived_withdrawals(spark, data_dir), settings
    )
    alerts_with_date = alerts.withColumn("alert_date", utc_date("alert_time"))
    return write_table(alerts_with_date, output, ["reason", "alert_date"]).select(
        "account_id",
        "reason",
        "alert_time",
        "transaction_id",
        "customer_id",
        "amount",
        "city",
        "withdrawal_count",
        "total_amount",
        "city_count",
        comma_list("cities").alias("cities"),
        "failed_pin_attempts",
    )


def incremental_alert_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Merge records that arrived at or after ``since``, however late, into a window alert table.

    A new table is initialized with the alerts for all earlier arrivals. Each merge then appends
    one batch containing only the changed alerts. Returns the changes since the initial batch.
    """
    withdrawals = read_archived_withdrawals(spark, data_dir)
    table = BatchTable(
        resolve_output_folder(spark, output), refresh.COUNTED_ALERT_SCHEMA
    )
    if not table.batch_ids():
        prior_withdrawals = withdrawals.filter(
            F.col("arrived_at") < timestamp_literal(since)
        )
        table.append(refresh.compute_counted_alerts(prior_withdrawals, settings), 0)
    changes = refresh.find_changed_alerts(table.read(), withdrawals, since, settings)
    table.append(changes, max(table.batch_ids(), default=0) + 1)
    return refresh.get_changes_since(table.read(), 0)
