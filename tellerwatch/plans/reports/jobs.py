"""Reports on alerts computed from the archive, pending alerts and the alert store."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators import reports, rules
from tellerwatch.plans.inputs import read_archived_withdrawals, read_pending_alerts
from tellerwatch.sources.folders import materialize
from tellerwatch.sources.tables import read_table


def alert_evidence_rows(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return the withdrawals that triggered each window alert."""
    return reports.get_evidence_rows(
        read_archived_withdrawals(spark, data_dir), settings
    ).select(
        "account_id",
        "reason",
        "window_start",
        "alert_count",
        "transaction_id",
        "event_time",
        "amount",
        "city",
        "pin_status",
    )


def cash_paid_after_alert(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute the payouts preventable by blocking an account from an alert until its window ends."""
    return reports.compute_payouts_after_alert(
        read_archived_withdrawals(spark, data_dir), settings
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Report which rules fire together and which contribute unique detections."""
    return reports.compute_rule_overlap(
        _load_alert_counts(spark, data_dir, settings), settings
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Group each account's alerts in consecutive windows into one incident for investigation."""
    return reports.group_into_incidents(
        _load_alert_counts(spark, data_dir, settings), settings
    )


def top_alerted_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Build a daily work queue of the accounts with the most alerts."""
    return reports.build_work_queue(_load_alert_counts(spark, data_dir, settings), size)


def repeat_offenders(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Enrich each newly alerted account with its history from the alert store."""
    alert_cells = read_table(spark, data_dir, "alert_cells")
    return reports.with_alert_history(
        _load_alert_counts(spark, data_dir, settings), alert_cells
    )


def alert_rollup(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Count alerts and alerted accounts by hour, day and reason, with subtotals."""
    return reports.roll_up_alerts(_load_alert_counts(spark, data_dir, settings))


def city_hotspots(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Rank the cities in each area by the share of their withdrawals that contributed to an alert."""
    sites = read_table(spark, data_dir, "city_sites")
    return reports.rank_city_hotspots(
        read_archived_withdrawals(spark, data_dir), sites, settings
    )


def alert_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts sent to the alert writer by rule and batch."""
    return reports.count_alerts_per_batch(read_table(spark, data_dir, "pending_alerts"))


def alert_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending alerts that share a row key and would overwrite each other in the store."""
    return reports.find_key_collisions(read_pending_alerts(spark, data_dir))


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles from event time or window start to storage, by rule and day."""
    delays = reports.compute_detection_delays(
        read_table(spark, data_dir, "alert_cells")
    )
    return reports.compute_delay_percentiles(materialize(delays))


def _load_alert_counts(
    spark: SparkSession, data_dir: str, settings: RuleSettings
) -> DataFrame:
    return rules.compute_alert_counts(
        read_archived_withdrawals(spark, data_dir), settings
    )
