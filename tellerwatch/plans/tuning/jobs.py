"""Jobs that analyze the archive to tune thresholds, window durations and allowed lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.text import comma_list
from tellerwatch.operators import estimates, tuning
from tellerwatch.operators.transactions import is_pin_failed, with_area, with_verdict
from tellerwatch.plans.inputs import read_archived_withdrawals
from tellerwatch.sources.tables import read_table, write_table


def alerts_by_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each row of ``rule_settings`` would have raised."""
    candidate_settings = read_table(spark, data_dir, "rule_settings")
    return tuning.backtest(
        read_archived_withdrawals(spark, data_dir), candidate_settings
    )


def lateness_allowance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    allowances: Sequence[int] = (0, 120, 600, 3_600, 86_400),
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Count the rows and alerts that would be dropped at each allowed lateness, in seconds."""
    return tuning.sweep_allowed_lateness(
        read_archived_withdrawals(spark, data_dir), allowances, settings
    )


def alerts_caused_by_repeats(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find window alerts that fire only because of duplicate transactions."""
    return tuning.find_alerts_from_duplicates(
        read_archived_withdrawals(spark, data_dir), settings
    )


def alerts_caused_by_spelling(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find city alerts that fire only because of spelling variants of the same city."""
    alerts = tuning.find_alerts_from_spelling(
        read_archived_withdrawals(spark, data_dir), settings
    )
    return alerts.withColumn("clean_cities", comma_list("clean_cities"))


def rule_precision_recall(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall against analyst verdicts, per rule and for all four combined."""
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    return tuning.compute_precision_recall(
        read_archived_withdrawals(spark, data_dir), verdicts, settings
    )


def learn_amount_threshold(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Learn the best high-value threshold for each area from analyst verdicts."""
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    labeled_df = with_verdict(_read_withdrawals_with_area(spark, data_dir), verdicts)
    return tuning.find_best_amount_limits(labeled_df, settings.max_amount)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Estimate amount percentiles per city for comparison with the high-value threshold."""
    return estimates.estimate_amount_quantiles(
        read_archived_withdrawals(spark, data_dir), settings.max_amount
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct withdrawing accounts per area and day, the denominator for alert rates.

    The stored sketches can be merged over any longer period or wider region without rescanning
    the archive.
    """
    sketches = estimates.build_account_sketches(
        _read_withdrawals_with_area(spark, data_dir)
    )
    return estimates.merge_account_sketches(write_table(sketches, output))


def approx_failed_pin_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the accounts, customers and cities with more than ``share`` of all failed PINs."""
    failures = read_archived_withdrawals(spark, data_dir).filter(is_pin_failed())
    heavy_hitters = estimates.find_heavy_hitters(
        failures, ["account_id", "customer_id", "city"], share
    )
    return heavy_hitters.withColumnsRenamed(
        {"count": "attempts_estimate", "all": "all_attempts"}
    )


def _read_withdrawals_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = read_table(spark, data_dir, "city_sites")
    return with_area(read_archived_withdrawals(spark, data_dir), sites)
