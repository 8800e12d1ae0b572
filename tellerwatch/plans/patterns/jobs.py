"""Jobs that search the archive for suspicious patterns that do not trigger the four rules."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators import patterns
from tellerwatch.plans.inputs import (
    read_archived_transactions,
    read_archived_withdrawals,
    is_hot_account,
)
from tellerwatch.sources.tables import read_table


def trailing_withdrawal_bursts(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find bursts in a trailing window, including those that cross a tumbling window boundary."""
    return patterns.find_trailing_bursts(
        read_archived_withdrawals(spark, data_dir), settings
    )


def customer_withdrawal_bursts(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find customers who spread a burst of withdrawals over several accounts."""
    return patterns.find_customer_bursts(
        read_archived_withdrawals(spark, data_dir), settings
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, *, max_kmh: float = 900.0
) -> DataFrame:
    """Find consecutive withdrawals implying travel above ``max_kmh``, a sign of a cloned card."""
    sites = read_table(spark, data_dir, "city_sites")
    withdrawals = read_archived_withdrawals(spark, data_dir)
    is_hot = is_hot_account(spark, data_dir)
    return patterns.impossible_travel(withdrawals, sites, max_kmh, is_hot)


def split_withdrawals(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find accounts whose withdrawals are each within the high-value limit but exceed it per day."""
    return patterns.find_split_withdrawals(
        read_archived_withdrawals(spark, data_dir), settings.max_amount
    )


def unusual_amounts(
    spark: SparkSession, data_dir: str, *, min_history: int = 5, max_z: float = 3.0
) -> DataFrame:
    """Flag high outliers against each account's withdrawal history, which a fixed limit misses."""
    withdrawals = read_archived_withdrawals(spark, data_dir)
    is_hot = is_hot_account(spark, data_dir)
    return patterns.unusual_amounts(withdrawals, min_history, max_z, is_hot)


def new_city_withdrawals(
    spark: SparkSession, data_dir: str, *, min_history: int = 5
) -> DataFrame:
    """Flag an established account's first withdrawal in each new city."""
    withdrawals = read_archived_withdrawals(spark, data_dir)
    is_hot = is_hot_account(spark, data_dir)
    return patterns.first_city_visits(withdrawals, min_history, is_hot)


def deposit_then_cash_out(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 3_600,
    min_share: float = 0.75,
) -> DataFrame:
    """Find withdrawals that cash out most of a recent deposit, a common money mule pattern."""
    return patterns.find_cash_outs(
        read_archived_transactions(spark, data_dir), within_seconds, min_share
    )


def city_failed_pin_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failed: int = 10,
    factor: int = 3,
    base_hours: int = 24,
) -> DataFrame:
    """Find hourly spikes in failed PIN attempts per city, even if no single account stands out."""
    withdrawals = read_archived_withdrawals(spark, data_dir)
    return patterns.find_failed_pin_spikes(withdrawals, min_failed, factor, base_hours)
