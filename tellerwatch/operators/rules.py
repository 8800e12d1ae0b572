"""The four detection rules. Each takes a batch or streaming DataFrame of valid withdrawals."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import exceeds
from tellerwatch.functions.text import distinct_sketch, sorted_set
from tellerwatch.functions.times import floor_time
from tellerwatch.operators.transactions import is_pin_failed


@dataclass(frozen=True)
class Rule:
    """A detection rule that fires when its measure exceeds its threshold.

    Attributes:
        reason: Reason code set on the rule's alerts.
        measure: Name of the column compared with the threshold.
        limit: Name of the `RuleSettings` field that holds the threshold.
        evidence: Supporting columns included in the rule's alerts.
        failed_only: Whether the rule applies only to withdrawals with a failed PIN.
    """

    reason: str
    measure: str
    limit: str
    evidence: tuple[str, ...]
    failed_only: bool = False

    def sees(self) -> Column:
        """Return a predicate matching the withdrawals that the rule applies to."""
        return is_pin_failed() if self.failed_only else F.lit(True)

    def fires(self, settings: RuleSettings, measure: Column | None = None) -> Column:
        """Return whether the measure (by default the rule's own column) exceeds the threshold."""
        measure = F.col(self.measure) if measure is None else measure
        threshold = getattr(settings, self.limit)
        return (
            exceeds(measure, threshold) if self is HIGH_VALUE else measure > threshold
        )


HIGH_VALUE = Rule(
    "HIGH_VALUE_WITHDRAWAL",
    measure="amount",
    limit="max_amount",
    evidence=(
        "transaction_id",
        "customer_id",
        "transaction_type",
        "amount",
        "city",
        "pin_status",
    ),
)
MULTIPLE_WITHDRAWALS = Rule(
    "MULTIPLE_WITHDRAWALS",
    measure="withdrawal_count",
    limit="max_withdrawals",
    evidence=("withdrawal_count", "total_amount"),
)
MULTIPLE_CITIES = Rule(
    "MULTIPLE_CITIES",
    measure="city_count",
    limit="max_cities",
    evidence=("city_count", "cities"),
)
REPEATED_FAILED_PIN = Rule(
    "REPEATED_FAILED_PIN",
    measure="failed_pin_attempts",
    limit="max_failed_pins",
    evidence=("failed_pin_attempts",),
    failed_only=True,
)
WINDOW_RULES = (MULTIPLE_WITHDRAWALS, MULTIPLE_CITIES, REPEATED_FAILED_PIN)
RULES = (HIGH_VALUE, *WINDOW_RULES)

ACCOUNT_WINDOW_KEY = ("account_id", "window_start")
_WINDOW_MEASURES = tuple(rule.measure for rule in WINDOW_RULES)

# HyperLogLog precision, giving a standard error of 1.6%.
_CITY_SKETCH_BITS = 12


def window_start(settings: RuleSettings, time_col: str = "event_time") -> Column:
    """Return the start of the timestamp's clock-aligned tumbling window (end exclusive)."""
    return floor_time(time_col, settings.window_seconds).alias("window_start")


def clamp_after_epoch(time_col: Column | str) -> Column:
    """Clamp a timestamp to at least one second after the Unix epoch, for watermarking.

    Spark's watermark starts at the epoch, so events from a terminal whose clock was reset would
    otherwise be late even in the first micro-batch. Later timestamps are unchanged.
    """
    return F.greatest(time_col, F.timestamp_seconds(F.lit(1)))


def with_watermark(
    stream: DataFrame, time_col: Column | str, delay_seconds: int
) -> DataFrame:
    """Add ``stream_time`` and define a watermark on it with the given delay."""
    timestamped = stream.withColumn("stream_time", clamp_after_epoch(time_col))
    return timestamped.withWatermark("stream_time", f"{delay_seconds} seconds")


def group_by_window(df: DataFrame, settings: RuleSettings, *keys: str) -> GroupedData:
    """Group by the keys and ``window_start``.

    On a stream, once the watermark passes a window, its state is evicted and late rows are
    dropped. Only rows in ``df`` advance the watermark, so each rule tracks event time separately.
    """
    if not df.isStreaming:
        return df.groupBy(*keys, window_start(settings))
    if "stream_time" not in df.columns:
        df = with_watermark(df, "event_time", settings.lateness_seconds)
    window = F.window("stream_time", f"{settings.window_seconds} seconds")
    return df.groupBy(window, *keys, window_start(settings))


def account_windows(
    withdrawals: DataFrame,
    measures: Sequence[str],
    settings: RuleSettings = DEFAULTS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the requested window rule measures and evidence columns per account and window."""
    if settings.estimate_cities:
        city_count = F.hll_sketch_estimate(distinct_sketch("city", _CITY_SKETCH_BITS))
    elif "cities" in measures or withdrawals.isStreaming:
        city_count = F.size(F.collect_set("city")).cast("bigint")
    else:
        city_count = F.count_distinct("city")
    agg_exprs = {
        "withdrawal_count": F.count("*"),
        "total_amount": F.sum("amount"),
        "city_count": city_count,
        "cities": sorted_set("city"),
        "failed_pin_attempts": F.count_if(is_pin_failed()),
    }
    grouped = group_by_window(withdrawals, settings, "account_id", *also_by)
    totals = grouped.agg(*(agg_exprs[name].alias(name) for name in measures))
    return totals.select(*ACCOUNT_WINDOW_KEY, *also_by, *measures)


def apply_rule(
    rule: Rule, withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return a rule's matches: withdrawals for the high-value rule, otherwise account windows."""
    if rule is HIGH_VALUE:
        return withdrawals.filter(rule.fires(settings))
    totals = account_windows(withdrawals.filter(rule.sees()), rule.evidence, settings)
    return totals.filter(rule.fires(settings))


def build_rule_alerts(
    rule: Rule, withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Build one rule's alerts with ``account_id``, ``reason``, ``alert_time`` and evidence."""
    if rule is HIGH_VALUE:
        time_exprs = ["event_time AS alert_time", "txn_time"]
    else:
        time_exprs = ["window_start AS alert_time", "string(NULL) AS txn_time"]
    matches = apply_rule(rule, withdrawals, settings)
    return matches.selectExpr(
        "account_id", f"'{rule.reason}' AS reason", *time_exprs, *rule.evidence
    )


def any_window_rule_fires(settings: RuleSettings) -> Column:
    """Return whether any window rule fires on an account window. Requires all three measures."""
    return reduce(operator.or_, (rule.fires(settings) for rule in WINDOW_RULES))


def find_alerted_windows(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return the account windows on which any window rule fires, with all three measures."""
    totals = account_windows(withdrawals, _WINDOW_MEASURES, settings)
    return totals.filter(any_window_rule_fires(settings))


def contributes_to_alert(rule: Rule, settings: RuleSettings) -> Column:
    """Return whether a withdrawal joined to its window's measures contributes to a rule's alert."""
    return rule.sees() & rule.fires(settings)


def explode_fired_rules(
    totals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Explode each account window into one row per window rule that fires, with its ``reason``."""
    alerted = totals.filter(any_window_rule_fires(settings))
    reason = F.explode(_window_reasons(settings))
    return alerted.withColumn("reason", reason).filter("reason IS NOT NULL")


def _window_reasons(settings: RuleSettings) -> Column:
    return F.array(
        *(F.when(rule.fires(settings), rule.reason) for rule in WINDOW_RULES)
    )


def alert_measure(rules: Sequence[Rule] = RULES) -> Column:
    """Return the amount or count that an alert's rule compared with its threshold."""
    reason = F.col("reason")
    return F.coalesce(
        *(F.when(reason == rule.reason, F.col(rule.measure)) for rule in rules)
    )


def compute_alert_counts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Count ``alerts`` per ``account_id``, ``reason`` and ``alert_time`` in a single scan.

    A high-value withdrawal is aggregated twice: once by window and once by its own event time.
    """
    null_timestamp = F.lit(None).cast("timestamp")
    group_keys = F.when(
        HIGH_VALUE.fires(settings), F.array(null_timestamp, "event_time")
    )
    exploded = withdrawals.withColumn("high_at", F.explode_outer(group_keys))
    totals = account_windows(exploded, _WINDOW_MEASURES, settings, also_by=["high_at"])
    is_high_value = F.col("high_at").isNotNull()
    reasons = F.when(is_high_value, F.lit([HIGH_VALUE.reason])).otherwise(
        _window_reasons(settings)
    )
    return (
        totals.filter(is_high_value | any_window_rule_fires(settings))
        .select(
            "account_id",
            F.explode(reasons).alias("reason"),
            F.coalesce("high_at", "window_start").alias("alert_time"),
            F.when(is_high_value, F.col("withdrawal_count"))
            .otherwise(1)
            .alias("alerts"),
        )
        .filter("reason IS NOT NULL")
    )


def build_all_alerts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Build all four rules' alerts in batch mode. The three window rules share one aggregation."""
    reason_by_column = {
        name: rule.reason for rule in WINDOW_RULES for name in rule.evidence
    }
    fired = explode_fired_rules(
        account_windows(withdrawals, list(reason_by_column), settings), settings
    )
    window_alerts = fired.withColumnRenamed("window_start", "alert_time").withColumns(
        {
            name: F.when(F.col("reason") == reason, F.col(name))
            for name, reason in reason_by_column.items()
        }
    )
    high_value_alerts = build_rule_alerts(HIGH_VALUE, withdrawals, settings)
    return high_value_alerts.unionByName(window_alerts, allowMissingColumns=True)
