"""Streaming monitors for the stored topic. Results include windows and state still open at the end.

Each job resumes from its checkpoint and saved state when given the ``output`` of a previous run.
Withdrawals that arrive too late to be counted are saved in the job's ``late`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators.rules import ACCOUNT_WINDOW_KEY
from tellerwatch.operators.transactions import (
    filter_valid_transactions,
    filter_valid_withdrawals,
)
from tellerwatch.plans.inputs import stream_topic_backlog, replay_topic_by_day
from tellerwatch.sources.folders import resolve_output_folder
from tellerwatch.sources.tables import read_table
from tellerwatch.streaming import trackers, windows
from tellerwatch.streaming.lateness import WatermarkTracker


def stream_deduplicated_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Detect withdrawal bursts after deduplicating messages, so retries do not trigger alerts."""
    return _run_tracker_job(
        spark, data_dir, trackers.DeduplicatedBursts(settings), output, settings
    )


def stream_hopping_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    hop_seconds: int = 60,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Detect withdrawal bursts in hopping windows, so fewer are split by a window boundary."""
    source = stream_topic_backlog(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    withdrawals = filter_valid_withdrawals(source.decoded())
    bursts = windows.find_hopping_bursts(withdrawals, settings, hop_seconds)
    watermark_tracker = WatermarkTracker(folder, settings.lateness_seconds)
    late_rows_sink = windows.build_late_rows_sink(
        withdrawals, hop_seconds, watermark_tracker
    )
    return windows.run_upserts(
        source, bursts, ACCOUNT_WINDOW_KEY, folder / "windows", late_rows_sink
    )


def stream_area_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Maintain withdrawal totals per operating area and window for dashboards."""
    source = stream_topic_backlog(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    withdrawals = filter_valid_withdrawals(source.decoded())
    totals = windows.aggregate_area_totals(
        withdrawals, read_table(spark, data_dir, "city_sites"), settings
    )
    watermark_tracker = WatermarkTracker(folder, settings.lateness_seconds)
    late_rows_sink = windows.build_late_rows_sink(
        withdrawals, settings.window_seconds, watermark_tracker
    )
    return windows.run_upserts(
        source, totals, ["area", "window_start"], folder / "windows", late_rows_sink
    )


def stream_account_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert one profile per account in daily batches to provide context for alerts."""
    folder = resolve_output_folder(spark, output)
    source = replay_topic_by_day(spark, data_dir, folder)
    profiles = windows.build_account_profiles(
        filter_valid_transactions(source.decoded())
    )
    return windows.run_upserts(source, profiles, ["account_id"], folder / "profiles")


def stream_withdrawal_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    gap_seconds: int = 300,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Sessionize withdrawals by account and report high-count sessions, regardless of duration."""
    tracker = trackers.WithdrawalSessions(gap_seconds, settings.max_withdrawals)
    return _run_tracker_job(spark, data_dir, tracker, output, settings)


def stream_failed_pin_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Report streaks of consecutive failed PIN attempts, which also catches slow PIN guessing."""
    tracker = trackers.FailedPinStreaks(settings.max_failed_pins)
    return _run_tracker_job(spark, data_dir, tracker, output, settings)


def stream_cash_after_failed_pin(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    within_seconds: int = 300,
    min_failures: int = 2,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Report successful withdrawals soon after repeated PIN failures, a sign of a guessed PIN."""
    tracker = trackers.CashAfterFailedPin(within_seconds, min_failures)
    return _run_tracker_job(spark, data_dir, tracker, output, settings)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pause_seconds: int = 1_800,
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Emit at most one high-value alert per account per cooldown, counting suppressed alerts."""
    tracker = trackers.AlertCooldown(pause_seconds, settings.max_amount)
    return _run_tracker_job(spark, data_dir, tracker, output, settings)


def _run_tracker_job(
    spark: SparkSession,
    data_dir: str,
    tracker: trackers.Tracker,
    output: str | None,
    settings: RuleSettings,
) -> DataFrame:
    source = stream_topic_backlog(spark, data_dir)
    withdrawals = filter_valid_withdrawals(source.decoded())
    folder = resolve_output_folder(spark, output)
    return trackers.run_tracker(
        source, withdrawals, tracker, folder, settings.lateness_seconds
    )
