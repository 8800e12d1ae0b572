"""Detect sequential patterns in an account's withdrawals: sessions, streaks and cooldowns.

Each withdrawal is converted to a single-event session, streak or cooldown (``to_...``), and these
are then merged (``merge_...``). Merged rows can be merged again with later ones, which lets a
streaming query carry them as state between micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.times import (
    MICROS,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from tellerwatch.operators.skew import join_skewed, with_lookback_slice
from tellerwatch.operators.transactions import is_pin_failed
from tellerwatch.sources.folders import ScratchSpace

_ACCOUNT_TIME_KEY = ("account_id", "event_time")
_MESSAGE_ORDER = ("event_time", "partition_no", "msg_offset")


def to_sessions(withdrawals: DataFrame) -> DataFrame:
    """Convert each withdrawal to a session spanning ``first_time`` to ``event_time``."""
    return withdrawals.selectExpr(
        "account_id",
        "event_time AS first_time",
        "event_time",
        "1L AS withdrawal_count",
        "amount AS total_amount",
        "array(city) AS cities",
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge an account's sessions that are at most ``gap_seconds`` apart.

    Sessions that start in the same time bucket of ``gap_seconds`` always merge, so they are
    pre-aggregated without sorting. The per-account sort then has at most one row per bucket.
    """
    bucketed = _aggregate_sessions(
        sessions, time_bucket_index("first_time", gap_seconds)
    )
    account_window = Window.partitionBy("account_id").orderBy("first_time")
    previous_end = F.max("event_time").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "breaks", F.col("first_time") > add_seconds(previous_end, gap_seconds)
    )
    running_frame = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _aggregate_sessions(flagged, F.count_if("breaks").over(running_frame))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    per_city = sessions.withColumn("group", group_key).select(
        "*", F.posexplode("cities").alias("position", "city")
    )
    is_first = F.col("position") == 0
    return (
        per_city.groupBy("account_id", "group")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("event_time").alias("event_time"),
            F.sum(F.when(is_first, F.col("withdrawal_count"))).alias(
                "withdrawal_count"
            ),
            F.sum(F.when(is_first, F.col("total_amount"))).alias("total_amount"),
            F.collect_set("city").alias("cities"),
        )
        .drop("group")
    )


def to_streaks(withdrawals: DataFrame) -> DataFrame:
    """Convert each PIN failure to an open streak of one, and other withdrawals to end markers."""
    failed_at = F.when(is_pin_failed(), F.col("event_time"))
    return withdrawals.select(
        "account_id",
        *_MESSAGE_ORDER,
        is_pin_failed().cast("bigint").alias("attempts"),
        failed_at.alias("first_time"),
        failed_at.alias("last_time"),
        F.when(~is_pin_failed(), F.col("event_time")).alias("ended_at"),
    )


def merge_streaks(streaks: DataFrame, max_attempts: int) -> DataFrame:
    """Merge consecutive failures, and keep the streaks that are open or exceed ``max_attempts``.

    Order matters even for equal timestamps, so rows are range-partitioned on the full sort key
    rather than bucketed by time. The first pass completes the streaks inside a partition. Only an
    account's first and last streak in each partition are merged in the second pass.
    """
    partitioned = streaks.repartitionByRange("account_id", *_MESSAGE_ORDER)
    partial_streaks = _aggregate_streaks(
        partitioned.withColumn("slice", F.spark_partition_id()), _MESSAGE_ORDER
    )
    is_complete = (F.col("streak") > 0) & F.col("ended_at").isNotNull()
    exceeds_max = F.col("attempts") > max_attempts
    position = F.struct("slice", "streak")
    regrouped = partial_streaks.filter(exceeds_max | ~is_complete).withColumns(
        {"position": position, "slice": F.when(is_complete, position)}
    )
    merged = _aggregate_streaks(regrouped, ["position"]).drop("slice", "streak")
    return merged.filter(exceeds_max | F.col("ended_at").isNull())


def _aggregate_streaks(streaks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    slice_window = Window.partitionBy("account_id", "slice").orderBy(*order_by)
    streak_index = F.count("ended_at").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        streaks.withColumn("streak", streak_index)
        .groupBy("account_id", "slice", "streak")
        .agg(
            F.max("event_time").alias("event_time"),
            F.sum("attempts").alias("attempts"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("ended_at").alias("ended_at"),
        )
    )


def find_successes_after_failures(
    attempts: DataFrame, lookback_seconds: int, min_failures: int
) -> DataFrame:
    """Return successes whose account had at least ``min_failures`` failures in the lookback period.

    Adds ``failed_before`` and ``last_failed_at``. Failures with the same timestamp as the success
    are excluded. Failures are pre-aggregated by timestamp to avoid joining a success to each one.
    """
    per_timestamp = attempts.groupBy(*_ACCOUNT_TIME_KEY).agg(
        F.count_if("failed").alias("failures"),
        F.bool_or(~F.col("failed")).alias("succeeded"),
    )
    slice_window = Window.partitionBy("account_id", "slice").orderBy("micros")
    preceding_frame = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = slice_window.rangeBetween(
        Window.unboundedPreceding, -lookback_seconds * MICROS - 1
    )
    failed_before = F.sum("failures").over(preceding_frame) - F.zeroifnull(
        F.sum("failures").over(expired_frame)
    )
    last_failed_at = F.max(F.when(F.col("failures") > 0, F.col("event_time"))).over(
        preceding_frame
    )
    suspicious_times = (
        with_lookback_slice(per_timestamp, lookback_seconds)
        .withColumn("micros", F.unix_micros("event_time"))
        .withColumns({"failed_before": failed_before, "last_failed_at": last_failed_at})
        .filter(
            F.col("succeeded")
            & ~F.col("borrowed")
            & (F.col("failed_before") >= min_failures)
        )
        .select(*_ACCOUNT_TIME_KEY, "failed_before", "last_failed_at")
    )
    successes = attempts.filter("NOT failed").drop("failed")
    return join_skewed(successes, suspicious_times, _ACCOUNT_TIME_KEY).select(
        *successes.columns, "failed_before", "last_failed_at"
    )


def to_cooldowns(withdrawals: DataFrame) -> DataFrame:
    """Convert each withdrawal to an alert at ``event_time`` that covers only that withdrawal."""
    return withdrawals.selectExpr(
        "account_id", "event_time", "1L AS covered", "amount AS max_amount"
    )


def merge_cooldowns(
    cooldowns: DataFrame, cooldown_seconds: int, scratch: ScratchSpace
) -> DataFrame:
    """Merge alerts within a cooldown into the alert that started it, without extending it.

    A time bucket of ``cooldown_seconds`` overlaps at most two of an account's cooldowns, so each
    timestamp is compared with at most two alerts.
    """
    agg_exprs = [
        F.sum("covered").alias("covered"),
        F.max("max_amount").alias("max_amount"),
    ]
    per_timestamp = scratch.store(cooldowns.groupBy(*_ACCOUNT_TIME_KEY).agg(*agg_exprs))
    bucket = time_bucket_index("event_time", cooldown_seconds)
    cooldown_starts = _find_cooldown_starts(
        per_timestamp.select(*_ACCOUNT_TIME_KEY), cooldown_seconds, scratch
    ).select(
        "account_id",
        F.col("event_time").alias("raised_at"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    elapsed_seconds = seconds_between("raised_at", "event_time")
    return (
        join_skewed(
            per_timestamp.withColumn("slot", bucket),
            cooldown_starts,
            ["account_id", "slot"],
        )
        .filter((elapsed_seconds >= 0) & (elapsed_seconds < cooldown_seconds))
        .groupBy("account_id", F.col("raised_at").alias("event_time"))
        .agg(*agg_exprs)
    )


def _find_cooldown_starts(
    events: DataFrame, cooldown_seconds: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the events that raise an alert and start a cooldown.

    Each start depends on the previous one, so pointer jumping is used to avoid scanning a hot
    account in a single task. An event after a full cooldown of inactivity always raises an alert,
    and every event points to the ``next`` start that would follow if it raised one. Each iteration
    follows these pointers and doubles their distance, so a week of back-to-back alerts takes nine
    iterations. Events with no alert and no incoming pointer are pruned.
    """
    slice_window = Window.partitionBy("account_id", "slice").orderBy(
        -F.unix_micros("event_time")
    )
    after_cooldown_frame = slice_window.rangeBetween(
        Window.unboundedPreceding, -cooldown_seconds * MICROS
    )
    follows_gap = (
        seconds_between(F.lead("event_time").over(slice_window), "event_time")
        >= cooldown_seconds
    )
    # A target two or more cooldowns away follows a full cooldown of inactivity and needs no pointer.
    needs_pointer = seconds_between("event_time", "next") < 2 * cooldown_seconds
    pointers = (
        with_lookback_slice(events, 2 * cooldown_seconds)
        .withColumns(
            {
                "next": F.min("event_time").over(after_cooldown_frame),
                "raised": ~F.col("borrowed") & F.coalesce(follows_gap, F.lit(True)),
            }
        )
        .groupBy(*_ACCOUNT_TIME_KEY)
        .agg(
            F.min(F.when(needs_pointer, F.col("next"))).alias("next"),
            F.expr("any(raised) AS raised"),
        )
    )
    has_pending_jumps = F.expr("any(raised AND next IS NOT NULL)")
    while True:
        pointers, should_continue = scratch.store_measured(pointers, has_pending_jumps)
        if not should_continue:
            return pointers.filter("raised")
        targets = pointers.groupBy("account_id", F.col("next").alias("event_time")).agg(
            F.expr("any(raised) AS reached")
        )
        candidates = pointers.join(targets, list(_ACCOUNT_TIME_KEY), "left").filter(
            "raised OR reached IS NOT NULL"
        )
        successors = pointers.selectExpr(
            "account_id", "event_time AS next", "next AS after_next"
        )
        pointers = join_skewed(
            candidates, successors, ["account_id", "next"], "left"
        ).selectExpr(
            *_ACCOUNT_TIME_KEY, "after_next AS next", "raised OR reached AS raised"
        )
