"""Track sequential patterns in each account's withdrawals across micro-batches.

Spark's built-in session windows and per-key state functions send all of an account's rows in a
batch to one task, which a hot key such as a pooled account would overload. A tracker instead runs
a skew-safe batch operator on each micro-batch, together with the few state rows saved by the
previous batch.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import exceeds
from tellerwatch.functions.times import add_seconds
from tellerwatch.operators import sequences
from tellerwatch.operators.rules import (
    MULTIPLE_WITHDRAWALS,
    account_windows,
    window_start,
)
from tellerwatch.operators.transactions import is_pin_accepted, is_pin_failed
from tellerwatch.sources.folders import Folder, ScratchSpace
from tellerwatch.sources.tables import BatchTable
from tellerwatch.streaming.lateness import WatermarkTracker
from tellerwatch.streaming.runs import Sink, Source

log = logging.getLogger(__name__)


class Tracker(ABC):
    """A pattern detector that splits its input into final results and state for the next batch."""

    result_schema: ClassVar[str]

    def sees(self) -> Column:
        """Whether a withdrawal is relevant to the pattern."""
        return F.lit(True)

    @abstractmethod
    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        """Map each withdrawal to the tracker's state schema, which includes ``event_time``."""

    @abstractmethod
    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return results that no row at or after the watermark can change, and the next state."""

    @abstractmethod
    def finish(self, rows: DataFrame) -> DataFrame:
        """Return the results for the given rows, assuming no more input arrives."""


def run_tracker(
    source: Source,
    withdrawals: DataFrame,
    tracker: Tracker,
    folder: Folder,
    lateness_seconds: int = DEFAULTS.lateness_seconds,
) -> DataFrame:
    """Run the tracker over the stream and return all its results, including those not yet final.

    Rows at or after the watermark (see `WatermarkTracker`) may arrive in any order, and
    future-dated rows are included. A row that arrives in a later batch and is behind the watermark
    is written to the ``late`` table instead, and counted in ``progress``.
    """
    rows = withdrawals.filter(tracker.sees()).drop("msg_key", "msg_value")
    state_schema = tracker.prepare(rows).schema.toNullable().toDDL()
    state_table = BatchTable(folder / "carried", state_schema, keep_empty=True)
    results_table = BatchTable(folder / "settled", tracker.result_schema)
    watermark_tracker = WatermarkTracker(folder, lateness_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(folder.spark) as scratch:
            on_time_rows, watermark = watermark_tracker.advance(
                batch, batch_id, F.col("event_time"), scratch
            )
            combined_rows = state_table.read_batch(batch_id - 1).unionByName(
                tracker.prepare(on_time_rows)
            )
            results, next_state = tracker.advance(combined_rows, watermark, scratch)
            result_count = results_table.append(results, batch_id)
            state_count = state_table.append(next_state, batch_id)
        log.info(
            "%s batch %d: %d results, %d rows carried on",
            tracker,
            batch_id,
            result_count,
            state_count,
        )

    source.run([Sink(type(tracker).__name__, rows, state_table, write=write_batch)])
    last_batch_id = max(state_table.batch_ids(), default=-1)
    final_results = (
        results_table.read().filter(F.col("batch_id") <= last_batch_id).drop("batch_id")
    )
    return final_results.unionByName(
        tracker.finish(state_table.read_batch(last_batch_id))
    )


@dataclass(frozen=True)
class WithdrawalSessions(Tracker):
    """Sessions of more than ``max_withdrawals`` withdrawals with no gap above ``gap_seconds``."""

    gap_seconds: int = 300
    max_withdrawals: int = DEFAULTS.max_withdrawals

    result_schema = (
        "account_id string, first_time timestamp, last_time timestamp, withdrawal_count bigint, "
        "total_amount double, city_count bigint"
    )

    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        return sequences.to_sessions(withdrawals)

    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        is_open = add_seconds("event_time", self.gap_seconds) >= watermark
        sessions = sequences.merge_sessions(rows, self.gap_seconds)
        candidates = scratch.store(sessions.filter(is_open | self._is_long()))
        return self._report(candidates.filter(~is_open)), candidates.filter(is_open)

    def finish(self, rows: DataFrame) -> DataFrame:
        return self._report(sequences.merge_sessions(rows, self.gap_seconds))

    def _is_long(self) -> Column:
        return F.col("withdrawal_count") > self.max_withdrawals

    def _report(self, sessions: DataFrame) -> DataFrame:
        return sessions.filter(self._is_long()).select(
            "account_id",
            "first_time",
            F.col("event_time").alias("last_time"),
            "withdrawal_count",
            "total_amount",
            F.size("cities").cast("bigint").alias("city_count"),
        )


@dataclass(frozen=True)
class FailedPinStreaks(Tracker):
    """Streaks of more than ``max_failed_pins`` consecutive PIN failures, with no time limit."""

    max_failed_pins: int = DEFAULTS.max_failed_pins

    result_schema = (
        "account_id string, first_time timestamp, last_time timestamp, attempts bigint, "
        "ended_at timestamp"
    )

    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        return sequences.to_streaks(withdrawals)

    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        is_pending = F.col("event_time") >= watermark
        streaks = scratch.store(
            sequences.merge_streaks(rows.filter(~is_pending), self.max_failed_pins)
        )
        is_open = F.col("ended_at").isNull()
        next_state = streaks.filter(is_open).unionByName(
            rows.filter(is_pending), allowMissingColumns=True
        )
        return self._report(streaks.filter(~is_open)), next_state

    def finish(self, rows: DataFrame) -> DataFrame:
        return self._report(sequences.merge_streaks(rows, self.max_failed_pins))

    def _report(self, streaks: DataFrame) -> DataFrame:
        long_streaks = streaks.filter(F.col("attempts") > self.max_failed_pins)
        return long_streaks.select(
            "account_id", "first_time", "last_time", "attempts", "ended_at"
        )


@dataclass(frozen=True)
class CashAfterFailedPin(Tracker):
    """Successful withdrawals at most ``within_seconds`` after ``min_failures`` PIN failures."""

    within_seconds: int = 300
    min_failures: int = 2

    result_schema = (
        "partition_no bigint, msg_offset bigint, transaction_id string, account_id string, "
        "event_time timestamp, amount double, failed_before bigint, last_failed_at timestamp"
    )

    def sees(self) -> Column:
        return is_pin_failed() | is_pin_accepted()

    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        return withdrawals.select(
            "partition_no",
            "msg_offset",
            "transaction_id",
            "account_id",
            "event_time",
            "amount",
            is_pin_failed().alias("failed"),
        )

    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        is_pending = F.col("event_time") >= watermark
        may_match = F.col("failed") & (
            add_seconds("event_time", self.within_seconds) >= watermark
        )
        return self.finish(rows.filter(~is_pending)), rows.filter(
            is_pending | may_match
        )

    def finish(self, rows: DataFrame) -> DataFrame:
        return sequences.find_successes_after_failures(
            rows, self.within_seconds, self.min_failures
        )


@dataclass(frozen=True)
class AlertCooldown(Tracker):
    """High-value alerts, throttled to one per account every ``pause_seconds``."""

    pause_seconds: int = 1_800
    max_amount: float = DEFAULTS.max_amount

    result_schema = (
        "account_id string, raised_at timestamp, covered bigint, max_amount double"
    )

    def sees(self) -> Column:
        return exceeds(F.col("amount"), self.max_amount)

    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        return sequences.to_cooldowns(withdrawals)

    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        is_pending = F.col("event_time") >= watermark
        merged = sequences.merge_cooldowns(
            rows.filter(~is_pending), self.pause_seconds, scratch
        )
        cooldowns = scratch.store(merged)
        is_expired = add_seconds("event_time", self.pause_seconds) <= watermark
        next_state = cooldowns.filter(~is_expired).unionByName(rows.filter(is_pending))
        return (
            cooldowns.filter(is_expired).withColumnRenamed("event_time", "raised_at"),
            next_state,
        )

    def finish(self, rows: DataFrame) -> DataFrame:
        cooldowns = sequences.merge_cooldowns(
            rows, self.pause_seconds, ScratchSpace(rows.sparkSession)
        )
        return cooldowns.withColumnRenamed("event_time", "raised_at")


@dataclass(frozen=True)
class DeduplicatedBursts(Tracker):
    """Withdrawal bursts in which duplicate messages are counted once.

    Event time is part of the deduplication key, so IDs are evicted when their window closes.
    Unlike Spark's streaming deduplication, this reduces duplicates before the shuffle.
    """

    settings: RuleSettings = DEFAULTS

    result_schema = "account_id string, window_start timestamp, withdrawal_count bigint"

    def prepare(self, withdrawals: DataFrame) -> DataFrame:
        return withdrawals.select("account_id", "transaction_id", "event_time")

    def advance(
        self, rows: DataFrame, watermark: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        is_open = (
            add_seconds(window_start(self.settings), self.settings.window_seconds)
            > watermark
        )
        return self.finish(rows.filter(~is_open)), rows.filter(is_open).distinct()

    def finish(self, rows: DataFrame) -> DataFrame:
        counts = account_windows(rows.distinct(), ["withdrawal_count"], self.settings)
        return counts.filter(MULTIPLE_WITHDRAWALS.fires(self.settings))
