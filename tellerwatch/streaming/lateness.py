"""Record the withdrawals that rules and monitors skip, so that none is dropped silently."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.times import MICROS, add_seconds, from_micros
from tellerwatch.operators.rules import WINDOW_RULES, Rule, window_start
from tellerwatch.sources.folders import Folder, ScratchSpace
from tellerwatch.sources.tables import BatchTable
from tellerwatch.streaming.runs import Sink, Source

log = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "reason string, cutoff timestamp, seen_rows bigint, dropped_rows bigint, ahead_rows bigint, "
    "newest_before timestamp, newest_after timestamp"
)
_SKIPPED_ROWS_SCHEMA = f"{schemas.VALID_TRANSACTION_SCHEMA}, broker_time timestamp, cause string, missed_by array<string>"


def is_clock_ahead(max_lead_seconds: int | None) -> Column:
    """Whether event time exceeds broker time by more than the limit. False if there is no limit."""
    if max_lead_seconds is None:
        return F.lit(False)
    return F.col("event_time") > add_seconds("broker_time", max_lead_seconds)


def capped_event_time() -> Column:
    """Return the event time, capped at the broker time."""
    return F.least("event_time", "broker_time")


@dataclass(frozen=True)
class WatermarkTracker:
    """Tracks a monitor's watermark, storing one ``progress`` row per batch and the ``late`` rows.

    The watermark is the maximum event time minus the allowed lateness. Event times are capped at
    the broker time, so a terminal with a wrong date cannot cause other rows to be dropped as late.
    """

    folder: Folder
    lateness_seconds: int

    @property
    def progress(self) -> BatchTable:
        return BatchTable(
            self.folder / "progress", "horizon timestamp, late_rows bigint"
        )

    @property
    def late(self) -> BatchTable:
        return BatchTable(
            self.folder / "late",
            f"{schemas.DECODED_MESSAGE_SCHEMA}, event_time timestamp",
        )

    def advance(
        self, batch: DataFrame, batch_id: int, time_col: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, Column]:
        """Record rows whose ``time_col`` is before the watermark as late, then advance it.

        Returns the on-time rows and the new watermark.
        """
        previous_progress = self.progress.read_batch(batch_id - 1).select(
            F.unix_micros("horizon")
        )
        previous_watermark = from_micros(
            previous_progress.first()[0] if self.progress.has(batch_id - 1) else None
        )
        is_late = F.coalesce(time_col < previous_watermark, F.lit(False))
        watermark_expr = (
            F.max(F.unix_micros(capped_event_time())) - self.lateness_seconds * MICROS
        )
        stored_batch, batch_watermark_micros, late_count = scratch.store_measured(
            batch, watermark_expr, F.count_if(is_late)
        )
        if late_count:
            self.late.append(stored_batch.filter(is_late), batch_id)
            log.warning(
                "%s batch %d: %d rows came too late",
                self.folder.path,
                batch_id,
                late_count,
            )
        watermark = F.greatest(previous_watermark, from_micros(batch_watermark_micros))
        metrics = (
            watermark.alias("horizon"),
            F.lit(late_count).cast("bigint").alias("late_rows"),
        )
        self.progress.append(
            self.folder.spark.range(1, numPartitions=1).select(*metrics), batch_id
        )
        return stored_batch.filter(~is_late), watermark


@dataclass(frozen=True)
class SkippedRowLog:
    """Stores the ``rows`` that window rules skip, and metrics per rule and batch in ``figures``.

    A row's ``cause`` is ``LATE`` if its window had closed, or ``AHEAD`` if it failed the clock skew
    check. ``missed_by`` lists the rules that skipped it. Spark's own metric counts groups rather
    than rows and retains no data, so the watermark is also tracked here. This is exact when the
    source has fixed batch boundaries. With a live source each query has its own boundaries, so
    results may differ right at the cutoff.
    """

    folder: Folder
    settings: RuleSettings = DEFAULTS
    max_lead_seconds: int | None = None

    @property
    def figures(self) -> BatchTable:
        return BatchTable(self.folder / "figures", _METRICS_SCHEMA)

    @property
    def rows(self) -> BatchTable:
        return BatchTable(self.folder / "rows", _SKIPPED_ROWS_SCHEMA)

    def sink(self, source: Source, withdrawals: DataFrame) -> Sink:
        """Build the sink that populates both tables from the source's valid withdrawals."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            previous_max_times = self._marks(batch_id - 1)
            # Spark filters late rows using the watermark that the previous batch started with.
            max_event_times = {
                rule: after if source.closes_windows else before
                for rule, (before, after) in previous_max_times.items()
            }
            if self.max_lead_seconds is not None or set(max_event_times.values()) != {
                None
            }:
                if skipped_count := self.rows.append(
                    self._passed_over(batch, max_event_times), batch_id
                ):
                    log.warning(
                        "batch %d: %d withdrawals were passed over",
                        batch_id,
                        skipped_count,
                    )
            rule_metrics = [
                self._figures(rule, max_event_times[rule], previous_max_times[rule][1])
                for rule in previous_max_times
            ]
            totals = batch.agg(F.array(*rule_metrics).alias("per_rule"))
            self.figures.append(totals.select(F.inline("per_rule")), batch_id)

        rows = withdrawals.select(
            *schemas.TRANSACTION_COLUMNS, "event_time", "broker_time"
        )
        return Sink("passed_over", rows, self.figures, write=write_batch)

    def _marks(self, batch_id: int) -> dict[Rule, Sequence[int | None]]:
        """Return each rule's maximum event time before and after the batch."""
        metrics = self.figures.read_batch(batch_id).select(
            "reason", F.unix_micros("newest_before"), F.unix_micros("newest_after")
        )
        times_by_reason = (
            {row[0]: row[1:] for row in metrics.take(len(WINDOW_RULES))}
            if batch_id >= 0
            else {}
        )
        return {
            rule: times_by_reason.get(rule.reason, (None, None))
            for rule in WINDOW_RULES
        }

    def _cutoff(self, max_event_time: int | None) -> Column:
        return add_seconds(from_micros(max_event_time), -self.settings.lateness_seconds)

    def _is_late(self, max_event_time: int | None) -> Column:
        window_end = add_seconds(
            window_start(self.settings), self.settings.window_seconds
        )
        return window_end <= self._cutoff(max_event_time)

    def _passed_over(
        self, batch: DataFrame, max_event_times: dict[Rule, int | None]
    ) -> DataFrame:
        is_ahead = is_clock_ahead(self.max_lead_seconds)
        missed_by = (
            F.when(
                rule.sees() & (is_ahead | self._is_late(max_event_time)), rule.reason
            )
            for rule, max_event_time in max_event_times.items()
        )
        return batch.select(
            "*",
            F.when(is_ahead, "AHEAD").otherwise("LATE").alias("cause"),
            F.array_compact(F.array(*missed_by)).alias("missed_by"),
        ).filter("size(missed_by) > 0")

    def _figures(
        self, rule: Rule, watermark_base_time: int | None, previous_max_time: int | None
    ) -> Column:
        is_ahead = is_clock_ahead(self.max_lead_seconds)
        is_rule_input = rule.sees() & ~is_ahead
        newest_before = from_micros(previous_max_time)
        return F.struct(
            F.lit(rule.reason).alias("reason"),
            self._cutoff(watermark_base_time).alias("cutoff"),
            F.count_if(is_rule_input).alias("seen_rows"),
            F.count_if(is_rule_input & self._is_late(watermark_base_time)).alias(
                "dropped_rows"
            ),
            F.count_if(rule.sees() & is_ahead).alias("ahead_rows"),
            newest_before.alias("newest_before"),
            F.greatest(
                newest_before, F.max(F.when(is_rule_input, F.col("event_time")))
            ).alias("newest_after"),
        )
