"""The detector job: reads messages and writes a feed of valid transactions and an alert table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators.cells import to_deduplicated_cells
from tellerwatch.operators.rules import HIGH_VALUE, RULES, Rule, build_rule_alerts
from tellerwatch.operators.transactions import (
    is_withdrawal,
    filter_valid_transactions,
    filter_valid_withdrawals,
)
from tellerwatch.sources.alert_table import AlertTable
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.hbase import HBaseStore
from tellerwatch.sources.tables import BatchTable
from tellerwatch.streaming.lateness import SkippedRowLog, is_clock_ahead
from tellerwatch.streaming.runs import Backlog, Sink, Source

_FEED_SCHEMA = f"{schemas.VALID_TRANSACTION_SCHEMA}, broker_time timestamp"


@dataclass(frozen=True)
class Detector:
    """A resumable streaming job that stores its feed, alerts and checkpoints in one folder.

    Attributes:
        shown_rows: Number of transactions the feed prints per batch; 0 disables printing.
        clock: A fixed detection time for the alerts, used instead of the write time.
        store: Optional HBase store that receives each batch's cells after the alert table commit.
        max_lead_seconds: If set, the window rules skip withdrawals whose event time is more than
            this far ahead of the broker time. Otherwise, one terminal set to a future year would
            advance the watermark and close all their windows.
    """

    folder: Folder
    settings: RuleSettings = DEFAULTS
    shown_rows: int = 20
    clock: datetime | None = None
    store: HBaseStore | None = None
    max_lead_seconds: int | None = None

    @property
    def feed(self) -> BatchTable:
        return BatchTable(self.folder / "feed", _FEED_SCHEMA, keep_empty=True)

    @property
    def alerts(self) -> AlertTable:
        return AlertTable(self.folder / "alerts", self.clock)

    @property
    def passed_over(self) -> SkippedRowLog:
        return SkippedRowLog(
            self.folder / "passed_over", self.settings, self.max_lead_seconds
        )

    def run(self, source: Source) -> None:
        """Run the feed, the four rules and the skipped-row log until any query stops.

        For a backlog, the other queries read the feed, so each message is parsed once. Otherwise
        they read the source directly, which avoids waiting for the feed and listing its
        ever-growing folder on every batch.
        """
        transactions = filter_valid_transactions(source.decoded())
        feed_sinks = [self.feed_sink(transactions)]
        reads_feed = isinstance(source, Backlog)
        rule_input = self.feed.read_stream() if reads_feed else transactions
        withdrawals = rule_input.filter(is_withdrawal())
        withdrawal_sinks = [
            *self.rule_sinks(withdrawals),
            self.passed_over.sink(source, withdrawals),
        ]
        if reads_feed:
            source.run(feed_sinks, withdrawal_sinks)
        else:
            source.run(feed_sinks + withdrawal_sinks)

    def run_rules(
        self, source: Source, rules: Sequence[Rule], accounted: bool = True
    ) -> None:
        """Run the given rules without the feed, recording skipped rows if ``accounted`` is true."""
        withdrawals = filter_valid_withdrawals(source.decoded())
        skipped_row_sinks = (
            [self.passed_over.sink(source, withdrawals)] if accounted else []
        )
        source.run(self.rule_sinks(withdrawals, rules) + skipped_row_sinks)

    def feed_sink(self, transactions: DataFrame) -> Sink:
        """Build a sink that appends valid transactions to the feed and previews each batch."""
        rows = transactions.select(
            *schemas.TRANSACTION_COLUMNS, "event_time", "broker_time"
        )
        return Sink(
            "feed", rows, self.feed, forward=self._show if self.shown_rows else None
        )

    def rule_sinks(
        self, withdrawals: DataFrame, rules: Sequence[Rule] = RULES
    ) -> list[Sink]:
        """Build one sink per rule over a stream of valid withdrawals.

        A window rule fires as soon as its threshold is exceeded, and again in each batch that
        updates the window. The rules cannot share a query, since they would then share a watermark.
        """
        return [self._rule_sink(rule, withdrawals) for rule in rules]

    def _rule_sink(self, rule: Rule, withdrawals: DataFrame) -> Sink:
        if rule is not HIGH_VALUE:
            withdrawals = withdrawals.filter(~is_clock_ahead(self.max_lead_seconds))
        return Sink(
            rule.reason.lower(),
            build_rule_alerts(rule, withdrawals, self.settings),
            self.alerts.of_rule(rule),
            output_mode="append" if rule is HIGH_VALUE else "update",
            write=self.alerts.writer(rule),
            forward=partial(self._put_cells, rule) if self.store else None,
        )

    def _show(self, batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.select(*schemas.TRANSACTION_COLUMNS).show(self.shown_rows, truncate=False)

    def _put_cells(self, rule: Rule, batch: DataFrame, batch_id: int) -> None:
        alerts = batch.withColumns(
            {"reason": F.lit(rule.reason), "batch_id": F.lit(batch_id)}
        )
        self.store.put(to_deduplicated_cells(alerts))
