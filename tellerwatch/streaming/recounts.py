"""Run the rules on out-of-order input, such as daily files from many branches.

With a watermark, the first file of a day would close that day's windows for all the other files.
Withdrawals are therefore kept in a table instead of a state store, and each batch recomputes the
windows it affects. No row is ever dropped as late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.times import DAY, time_bucket_index
from tellerwatch.operators.refresh import filter_to_windows, find_affected_windows
from tellerwatch.operators.rules import (
    HIGH_VALUE,
    Rule,
    build_rule_alerts,
    window_start,
)
from tellerwatch.sources.alert_table import AlertTable
from tellerwatch.sources.folders import Folder, ScratchSpace
from tellerwatch.sources.tables import BatchTable, list_folder_numbers
from tellerwatch.streaming.runs import Sink, Source


def run_with_recompute(
    source: Source,
    rules: Sequence[Rule],
    folder: Folder,
    settings: RuleSettings = DEFAULTS,
) -> AlertTable:
    """Write alerts for a source of valid withdrawals, reading only the affected day partitions."""
    withdrawals_table = BatchTable(
        folder / "withdrawals", f"{schemas.VALID_TRANSACTION_SCHEMA}, day bigint"
    )
    alert_table = AlertTable(folder / "alerts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_with_day = batch.withColumn(
            "day", time_bucket_index(window_start(settings), DAY)
        )
        withdrawals_table.append(
            batch_with_day.hint("rebalance", "day"), batch_id, partition_by=["day"]
        )

    def recompute_alerts(batch: DataFrame, batch_id: int) -> None:
        days = list_folder_numbers(withdrawals_table.batch_folder(batch_id), "day=")
        partition_rows = withdrawals_table.read().filter(F.col("day").isin(days))
        with ScratchSpace(folder.spark) as scratch:
            affected_windows = find_affected_windows(batch, settings)
            affected_rows = scratch.store(
                filter_to_windows(partition_rows, affected_windows, settings)
            )
            for rule in rules:
                alerts = build_rule_alerts(
                    rule, batch if rule is HIGH_VALUE else affected_rows, settings
                )
                alert_table.writer(rule)(alerts, batch_id)

    source.run(
        [
            Sink(
                "recounts",
                source.rows,
                withdrawals_table,
                write=write_batch,
                forward=recompute_alerts,
            )
        ]
    )
    return alert_table
