"""The typed alert table that the detector writes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.operators.alerts import detection_time, get_latest_alerts, row_key
from tellerwatch.operators.cells import to_deduplicated_cells
from tellerwatch.operators.rules import Rule
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.tables import BatchTable

log = logging.getLogger(__name__)

_SCHEMA = f"row_key string, {schemas.ALERT_SCHEMA}, detected_at timestamp"


@dataclass(frozen=True)
class AlertTable:
    """Full alert history, partitioned as ``reason=R/batch_id=N`` with files sorted by row key.

    Alerts are not deduplicated by row key. ``clock`` overrides the detection time, which
    defaults to the write time.
    """

    folder: Folder
    clock: datetime | None = None

    def of_rule(self, rule: Rule) -> BatchTable:
        return BatchTable(self.folder / f"reason={rule.reason}", _SCHEMA)

    def writer(self, rule: Rule) -> Callable[[DataFrame, int], int]:
        """Return an idempotent batch writer for the rule.

        The writer adds ``row_key`` and ``detected_at`` and returns the number of rows written.
        """
        table = self.of_rule(rule)
        metadata_columns = {
            "row_key": row_key(),
            "detected_at": detection_time(self.clock),
        }

        def write_batch(alerts: DataFrame, batch_id: int) -> int:
            enriched_df = alerts.withColumn("batch_id", F.lit(batch_id)).withColumns(
                metadata_columns
            )
            sorted_df = enriched_df.drop("reason", "batch_id").sortWithinPartitions(
                "row_key"
            )
            row_count = table.append(sorted_df, batch_id)
            log.info("%s batch %d: %d alerts stored", rule.reason, batch_id, row_count)
            return row_count

        return write_batch

    def history(self) -> DataFrame:
        """Return all stored alerts. A window alert has one row per batch that updated it."""
        return BatchTable(self.folder, _SCHEMA).read()

    def current(self) -> DataFrame:
        """Return all high-value alerts and the latest version of each window alert."""
        return get_latest_alerts(self.history())

    def cells(self) -> DataFrame:
        """Return all stored alerts as deduplicated cells, as they appear in the keyed store."""
        return to_deduplicated_cells(self.history())
