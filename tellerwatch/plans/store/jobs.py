"""Jobs for the keyed alert store, which holds one row per string-valued cell.

Jobs that modify the store write to a copy under ``output`` and leave ``alert_cells`` unchanged.
Later runs with the same ``output`` continue from that copy.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.operators import alerts, cells, lookups, upkeep
from tellerwatch.operators.skew import last_per_key
from tellerwatch.plans.inputs import read_pending_alerts
from tellerwatch.schemas import CELL_SCHEMA
from tellerwatch.sources.folders import materialize, resolve_output_folder
from tellerwatch.sources.ranges import RangeTable
from tellerwatch.sources.tables import BatchTable, SnapshotTable, read_table


def write_alert_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Write pending alerts to a new cell store, sorted by row key.

    The detection time is ``clock`` if given, otherwise the current time.
    """
    sorted_puts = _read_latest_puts(spark, data_dir, clock).orderBy("row_key")
    store = SnapshotTable(resolve_output_folder(spark, output), CELL_SCHEMA)
    return store.replace(cells.to_cells(sorted_puts), keep_empty=False)


def upsert_alert_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Upsert pending alerts into the store, so that a replayed batch overwrites its own cells.

    The detection time is ``clock`` if given, otherwise the current time. Only the affected key
    ranges are rewritten.
    """
    puts = cells.to_cells(_read_latest_puts(spark, data_dir, clock))
    rewritten_df, unchanged_df = RangeTable(
        resolve_output_folder(spark, output), CELL_SCHEMA, "row_key"
    ).update(
        read_pending_alerts(spark, data_dir),
        lambda existing_df: upkeep.upsert(existing_df, puts),
        initial=read_table(spark, data_dir, "alert_cells"),
    )
    return rewritten_df.unionByName(unchanged_df.withColumn("outcome", F.lit("KEPT")))


def scan_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full store and return one typed row per alert."""
    return cells.from_cells(read_table(spark, data_dir, "alert_cells"))


def alert_range_lookup(
    spark: SparkSession, data_dir: str, start_keys: Sequence[str], *, limit: int = 3
) -> DataFrame:
    """Fetch the cells of the first ``limit`` alerts at or after each start key."""
    hits = lookups.range_lookup(
        read_table(spark, data_dir, "alert_cells"), start_keys, limit
    )
    return hits.select("start_key", "hit_no", *cells.CELL_COLUMNS)


def bulk_alert_lookup(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Look up the first ``limit`` row keys from each pending alert's account and reason prefix."""
    start_keys = read_pending_alerts(spark, data_dir).select(
        alerts.row_key_prefix().alias("start_key")
    )
    hits = lookups.bulk_lookup(
        read_table(spark, data_dir, "alert_cells"), start_keys, limit
    )
    return hits.withColumn("has_prefix", F.startswith("row_key", "start_key"))


def compact_alert_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact each window alert to its latest version and return the retained versions."""
    store = SnapshotTable(resolve_output_folder(spark, output), CELL_SCHEMA)
    current_cells = store.read_or(read_table(spark, data_dir, "alert_cells"))
    latest_versions = materialize(upkeep.get_latest_versions(current_cells))
    store.replace(
        upkeep.range_partition_by_row_key(
            current_cells.join(latest_versions, "row_key", "semi")
        )
    )
    return latest_versions


def expire_alert_store(
    spark: SparkSession, data_dir: str, cutoff: datetime, *, output: str | None = None
) -> DataFrame:
    """Archive alerts detected before ``cutoff`` and return counts for the archive and live store.

    The archive is written first, using the source version as its batch ID. Exactly those alerts
    are then removed from the live store, so a failure in between causes no loss or duplication.
    """
    folder = resolve_output_folder(spark, output)
    live = SnapshotTable(folder / "live", CELL_SCHEMA)
    archive = BatchTable(folder / "archive", f"{CELL_SCHEMA}, detected_date date")
    version = live.version()
    current_cells = live.read_or(read_table(spark, data_dir, "alert_cells"))

    expired_cells = upkeep.find_expired_cells(current_cells, cutoff).hint(
        "rebalance", "detected_date"
    )
    archive.append(expired_cells, version, partition_by=["detected_date"])
    if archive.has(version) or not version:
        remaining_cells = current_cells.join(
            archive.read_batch(version), "row_key", "anti"
        )
        live.replace(upkeep.range_partition_by_row_key(remaining_cells))

    expired_counts, live_counts = (
        upkeep.summarize_store(table.read()).select(F.lit(status).alias("status"), "*")
        for status, table in (("EXPIRED", archive), ("LIVE", live))
    )
    return expired_counts.unionByName(live_counts)


def audit_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored alert against the cell layout and its own row key."""
    return upkeep.audit_cells(read_table(spark, data_dir, "alert_cells"))


def _read_latest_puts(
    spark: SparkSession, data_dir: str, clock: datetime | None
) -> DataFrame:
    """Return the latest pending alert per row key by ``put_no``, with ``detected_at`` added."""
    latest_puts = last_per_key(
        read_pending_alerts(spark, data_dir), ["row_key"], ["put_no"]
    )
    return latest_puts.withColumn("detected_at", alerts.detection_time(clock))
