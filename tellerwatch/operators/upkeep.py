"""Cell store maintenance: upsert, compaction, expiry and auditing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal, parse_instant, utc_date
from tellerwatch.operators.alerts import ALERT_KEY_COLUMNS, KEY_SEPARATOR, UNKNOWN
from tellerwatch.operators.cells import (
    CELL_KEY,
    CELL_LAYOUT,
    cell_name,
    pivot_cells,
    is_cell_for,
    is_cell_expected,
)
from tellerwatch.operators.rules import RULES, WINDOW_RULES


def range_partition_by_row_key(cells: DataFrame) -> DataFrame:
    """Range-partition and sort cells by row key so that lookups can skip unrelated files."""
    return cells.repartitionByRange("row_key").sortWithinPartitions(*CELL_KEY)


def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing cells and return every cell with its ``outcome``.

    Cells are replaced individually, so an updated alert keeps any cells that the update omits. A
    single range shuffle serves both to match the cells and to order them.
    """
    old_value = F.max("old_value")
    new_value = F.max("new_value")
    outcome = (
        F.when(new_value.isNull(), "KEPT")
        .when(old_value.isNull(), "ADDED")
        .otherwise("REPLACED")
    )
    return (
        existing.withColumnRenamed("cell_value", "old_value")
        .unionByName(
            updates.withColumnRenamed("cell_value", "new_value"),
            allowMissingColumns=True,
        )
        .repartitionByRange("row_key")
        .groupBy(*CELL_KEY)
        .agg(
            F.coalesce(new_value, old_value).alias("cell_value"),
            outcome.alias("outcome"),
        )
        .sortWithinPartitions(*CELL_KEY)
    )


def get_latest_versions(cells: DataFrame) -> DataFrame:
    """Return the row keys retained by compaction, with their ``versions`` and ``cell_count``.

    A window alert's latest version has the highest batch id, with ties broken by highest row key.
    An alert that cannot safely be matched with others forms its own group and is always retained.
    """
    is_versioned = (
        F.col("reason").isin([rule.reason for rule in WINDOW_RULES])
        & (F.col("account_id") != UNKNOWN)
        & (F.col("alert_time") != UNKNOWN)
        & F.col("batch_id").rlike(r"^\d{1,18}\z")
    )
    unversioned_key = F.when(is_versioned, None).otherwise(F.col("row_key"))
    version = F.struct(F.col("batch_id").try_cast("bigint"), "row_key", "cell_count")
    return (
        pivot_cells(cells, [*ALERT_KEY_COLUMNS, "batch_id"])
        .groupBy(*ALERT_KEY_COLUMNS, unversioned_key.alias("alone"))
        .agg(F.max(version).alias("kept"), F.count("*").alias("versions"))
        .select("kept.row_key", "versions", "kept.cell_count")
    )


def find_expired_cells(cells: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all cells of the alerts detected before the cutoff, with their ``detected_date``.

    An alert whose detection time is missing or cannot be parsed never expires.
    """
    detected_at = parse_instant(F.col("cell_value"))
    expired = cells.filter(
        is_cell_for("detected_at") & (detected_at < timestamp_literal(cutoff))
    )
    expired_keys = expired.select(
        "row_key", utc_date(detected_at).alias("detected_date")
    )
    return cells.join(expired_keys, "row_key")


def summarize_store(cells: DataFrame) -> DataFrame:
    """Count a store's ``alerts`` and ``cells`` by ``reason`` and ``detected_date``."""
    detected_date = utc_date(parse_instant(F.col("detected_at")))
    return (
        pivot_cells(cells, ["reason", "detected_at"])
        .groupBy("reason", detected_date.alias("detected_date"))
        .agg(F.count("*").alias("alerts"), F.sum("cell_count").alias("cells"))
    )


def audit_cells(cells: DataFrame) -> DataFrame:
    """Return one ``finding`` per layout violation, unknown reason or row key mismatch.

    Cells outside the layout, such as long notes, are reported from the scan and never shuffled.
    """
    separator = F.lit(KEY_SEPARATOR)
    expected_key = F.concat(
        "account_id",
        separator,
        "reason",
        separator,
        "alert_time",
        separator,
        "batch_id",
    )
    is_known_reason = F.col("reason").isin([rule.reason for rule in RULES])
    checks = [
        (_cell_finding(column), cell.name) for column, cell in CELL_LAYOUT.items()
    ]
    checks.append((F.when(~is_known_reason, "UNKNOWN_REASON"), ""))
    checks.append((F.when(expected_key != F.col("row_key"), "KEY_MISMATCH"), ""))
    findings = F.array(
        *(
            F.struct(finding.alias("finding"), F.lit(name).alias("cell_name"))
            for finding, name in checks
        )
    )

    in_layout = cell_name().isin([cell.name for cell in CELL_LAYOUT.values()])
    extra_cells = cells.filter(~in_layout).select(
        "row_key", F.lit("EXTRA_CELL").alias("finding"), cell_name().alias("cell_name")
    )
    check_results = pivot_cells(cells).select("row_key", F.inline(findings))
    return check_results.filter("finding IS NOT NULL").unionByName(extra_cells)


def _cell_finding(column: str) -> Column:
    value = F.col(column)
    return (
        F.when(~is_cell_expected(column), F.when(value.isNotNull(), "EXTRA_CELL"))
        .when(value.isNull(), "MISSING_CELL")
        .when(value == "", "EMPTY_CELL")
    )
