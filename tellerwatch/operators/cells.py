"""Wide-column alert store layout: sparse string cells keyed by row key, family and qualifier."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import double_text, parse_double, parse_whole
from tellerwatch.functions.text import comma_list
from tellerwatch.functions.times import iso_text, parse_instant
from tellerwatch.operators.alerts import row_key_account, row_key_time
from tellerwatch.operators.rules import HIGH_VALUE, RULES
from tellerwatch.operators.skew import last_per_key

CELL_KEY = ("row_key", "cell_family", "cell_qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_value")


def _as_text(value: Column) -> Column:
    return value.cast("string")


@dataclass(frozen=True)
class CellMapping:
    """The cell that stores an alert column, with its serializer and deserializer."""

    family: str
    qualifier: str
    write: Callable[[Column], Column] = _as_text
    read: Callable[[Column], Column] = _as_text

    @property
    def name(self) -> str:
        return f"{self.family}:{self.qualifier}"


# Alert column -> cell. These names are part of the storage format; existing readers depend on them.
CELL_LAYOUT = {
    "account_id": CellMapping("transaction", "accountId"),
    "reason": CellMapping("fraud", "reason"),
    "alert_time": CellMapping("transaction", "timestamp", read=parse_instant),
    "batch_id": CellMapping("fraud", "batchId", read=parse_whole),
    "detected_at": CellMapping("fraud", "detectedAt", iso_text, parse_instant),
    "transaction_id": CellMapping("transaction", "transactionId"),
    "customer_id": CellMapping("transaction", "customerId"),
    "transaction_type": CellMapping("transaction", "transactionType"),
    "amount": CellMapping("transaction", "amount", double_text, parse_double),
    "city": CellMapping("transaction", "location"),
    "pin_status": CellMapping("transaction", "pinStatus"),
    "withdrawal_count": CellMapping("fraud", "withdrawalCount", read=parse_whole),
    "total_amount": CellMapping("fraud", "totalAmount", double_text, parse_double),
    "city_count": CellMapping("fraud", "cityCount", read=parse_whole),
    "cities": CellMapping("fraud", "cities", write=comma_list),
    "failed_pin_attempts": CellMapping("fraud", "failedPinAttempts", read=parse_whole),
}

_REASON_BY_EVIDENCE_COLUMN = {
    column: rule.reason for rule in RULES for column in rule.evidence
}


def cell_name() -> Column:
    """Return a stored cell's name as ``family:qualifier``."""
    return F.concat_ws(":", "cell_family", "cell_qualifier")


def is_cell_for(column: str) -> Column:
    """Check whether a stored cell maps to the given alert column."""
    cell = CELL_LAYOUT[column]
    return F.expr(
        f"cell_qualifier = '{cell.qualifier}' AND cell_family = '{cell.family}'"
    )


def is_cell_expected(column: str) -> Column:
    """Check whether an alert with this row's ``reason`` should have a cell for the column."""
    return (
        F.col("reason").eqNullSafe(_REASON_BY_EVIDENCE_COLUMN[column])
        if column in _REASON_BY_EVIDENCE_COLUMN
        else F.lit(True)
    )


def to_cells(alerts: DataFrame) -> DataFrame:
    """Unpivot alerts with audit columns into five common cells plus their rule-specific cells.

    Null evidence is stored as an empty string, and an unknown reason gets only the common cells.
    Each alert's cells are ordered by name.
    """
    row_key_parts = {"account_id": row_key_account(), "alert_time": row_key_time()}
    cells = []
    for column, cell in sorted(CELL_LAYOUT.items(), key=lambda item: item[1].name):
        serialized = F.coalesce(
            cell.write(row_key_parts.get(column, F.col(column))), F.lit("")
        )
        cells.append(
            F.struct(
                F.lit(cell.family).alias("cell_family"),
                F.lit(cell.qualifier).alias("cell_qualifier"),
                F.when(is_cell_expected(column), serialized).alias("cell_value"),
            )
        )
    return alerts.select("row_key", F.inline(F.array(*cells))).filter(
        "cell_value IS NOT NULL"
    )


def to_deduplicated_cells(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by row key, keeping the highest transaction ID, and convert to cells."""
    return to_cells(last_per_key(alerts, ["row_key"], HIGH_VALUE.evidence))


def pivot_cells(
    cells: DataFrame, columns: Sequence[str] = tuple(CELL_LAYOUT)
) -> DataFrame:
    """Pivot cells to one row per row key, with ``cell_count`` and each column's stored string."""
    aggs = (
        F.max(F.when(is_cell_for(name), F.col("cell_value"))).alias(name)
        for name in columns
    )
    return cells.groupBy("row_key").agg(F.count("*").alias("cell_count"), *aggs)


def filter_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter cells to the given columns' qualifiers, using a predicate pushed down to the scan."""
    return cells.filter(
        F.col("cell_qualifier").isin([CELL_LAYOUT[name].qualifier for name in columns])
    )


def from_cells(
    cells: DataFrame, columns: Sequence[str] = tuple(CELL_LAYOUT)
) -> DataFrame:
    """Deserialize cells into one typed row per row key. Missing or malformed cells become null.

    Values are never parsed from the row key, as accounts and reasons may contain its separator.
    """
    typed_columns = (
        CELL_LAYOUT[name].read(F.col(name)).alias(name) for name in columns
    )
    return pivot_cells(cells, columns).select("row_key", *typed_columns)
