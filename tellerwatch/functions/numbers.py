"""Numeric predicates, and number parsing and formatting for the alert store."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"


def exceeds(amount: Column, threshold: Column | float) -> Column:
    """Check whether the amount is strictly above the threshold, ordering NaN above every number.

    Spark already orders NaN this way, but Parquet statistics exclude NaN. A plain comparison
    pushed down to the scan would skip row groups whose only match is a NaN.
    """
    return (amount > threshold) | (F.isnan(amount) & ~F.isnan(F.lit(threshold)))


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def is_positive_finite(number: Column) -> Column:
    """Check whether the number is a valid monetary amount: positive and finite."""
    return (number > 0) & is_finite(number)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def parse_whole(text: Column) -> Column:
    """Parse a string of digits as a bigint. Return null for any other input."""
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double such as ``61500.0``, ``1.25E7`` or ``NaN``. Return null if invalid."""
    pattern = rf"^(?:{PLAIN_DECIMAL}(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def double_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``61500.0`` or ``1.25E7``.

    Before version 19 the JVM prints some very large or small numbers with extra digits
    (``1.9999999999999998E23`` for ``2.0E23``), so lower precisions are tried first for long
    values in scientific notation.
    """
    text = number.cast("string")
    candidates = []
    for precision in (14, 15, 16):
        padded = F.format_string(f"%.{precision}E", number)
        trimmed = F.regexp_replace(padded, r"(\.\d+?)0*E\+?(-?)0*(\d+)", "$1E$2$3")
        candidates.append(F.when(padded.try_cast("double") == number, trimmed))
    return F.coalesce(F.when(text.rlike(r"\d{15}E"), F.coalesce(*candidates)), text)
