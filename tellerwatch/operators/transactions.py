"""Validate, filter and enrich transactions for the rules. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.functions.text import equals_ignore_case
from tellerwatch.functions.times import parse_instant
from tellerwatch.schemas import TRANSACTION_COLUMNS

UNKNOWN_AREA = "UNKNOWN"


def is_withdrawal() -> Column:
    return equals_ignore_case("transaction_type", "WITHDRAWAL")


def is_deposit() -> Column:
    return equals_ignore_case("transaction_type", "DEPOSIT")


def is_pin_failed() -> Column:
    return equals_ignore_case("pin_status", "FAILED")


def is_pin_accepted() -> Column:
    return equals_ignore_case("pin_status", "SUCCESS")


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the terminal's ``txn_time``; null if parsing fails."""
    return transactions.withColumn(
        "event_time", evaluate_once(parse_instant(F.col("txn_time")))
    )


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``event_time`` and keep rows where it and all eight transaction fields are non-null.

    Empty strings, duplicates, and zero, negative or NaN amounts are considered valid.
    """
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS
    )
    return with_event_time(transactions.filter(not_null_condition)).filter(
        "event_time IS NOT NULL"
    )


def filter_valid_withdrawals(transactions: DataFrame) -> DataFrame:
    """Return valid withdrawals, including failed PIN attempts, as input for all four rules."""
    return filter_valid_transactions(transactions.filter(is_withdrawal()))


def with_area(transactions: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the operating ``area`` of each row's city, or ``UNKNOWN_AREA`` for unlisted cities."""
    enriched = transactions.join(sites.select("city", "area"), "city", "left")
    return enriched.fillna({"area": UNKNOWN_AREA})


def with_verdict(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keep the transactions that have an analyst verdict, and add their ``is_fraud`` label."""
    return transactions.join(verdicts.filter("is_fraud IS NOT NULL"), "transaction_id")
