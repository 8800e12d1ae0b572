"""Parsing and formatting of timestamps and numbers."""

import math
from datetime import datetime
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from tellerwatch.functions import numbers, times
from tests.comparing import collect_sorted_rows

TIMESTAMP_PARSING_CASES = {
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09": datetime(2025, 3, 9),
    "2025-03-09T02:30:00.123456": datetime(2025, 3, 9, 2, 30, 0, 123_456),
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00.5+05:30": datetime(2025, 3, 8, 21, 0, 0, 500_000),
    "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "2025-02-29T00:00:00": None,
    "2025-03-09T24:00:00": None,
    "2025-03-09T02:30:60": None,
    "2025-03-09X02:30:00": None,
    "09/03/2025 02:30:00": None,
    "           02:30:00": None,
    "2025-03-09T02:30:00+25:00": None,
    "02:30:00": None,
    "1741464864": None,
    "": None,
}


def test_parses_only_valid_iso_timestamps(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in TIMESTAMP_PARSING_CASES], "text string"
    )
    assert (
        dict(
            collect_sorted_rows(
                input_df.select("text", times.parse_instant(F.col("text")))
            )
        )
        == TIMESTAMP_PARSING_CASES
    )


def test_date_parts_and_formatted_timestamps_use_utc(spark):
    timestamp = times.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    window_start = times.floor_time(timestamp, 300)
    columns = [
        times.format_key_timestamp(window_start),
        times.iso_text(window_start),
        times.iso_text(timestamp),
    ]
    columns += [times.utc_date(timestamp).cast("string"), times.utc_hour(timestamp)]
    assert tuple(spark.range(1).select(columns).first()) == (
        "1969-12-31 23:55:00.0",
        "1969-12-31T23:55:00Z",
        "1969-12-31T23:59:59.5Z",
        "1969-12-31",
        23,
    )


def test_formats_doubles_in_canonical_form(spark):
    expected = {61_500.0: "61500.0", 1.25e7: "1.25E7", 5e-4: "5.0E-4", 2e23: "2.0E23"}
    expected |= {0.001: "0.001", 9_999_999.0: "9999999.0", -math.inf: "-Infinity"}
    input_df = spark.createDataFrame([(value,) for value in expected], "value double")
    assert (
        dict(input_df.select("value", numbers.double_text(input_df.value)).collect())
        == expected
    )


def test_doubles_round_trip_with_shortest_representation(spark):
    rng = Random(1)
    mantissas = (rng.randrange(1, 10 ** rng.randint(1, 15)) for _ in range(2_000))
    values = [(float(f"{mantissa}e{rng.randint(-30, 30)}"),) for mantissa in mantissas]
    text_col = numbers.double_text(F.col("value"))
    input_df = spark.createDataFrame(values, "value double")
    for value, formatted, parsed in input_df.select(
        "value", text_col, numbers.parse_double(text_col)
    ).collect():
        assert (parsed, Decimal(formatted)) == (value, Decimal(repr(value)))
