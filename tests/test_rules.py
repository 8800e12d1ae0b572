"""Test boundary conditions of the four alert rules against hand-computed results."""

import math

import pytest

from tellerwatch import RuleSettings, schemas
from tellerwatch.operators import rules
from tellerwatch.operators.alerts import ALERT_KEY_COLUMNS
from tellerwatch.operators.transactions import filter_valid_withdrawals
from tellerwatch.plans.examples import jobs as examples
from tellerwatch.plans.inputs import read_archived_withdrawals
from tellerwatch.plans.rules import jobs
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.making import timestamp_at, create_df, transaction, write_tables

HIGH, MANY, CITIES, PINS = (rule.reason for rule in rules.RULES)
FAILED = {"pin_status": "FAILED"}

CASES = {
    "an amount at the limit": ([transaction(amount=50_000.0)], []),
    "an amount above the limit": ([transaction(amount=50_000.01)], [HIGH]),
    "NaN is above the limit": ([transaction(amount=math.nan)], [HIGH]),
    "a failed attempt can be high": ([transaction(amount=60_000.0, **FAILED)], [HIGH]),
    "a transfer is never high": (
        [transaction(amount=9e9, transaction_type="TRANSFER")],
        [],
    ),
    "three of everything": ([transaction(city=city, **FAILED) for city in "abc"], []),
    "four of everything": (
        [transaction(city=city, **FAILED) for city in "abcd"],
        [CITIES, MANY, PINS],
    ),
    "a burst split by a boundary": (
        [transaction(299.999)] * 3 + [transaction(300)] * 3,
        [],
    ),
    "repeats count": ([transaction(amount=6e4)] * 4, [*[HIGH] * 4, MANY]),
    "words match in any case": (
        [transaction(transaction_type="withdrawal", pin_status="failed")] * 4,
        [MANY, PINS],
    ),
    "words are not trimmed": ([transaction(transaction_type="WITHDRAWAL ")] * 4, []),
    "cities differ as written": (
        [transaction(city=city) for city in ("Elm", "elm", "Elm ", "")],
        [CITIES, MANY],
    ),
    "a success resets nothing": (
        [transaction(second, **FAILED) for second in (0, 1, 3, 4)] + [transaction(2)],
        [MANY, PINS],
    ),
    "a customer's accounts count apart": (
        [transaction(account_id=account) for account in "AABB"],
        [],
    ),
    "an incomplete row does not count": (
        [transaction()] * 3 + [transaction(customer_id=None)],
        [],
    ),
}


def withdrawals(spark, records):
    return filter_valid_withdrawals(
        create_df(spark, records, schemas.TRANSACTION_SCHEMA)
    )


@pytest.mark.parametrize("case", CASES)
def test_rule_boundaries(spark, case):
    records, expected_reasons = CASES[case]
    alerts_df = rules.build_all_alerts(withdrawals(spark, records))
    assert sorted(alert.reason for alert in alerts_df.collect()) == expected_reasons


def test_thresholds_and_window_length_are_configurable(spark):
    records = [transaction(0), transaction(3_599, amount=101.0), transaction(3_600)]
    settings = RuleSettings(max_amount=100, max_withdrawals=1, window_seconds=3_600)
    alerts_df = rules.build_all_alerts(withdrawals(spark, records), settings)
    actual = collect_sorted_rows(
        alerts_df.select("reason", "alert_time", rules.alert_measure())
    )
    assert actual == [(HIGH, timestamp_at(3_599), 101.0), (MANY, timestamp_at(0), 2.0)]


def test_alert_counts_match_grouped_alerts_with_custom_settings(spark, awkward_dir):
    settings = RuleSettings(20_000, 2, 1, 0, window_seconds=420)
    archived_df = read_archived_withdrawals(spark, awkward_dir)
    expected_df = (
        rules.build_all_alerts(archived_df, settings)
        .groupBy(*ALERT_KEY_COLUMNS)
        .count()
    )
    assert collect_sorted_rows(
        rules.compute_alert_counts(archived_df, settings)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("bad", [{"window_seconds": 0}, {"max_cities": -1}])
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        RuleSettings(**bad)


def test_predicate_pushdown_does_not_drop_nan_amounts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, bank_transactions=[transaction(), transaction(amount=math.nan)]
    )
    assert jobs.high_value_withdrawals(spark, input_dir).count() == 1


def test_repeated_backfill_overwrites_previous_output(spark, awkward_dir, output):
    first_run_rows = collect_sorted_rows(
        jobs.backfill_alerts(spark, awkward_dir, output=output)
    )
    assert_same_rows(
        collect_sorted_rows(jobs.backfill_alerts(spark, awkward_dir, output=output)),
        first_run_rows,
    )
    assert spark.read.parquet(output).count() == len(first_run_rows)


def test_repeated_refresh_writes_no_new_files(spark, awkward_dir, output):
    first_run_df = examples.incremental_alert_refresh(spark, awkward_dir, output=output)
    second_run_df = examples.incremental_alert_refresh(
        spark, awkward_dir, output=output
    )
    assert sorted(second_run_df.inputFiles()) == sorted(first_run_df.inputFiles())
