"""Test pattern detection with non-default settings and skew handling."""

import statistics
from functools import partial

import pytest
from pyspark.sql import functions as F

from tellerwatch import RuleSettings, schemas
from tellerwatch.operators import patterns
from tellerwatch.operators.transactions import filter_valid_withdrawals
from tellerwatch.plans.inputs import read_archived_withdrawals
from tellerwatch.plans.patterns import jobs
from tellerwatch.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    select,
)
from tests.making import create_df, transaction


@pytest.mark.parametrize("sliced", [True, False])
def test_results_are_independent_of_hot_key_classification(spark, awkward_dir, sliced):
    withdrawals_df = read_archived_withdrawals(spark, awkward_dir)
    sites_df = read_table(spark, awkward_dir, "city_sites")
    operators_by_job = {
        jobs.impossible_travel: partial(
            patterns.impossible_travel, withdrawals_df, sites_df, 900.0
        ),
        jobs.unusual_amounts: partial(patterns.unusual_amounts, withdrawals_df, 5, 3.0),
        jobs.new_city_withdrawals: partial(
            patterns.first_city_visits, withdrawals_df, 5
        ),
    }
    for job, operator in operators_by_job.items():
        assert_matches_sql(operator(busy=F.lit(sliced)), job, awkward_dir)


@pytest.mark.parametrize("span", [420, 5_000])
def test_trailing_bursts_with_window_lengths_that_do_not_divide_an_hour(
    spark, awkward_dir, span
):
    query = f"""
        SELECT account_id, event_time, count(*) OVER recent AS size, min(event_time) OVER recent,
            count(*) OVER (PARTITION BY account_id, floor(epoch(event_time) / {span})) > 3
        FROM withdrawals
        WINDOW recent AS (
            PARTITION BY account_id ORDER BY epoch_us(event_time) RANGE {span * 10**6 - 1} PRECEDING
        )
        QUALIFY size > 3"""
    settings = RuleSettings(window_seconds=span)
    bursts_df = jobs.trailing_withdrawal_bursts(spark, awkward_dir, settings=settings)
    assert_same_rows(collect_sorted_rows(bursts_df), set(select(awkward_dir, query)))


@pytest.mark.parametrize("history", [[1e12 + step for step in range(9)], [0.1] * 9])
def test_z_score_is_numerically_stable_for_small_or_zero_variance(spark, history):
    amounts = [*history, history[0] + 100]
    records = [
        transaction(1_000 * n, amount=amount) for n, amount in enumerate(amounts)
    ]
    withdrawals_df = filter_valid_withdrawals(
        create_df(spark, records, schemas.TRANSACTION_SCHEMA)
    )
    stddev = statistics.stdev(history)
    expected = [((amounts[-1] - statistics.mean(history)) / stddev,)] if stddev else []
    flagged_df = patterns.unusual_amounts(withdrawals_df, min_history=5, max_z=3.0)
    assert_same_rows(collect_sorted_rows(flagged_df.select("z_score")), expected)
