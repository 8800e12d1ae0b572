"""Check that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from tellerwatch.plans.rules.jobs import multiple_cities_estimate
from tellerwatch.plans.tuning import jobs
from tests.comparing import collect_sorted_rows, select


def test_city_estimates_are_within_tolerance_with_few_false_negatives(spark, data_dir):
    query = "SELECT account_id, window_start, city_count, cities FROM account_windows"
    exact = {row[:2]: row[2:] for row in select(data_dir, query)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(multiple_cities_estimate(spark, data_dir))
    }
    for key, (estimate, cities) in estimates.items():
        count, expected_cities = exact[key]
        assert cities == expected_cities and count >= 3 and estimate > 3
        assert abs(estimate - count) <= max(2, 0.2 * count)
    expected_keys = {key for key, (count, _) in exact.items() if count > 3}
    assert len(expected_keys - estimates.keys()) <= max(2, 0.05 * len(expected_keys))


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    query = """SELECT city, list(amount ORDER BY amount) FROM withdrawals
        WHERE amount > 0 AND isfinite(amount) GROUP BY city"""
    amounts_by_city = dict(select(data_dir, query))
    rows = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.city for row in rows) == sorted(amounts_by_city)
    for row in rows:
        amounts = amounts_by_city[row.city]
        count = len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        assert (row.withdrawals, row.above_limit) == (
            count,
            count - bisect_right(amounts, 50_000),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_merged_sketches_estimate_active_accounts(spark, data_dir):
    query = """SELECT coalesce(area, 'UNKNOWN') AS place, event_time::DATE AS day, count(*),
        count(DISTINCT account_id)
        FROM withdrawals LEFT JOIN city_sites USING (city) GROUP BY CUBE (place, day)"""
    exact = {row[:2]: row[2:] for row in select(data_dir, query)}
    rows = jobs.approx_active_accounts(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        withdrawal_count, account_count = exact.pop((row.area, row.txn_date))
        assert row.withdrawals == withdrawal_count
        assert abs(row.accounts_estimate - account_count) <= max(
            2, 0.05 * account_count
        )
