"""Detect suspicious patterns that the four fixed rules do not cover.

To avoid sorting a long history in a single task, rows are pre-aggregated per timestamp and then
partitioned by time slice, which spreads a pooled account across many tasks. Where an operator takes
``busy``, only accounts matching that predicate are sliced. This optimisation does not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.functions.geo import great_circle_km
from tellerwatch.functions.numbers import is_finite, is_positive_finite
from tellerwatch.functions.text import normalise_name
from tellerwatch.functions.times import (
    HOUR,
    MICROS,
    add_seconds,
    floor_time,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from tellerwatch.operators.rules import (
    MULTIPLE_WITHDRAWALS,
    group_by_window,
    window_start,
)
from tellerwatch.operators.skew import (
    join_skewed,
    time_slices,
    filter_with_previous_row,
    with_preceding_aggregates,
    with_lookback_slice,
)
from tellerwatch.operators.transactions import (
    is_deposit,
    is_withdrawal,
    is_pin_accepted,
    is_pin_failed,
)

_ACCOUNT_TIME_KEY = ("account_id", "event_time")


def find_trailing_bursts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find timestamps at which an account has too many withdrawals in the trailing window.

    ``window_fires`` indicates whether the enclosing tumbling window also detects a burst.
    Spark recomputes a sliding frame for every row, so the trailing count is calculated as the
    difference of two cumulative sums in descending time order.
    """
    lookback_seconds = settings.window_seconds
    newest_first = Window.partitionBy("account_id", "slice").orderBy(
        -F.unix_micros("event_time")
    )
    cumulative_frame = newest_first.rangeBetween(
        Window.unboundedPreceding, lookback_seconds * MICROS - 1
    )
    later_frame = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    trailing_count = F.sum("count").over(cumulative_frame) - F.zeroifnull(
        F.sum("count").over(later_frame)
    )
    tumbling_count = F.sum("count").over(
        Window.partitionBy("account_id", "slice", "window_start")
    )
    return (
        with_lookback_slice(
            withdrawals.groupBy(*_ACCOUNT_TIME_KEY).count(), lookback_seconds
        )
        .select(
            "*",
            window_start(settings),
            trailing_count.alias("withdrawal_count"),
            F.min("event_time").over(cumulative_frame).alias("first_time"),
        )
        .withColumn(
            "window_fires", MULTIPLE_WITHDRAWALS.fires(settings, tumbling_count)
        )
        .filter(~F.col("borrowed") & MULTIPLE_WITHDRAWALS.fires(settings))
        .select(*_ACCOUNT_TIME_KEY, "withdrawal_count", "first_time", "window_fires")
    )


def find_customer_bursts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find bursts across a customer's accounts; ``hidden`` means no single account fires the rule."""
    return (
        group_by_window(
            withdrawals.filter("customer_id != ''"),
            settings,
            "customer_id",
            "account_id",
        )
        .agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
        .groupBy("customer_id", "window_start")
        .agg(
            F.sum("count").alias("withdrawal_count"),
            F.count("*").alias("account_count"),
            F.sum("amount").alias("total_amount"),
            (~MULTIPLE_WITHDRAWALS.fires(settings, F.max("count"))).alias("hidden"),
        )
        .filter(MULTIPLE_WITHDRAWALS.fires(settings) & (F.col("account_count") > 1))
    )


def impossible_travel(
    withdrawals: DataFrame, sites: DataFrame, max_kmh: float, busy: Column | None = None
) -> DataFrame:
    """Find an account's consecutive withdrawal locations that imply a speed above ``max_kmh``.

    Withdrawals in cities without known coordinates are skipped.
    """
    geocoded_sites = sites.filter(
        is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    )
    visits = (
        withdrawals.select(*_ACCOUNT_TIME_KEY, "city")
        .distinct()
        .join(geocoded_sites.select("city", "latitude", "longitude"), "city")
    )
    previous = F.col("previous")
    distance_km = great_circle_km(previous, F.struct("latitude", "longitude"))
    max_distance_km = (
        max_kmh * seconds_between(previous.event_time, "event_time") / HOUR
    )
    is_too_far = (previous.city != F.col("city")) & (distance_km > max_distance_km)
    order_by = ["event_time", "city"]
    slice_expr = time_slices(busy=busy)
    return filter_with_previous_row(
        visits, ["account_id"], order_by, slice_expr, is_too_far
    ).select(
        "account_id",
        F.col("event_time").alias("to_time"),
        F.col("city").alias("to_city"),
        previous.event_time.alias("from_time"),
        previous.city.alias("from_city"),
        distance_km.alias("distance_km"),
    )


def find_split_withdrawals(withdrawals: DataFrame, limit: float) -> DataFrame:
    """Find days when an account's successful withdrawals, each within the limit, together exceed it.

    Amounts are summed as integer paise to stay exact. Hourly totals identify the hour in which the
    limit is exceeded, so only that hour's withdrawals are sorted to find ``crossed_at``.
    """
    amount = F.col("amount")
    payouts = withdrawals.filter(
        is_pin_accepted() & (amount > 0) & (amount <= limit)
    ).select(
        *_ACCOUNT_TIME_KEY,
        floor_time("event_time", HOUR).alias("hour"),
        (amount.cast("decimal(16, 2)") * 100).cast("bigint").alias("paise"),
    )
    daily_window = Window.partitionBy("account_id", "txn_date")
    breach_hours = (
        payouts.groupBy("account_id", "hour")
        .agg(F.count("*").alias("count"), F.sum("paise").alias("paise"))
        .withColumn("txn_date", utc_date("hour"))
        .withColumns(
            {
                "withdrawal_count": F.sum("count").over(daily_window),
                "total_amount": F.sum("paise").over(daily_window) / 100,
                "before": F.sum("paise").over(daily_window.orderBy("hour"))
                - F.col("paise"),
            }
        )
        .filter(
            (F.col("before") / 100 <= limit) & (F.expr("before + paise") / 100 > limit)
        )
        .drop("count", "paise")
    )
    output_columns = ["account_id", "txn_date", "withdrawal_count", "total_amount"]
    running_total = F.col("before") + F.sum("paise").over(
        daily_window.orderBy("event_time")
    )
    return (
        join_skewed(payouts, breach_hours, ["account_id", "hour"])
        .groupBy(*output_columns, "before", "event_time")
        .agg(F.sum("paise").alias("paise"))
        .withColumn("running", running_total)
        .filter(F.col("running") / 100 > limit)
        .groupBy(output_columns)
        .agg(F.min("event_time").alias("crossed_at"))
    )


def unusual_amounts(
    withdrawals: DataFrame, min_history: int, max_z: float, busy: Column | None = None
) -> DataFrame:
    """Find withdrawals more than ``max_z`` standard deviations above the account's prior mean."""
    valid_withdrawals = withdrawals.filter(is_positive_finite(F.col("amount")))
    moments = _compute_moments_per_timestamp(valid_withdrawals).withColumn(
        "slice", evaluate_once(time_slices(busy=busy))
    )
    slice_moments = _merge_moments(
        moments.filter("slice IS NOT NULL"), ["account_id", "slice"]
    )
    preceding_moments = _compute_preceding_moments(
        slice_moments, ["account_id"], "slice"
    ).filter("size > 0")
    seeded_moments = moments.unionByName(preceding_moments, allowMissingColumns=True)
    stddev = F.sqrt(F.try_divide("squares", F.col("size") - 1))
    history = (
        _compute_preceding_moments(
            seeded_moments, ["account_id", "slice"], "event_time"
        )
        .withColumn("deviation", stddev)
        .filter(F.col("size") >= min_history)
        .filter(is_positive_finite(F.col("deviation")))
        .filter(F.col("largest") - F.col("mean") > max_z * F.col("deviation"))
        .select(*_ACCOUNT_TIME_KEY, "size", "mean", "deviation")
    )
    return (
        join_skewed(valid_withdrawals, history, _ACCOUNT_TIME_KEY)
        .selectExpr(
            "transaction_id",
            *_ACCOUNT_TIME_KEY,
            "amount",
            "size AS history_count",
            "mean AS history_mean",
            "try_divide(amount - mean, deviation) AS z_score",
        )
        .filter(F.col("z_score") > max_z)
    )


def _compute_moments_per_timestamp(withdrawals: DataFrame) -> DataFrame:
    """Compute the count, mean, sum of squared deviations and maximum per account and timestamp.

    The results are exact when all amounts are equal.
    """
    has_variance = F.min("amount") < F.max("amount")
    return withdrawals.groupBy(*_ACCOUNT_TIME_KEY).agg(
        F.count("*").alias("size"),
        F.when(has_variance, F.avg("amount")).otherwise(F.max("amount")).alias("mean"),
        F.when(has_variance, F.var_pop("amount") * F.count("*"))
        .otherwise(0.0)
        .alias("squares"),
        F.max("amount").alias("largest"),
    )


def _merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments by key, centring the sums on the smallest group mean."""
    delta = F.col("mean") - F.col("origin")
    count = F.sum("size")
    delta_sum = F.sum(F.col("size") * delta)
    sum_squares = F.sum(F.col("squares") + F.col("size") * delta * delta)
    return (
        moments.withColumn("origin", F.min("mean").over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            count.alias("size"),
            (F.min("origin") + delta_sum / count).alias("mean"),
            (sum_squares - delta_sum * delta_sum / count).alias("squares"),
            F.max("largest").alias("largest"),
        )
    )


def _compute_preceding_moments(
    moments: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Replace each group's moments with those of all preceding groups, sorting nulls first.

    Sums are centred on the first group's mean. Raw sums of squares would suffer catastrophic
    cancellation when amounts are large and their variance is small.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_frame = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    delta = F.col("mean") - F.col("origin")
    count = F.sum("size").over(preceding_frame)
    delta_sum = F.sum(F.col("size") * delta).over(preceding_frame)
    sum_squares = F.sum(F.col("squares") + F.col("size") * delta * delta).over(
        preceding_frame
    )
    first_mean = F.first("mean").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        moments.withColumn("origin", first_mean)
        .withColumns(
            {
                "size": count,
                "mean": F.col("origin") + delta_sum / count,
                "squares": sum_squares - delta_sum * delta_sum / count,
            }
        )
        .drop("origin")
    )


def first_city_visits(
    withdrawals: DataFrame, min_history: int, busy: Column | None = None
) -> DataFrame:
    """Find an account's first withdrawal in each city, given at least ``min_history`` earlier ones.

    City names are compared ignoring case and leading or trailing spaces.
    """
    first_visits = withdrawals.groupBy(
        "account_id", normalise_name("city").alias("city")
    ).agg(F.min("event_time").alias("event_time"))
    timeline = with_preceding_aggregates(
        first_visits.unionByName(
            withdrawals.groupBy(*_ACCOUNT_TIME_KEY).count(), allowMissingColumns=True
        ),
        ["account_id"],
        [F.unix_micros("event_time")],
        time_slices(busy=busy),
        sums={
            "earlier_withdrawals": "count",
            "earlier_cities": F.col("city").isNotNull().cast("bigint"),
        },
        tied=True,
    )
    is_visit_with_history = F.col("city").isNotNull() & (
        F.col("earlier_withdrawals") >= min_history
    )
    return (
        timeline.filter(is_visit_with_history)
        .withColumnRenamed("event_time", "first_time")
        .drop("count")
    )


def find_cash_outs(
    transactions: DataFrame, within_seconds: int, min_share: float
) -> DataFrame:
    """Find withdrawals of at least ``min_share`` of the account's latest deposit soon after it.

    Only successful transactions count. Deposit timestamp ties are broken by the largest amount.
    """
    amount = F.col("amount")
    successful_txns = transactions.filter(
        is_pin_accepted() & is_positive_finite(amount)
    )
    max_amounts = (
        successful_txns.filter(is_deposit() | is_withdrawal())
        .groupBy(*_ACCOUNT_TIME_KEY)
        .agg(
            F.max(F.when(is_deposit(), amount)).alias("deposited"),
            F.max(F.when(is_withdrawal(), amount)).alias("withdrawn"),
        )
    )
    ordered_window = Window.partitionBy("account_id", "slice").orderBy("event_time")
    preceding_frame = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    deposited_at = F.when(F.col("deposited").isNotNull(), F.col("event_time"))
    min_amount = min_share * F.col("deposit_amount")
    matches = (
        with_lookback_slice(max_amounts, within_seconds)
        .filter("NOT borrowed OR deposited IS NOT NULL")
        .withColumns(
            {
                "deposit_time": F.max(deposited_at).over(preceding_frame),
                "deposit_amount": F.last("deposited", ignorenulls=True).over(
                    preceding_frame
                ),
            }
        )
        .filter(F.col("event_time") <= add_seconds("deposit_time", within_seconds))
        .filter(~F.col("borrowed") & (F.col("withdrawn") >= min_amount))
        .select(*_ACCOUNT_TIME_KEY, "deposit_time", "deposit_amount")
    )
    return (
        join_skewed(successful_txns.filter(is_withdrawal()), matches, _ACCOUNT_TIME_KEY)
        .filter(amount >= min_amount)
        .select(
            "transaction_id",
            *_ACCOUNT_TIME_KEY,
            "amount",
            "deposit_time",
            "deposit_amount",
        )
    )


def find_failed_pin_spikes(
    withdrawals: DataFrame, min_failed: int, factor: int, baseline_hours: int
) -> DataFrame:
    """Find hours when a city's PIN failure rate exceeds ``factor`` times its trailing baseline.

    The rates are cross-multiplied as decimals, so the comparison is exact at any volume.
    """
    hourly_counts = withdrawals.groupBy(
        "city", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("withdrawals"),
        F.count_if(is_pin_failed()).alias("failed"),
        F.count_distinct(F.when(is_pin_failed(), F.col("account_id"))).alias(
            "failed_accounts"
        ),
    )
    ordered_window = Window.partitionBy("city").orderBy(
        time_bucket_index("hour_start", HOUR)
    )
    baseline_frame = ordered_window.rangeBetween(-baseline_hours, -1)
    scaled_rate = F.col("failed").cast("decimal(19)") * F.col("base_withdrawals")
    scaled_baseline_rate = F.col("base_failed").cast("decimal(19)") * F.col(
        "withdrawals"
    )
    return hourly_counts.withColumns(
        {
            "base_withdrawals": F.sum("withdrawals").over(baseline_frame),
            "base_failed": F.sum("failed").over(baseline_frame),
        }
    ).filter(
        (F.col("failed") >= min_failed) & (scaled_rate > scaled_baseline_rate * factor)
    )
