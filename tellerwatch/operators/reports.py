"""Reports for investigators and for the team that runs the detector.

The ``alert_counts`` argument holds the number of ``alerts`` per ``account_id``, ``reason`` and
``alert_time``, either from `rules.compute_alert_counts` or aggregated from any stored alert table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import is_positive_finite, sum_or_zero
from tellerwatch.functions.text import sorted_set
from tellerwatch.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    floor_time,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from tellerwatch.operators.alerts import ALERT_KEY_COLUMNS
from tellerwatch.operators.cells import pivot_cells, from_cells, filter_cells
from tellerwatch.operators.rules import (
    ACCOUNT_WINDOW_KEY,
    HIGH_VALUE,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    RULES,
    WINDOW_RULES,
    alert_measure,
    find_alerted_windows,
    group_by_window,
    contributes_to_alert,
    window_start,
)
from tellerwatch.operators.skew import join_skewed, with_preceding_aggregates
from tellerwatch.operators.transactions import (
    is_withdrawal,
    is_pin_accepted,
    is_pin_failed,
)

_REASONS = sorted(rule.reason for rule in RULES)


def summarize_window_activity(
    transactions: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute the transaction count and the rules' withdrawal metrics per account and window."""
    labelled = transactions.withColumn("withdrawn", is_withdrawal())
    withdrawal_flag = F.col("withdrawn")
    cities = sorted_set(F.when(withdrawal_flag, F.col("city")))
    return group_by_window(labelled, settings, "account_id").agg(
        F.count("*").alias("transaction_count"),
        F.count_if(withdrawal_flag).alias("withdrawal_count"),
        sum_or_zero(F.when(withdrawal_flag, F.col("amount"))).alias("total_amount"),
        F.count_if(withdrawal_flag & is_pin_failed()).alias("failed_pin_attempts"),
        F.size(cities).cast("bigint").alias("city_count"),
        cities.alias("cities"),
    )


def get_evidence_rows(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return one row per withdrawal and window alert it contributed to, with the ``alert_count``."""
    windowed = withdrawals.select("*", window_start(settings))
    reasons = F.array(
        *(
            F.when(contributes_to_alert(rule, settings), rule.reason)
            for rule in WINDOW_RULES
        )
    )
    return (
        join_skewed(
            windowed, find_alerted_windows(withdrawals, settings), ACCOUNT_WINDOW_KEY
        )
        .withColumn("reason", F.explode(reasons))
        .filter("reason IS NOT NULL")
        .withColumn("alert_count", alert_measure(WINDOW_RULES))
    )


def compute_payouts_after_alert(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find when each count-based alert fired and total the strictly later payouts in its window.

    Spark limits each partition to the first few rows per window before the shuffle, so a
    heavily skewed window is never sorted in a single task.
    """
    windowed = withdrawals.select("*", window_start(settings))
    row_number = F.row_number().over(
        Window.partitionBy(*ACCOUNT_WINDOW_KEY).orderBy("event_time")
    )
    burst_alerts, failed_pin_alerts = (
        windowed.filter(rule.sees())
        .select(*ACCOUNT_WINDOW_KEY, "event_time", row_number.alias("place"))
        .filter(F.col("place") == getattr(settings, rule.limit) + 1)
        .selectExpr(
            *ACCOUNT_WINDOW_KEY, f"'{rule.reason}' AS reason", "event_time AS fired_at"
        )
        for rule in (MULTIPLE_WITHDRAWALS, REPEATED_FAILED_PIN)
    )
    amount = F.col("amount")
    is_later_payout = (
        is_pin_accepted()
        & is_positive_finite(amount)
        & (F.col("event_time") > F.col("fired_at"))
    )
    return (
        join_skewed(
            windowed, burst_alerts.unionByName(failed_pin_alerts), ACCOUNT_WINDOW_KEY
        )
        .groupBy("account_id", "reason", "window_start", "fired_at")
        .agg(
            F.count_if(is_later_payout).alias("paid_count"),
            sum_or_zero(F.when(is_later_payout, amount)).alias("paid_amount"),
        )
    )


def rank_city_hotspots(
    withdrawals: DataFrame, sites: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Rank each area's cities by the share of withdrawals that are high-value or part of a burst."""
    count_in_window = F.sum("withdrawals").over(Window.partitionBy(*ACCOUNT_WINDOW_KEY))
    is_burst = MULTIPLE_WITHDRAWALS.fires(settings, count_in_window)
    city_counts = (
        group_by_window(withdrawals, settings, "account_id", "city")
        .agg(
            F.count("*").alias("withdrawals"),
            F.count_if(HIGH_VALUE.fires(settings)).alias("flagged"),
        )
        .withColumn(
            "flagged",
            F.when(is_burst, F.col("withdrawals")).otherwise(F.col("flagged")),
        )
        .groupBy("city")
        .agg(
            F.sum("withdrawals").alias("withdrawals"), F.sum("flagged").alias("flagged")
        )
    )
    rank_window = Window.partitionBy("area").orderBy(F.desc("flagged_share"))
    return (
        sites.select("city", "area")
        .join(city_counts, "city", "left")
        .fillna(0, ["withdrawals", "flagged"])
        .withColumn(
            "flagged_share", F.zeroifnull(F.try_divide("flagged", "withdrawals"))
        )
        .withColumn("area_rank", F.rank().over(rank_window))
    )


def _count_alerts_per_window(
    alert_counts: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Sum ``alerts`` per account window, with a boolean column per reason showing if it fired."""
    reason_flags = (
        F.bool_or(F.col("reason") == reason).alias(reason) for reason in _REASONS
    )
    grouped = alert_counts.groupBy("account_id", window_start(settings, "alert_time"))
    return grouped.agg(F.sum("alerts").alias("alerts"), *reason_flags)


def _reason_list() -> Column:
    fired_reasons = (F.when(F.col(reason), reason) for reason in _REASONS)
    return F.concat_ws(",", *fired_reasons).alias("reasons")


def compute_rule_overlap(
    alert_counts: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Count how often each combination of rules fires on the same account and window."""
    combinations = (
        _count_alerts_per_window(alert_counts, settings)
        .groupBy(_reason_list())
        .agg(
            F.count("*").alias("account_windows"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    # Four rules give at most 15 combinations, so it is safe to collect them into one row with the total.
    return (
        combinations.agg(
            F.collect_list(F.struct("*")).alias("rows"),
            F.sum("account_windows").alias("all"),
        )
        .select(F.inline("rows"), "all")
        .withColumn("share", F.col("account_windows") / F.col("all"))
        .drop("all")
    )


def group_into_incidents(
    alert_counts: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Merge each account's consecutive alerted windows into incidents (gaps and islands).

    Alerts are aggregated per window first, so the per-account sort is bounded by the number of
    windows in the time range.
    """
    row_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy("window_start")
    )
    return (
        _count_alerts_per_window(alert_counts, settings)
        .withColumn(
            "run",
            time_bucket_index("window_start", settings.window_seconds) - row_number,
        )
        .groupBy("account_id", "run")
        .agg(
            F.min("window_start").alias("incident_start"),
            add_seconds(F.max("window_start"), settings.window_seconds).alias(
                "incident_end"
            ),
            F.count("*").alias("window_count"),
            F.sum("alerts").alias("alerts"),
            *(F.bool_or(reason).alias(reason) for reason in _REASONS),
        )
        .select("*", _reason_list())
        .drop("run", *_REASONS)
    )


def build_work_queue(alert_counts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` accounts, ranked by distinct reasons and then by alert count.

    Spark limits each partition to its local top rows before shuffling by day.
    """
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("reason_count"), F.desc("alerts"), "account_id"
    )
    reason_flags = (
        F.max((F.col("reason") == reason).cast("bigint")) for reason in _REASONS
    )
    return (
        alert_counts.groupBy(utc_date("alert_time").alias("alert_date"), "account_id")
        .agg(sum(reason_flags).alias("reason_count"), F.sum("alerts").alias("alerts"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("alert_date", "place", "account_id", "reason_count", "alerts")
    )


def with_alert_history(alert_counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Count new and stored alerts for each newly alerted account, deduplicating stored versions."""
    past_alerts = (
        pivot_cells(filter_cells(cells, ALERT_KEY_COLUMNS), ALERT_KEY_COLUMNS)
        .select(*ALERT_KEY_COLUMNS)
        .dropna()
        .distinct()
    )
    return (
        alert_counts.selectExpr("account_id", "reason", "alerts AS new", "0L AS past")
        .unionByName(
            past_alerts.selectExpr("account_id", "reason", "0L AS new", "1L AS past")
        )
        .groupBy("account_id", "reason")
        .agg(F.sum("new").alias("new"), F.sum("past").alias("past"))
        .groupBy("account_id")
        .agg(
            F.sum("new").alias("new_alerts"),
            F.sum("past").alias("past_alerts"),
            F.count_if(F.expr("new > 0 AND past > 0")).alias("repeated_reasons"),
        )
        .filter("new_alerts > 0")
    )


def roll_up_alerts(alert_counts: DataFrame) -> DataFrame:
    """Count alerts and distinct accounts per hour, per day and in total, by reason and for ``ALL``."""
    with_periods = alert_counts.withColumns(
        {"hour": floor_time("alert_time", HOUR), "day": floor_time("alert_time", DAY)}
    )
    grouping_sets = [
        [*period, *reason]
        for period in (["hour"], ["day"], [])
        for reason in (["reason"], [])
    ]
    grain = (
        F.when(F.col("hour").isNotNull(), "HOUR")
        .when(F.col("day").isNotNull(), "DAY")
        .otherwise("TOTAL")
    )
    return (
        with_periods.groupingSets(grouping_sets, "hour", "day", "reason")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            F.coalesce("reason", F.lit("ALL")).alias("reason"),
            "alerts",
            "accounts",
        )
    )


def count_alerts_per_batch(alerts: DataFrame) -> DataFrame:
    """Count alerts and accounts per rule and ``batch_id``, with a running total for each rule."""
    batch_counts = alerts.groupBy("reason", "batch_id").agg(
        F.count("*").alias("alerts"), F.count_distinct("account_id").alias("accounts")
    )
    with_prior_totals = with_preceding_aggregates(
        batch_counts,
        ["reason"],
        ["batch_id"],
        F.shiftright("batch_id", 16),
        sums={"before": "alerts"},
    )
    return with_prior_totals.withColumn(
        "alerts_so_far", F.col("before") + F.col("alerts")
    ).drop("before")


def find_key_collisions(puts: DataFrame) -> DataFrame:
    """Find row keys written more than once. ``variants`` above 1 means evidence was overwritten."""
    return (
        puts.groupBy([name for name in puts.columns if name != "put_no"])
        .agg(F.count("*").alias("puts"), F.max("put_no").alias("put_no"))
        .groupBy("row_key")
        .agg(
            F.sum("puts").alias("puts"),
            F.count("*").alias("variants"),
            F.max("put_no").alias("winning_put_no"),
        )
        .filter("puts > 1")
    )


def compute_detection_delays(cells: DataFrame) -> DataFrame:
    """Compute the ``delay`` in seconds for each stored alert with a readable reason and timestamps."""
    columns = ["reason", "alert_time", "detected_at"]
    return (
        from_cells(filter_cells(cells, columns), columns)
        .dropna()
        .select(
            "reason",
            utc_date("detected_at").alias("detected_date"),
            seconds_between("alert_time", "detected_at").alias("delay"),
        )
    )


def compute_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delay per reason and date.

    Spark's exact percentile collects each group in one task. To avoid that, this counts the values
    below each distinct delay, partitioned into one-second buckets. The input is read more than once.
    """
    keys = ["reason", "detected_date"]
    delay_counts = delays.groupBy(*keys, "delay").count()
    cumulative_counts = with_preceding_aggregates(
        delay_counts, keys, ["delay"], F.floor("delay"), sums={"below": "count"}
    )
    group_sizes = delays.groupBy(keys).agg(F.count("*").alias("alerts"))

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(F.col("below") * 100 < F.col("alerts") * percent, F.col("delay"))
        )

    return (
        join_skewed(cumulative_counts, group_sizes, keys)
        .groupBy(*keys, "alerts")
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
