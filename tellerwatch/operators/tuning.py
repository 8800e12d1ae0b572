"""Evaluate the rules on past withdrawals: thresholds, lateness, false positives and verdicts."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import islice, product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import exceeds, is_positive_finite, sum_or_zero
from tellerwatch.functions.text import normalise_name
from tellerwatch.functions.times import DAY, add_seconds, floor_time
from tellerwatch.operators.rules import (
    ACCOUNT_WINDOW_KEY,
    HIGH_VALUE,
    MULTIPLE_CITIES,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    RULES,
    WINDOW_RULES,
    find_alerted_windows,
    apply_rule,
    group_by_window,
    contributes_to_alert,
    window_start,
)
from tellerwatch.operators.skew import join_skewed, with_preceding_aggregates
from tellerwatch.operators.transactions import is_pin_failed, with_verdict
from tellerwatch.sources.folders import materialize

# Settings are inlined as literals in the query plan; each withdrawals scan evaluates this many.
SETTINGS_PER_SCAN = 64


def backtest(withdrawals: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the ``alerts`` and alerted ``accounts`` each settings row would produce per rule."""
    valid_settings = settings.filter("window_seconds > 0")
    grid = valid_settings.select(
        "setting_id",
        F.explode(F.lit([rule.reason for rule in RULES])).alias("reason"),
        F.lit(None).cast("string").alias("account_id"),
    )
    results = [grid]
    settings_iter = valid_settings.toLocalIterator()
    while batch := list(islice(settings_iter, SETTINGS_PER_SCAN)):
        results += [
            _backtest_high_value_rule(withdrawals, batch),
            _backtest_window_rules(withdrawals, batch),
        ]
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("setting_id", "reason")
        .agg(
            F.count("account_id").alias("alerts"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def _backtest_high_value_rule(
    withdrawals: DataFrame, settings: Sequence[Row]
) -> DataFrame:
    trials = [
        (
            setting.setting_id,
            HIGH_VALUE.reason,
            exceeds(F.col("amount"), setting.max_amount),
        )
        for setting in settings
    ]
    return _explode_fired_trials(withdrawals, trials)


def _backtest_window_rules(
    withdrawals: DataFrame, settings: Sequence[Row]
) -> DataFrame:
    """Backtest the window rules, aggregating only once per distinct window length."""
    length = F.col("length")
    lengths = sorted({setting.window_seconds for setting in settings})
    singleton_can_fire = any(
        setting[rule.limit] < 1 for setting in settings for rule in WINDOW_RULES
    )
    windows = (
        _explode_window_lengths(withdrawals, lengths, keep_lone=singleton_can_fire)
        .groupBy("account_id", length, "window")
        .agg(
            F.sum("rows").alias("withdrawal_count"),
            F.count_distinct("city").alias("city_count"),
            F.sum("failures").alias("failed_pin_attempts"),
        )
    )
    trials = []
    for setting, rule in product(settings, WINDOW_RULES):
        exceeds_threshold = F.col(rule.measure) > max(setting[rule.limit], 0)
        trials.append(
            (
                setting.setting_id,
                rule.reason,
                (length == setting.window_seconds) & exceeds_threshold,
            )
        )
    return _explode_fired_trials(windows, trials)


def _explode_window_lengths(
    withdrawals: DataFrame, lengths: list[int], keep_lone: bool
) -> DataFrame:
    """Pre-aggregate withdrawals and explode them into their ``window`` for each ``length``.

    Most windows hold a single withdrawal, which the previous and next timestamps reveal. These
    are dropped unless ``keep_lone`` is set because one withdrawal can fire a rule. At the boundary
    of a daily partition, the adjacent timestamp is assumed to be as close as possible.
    """
    bucket_start = F.unix_seconds(floor_time("event_time", math.gcd(DAY, *lengths)))
    epoch_seconds = F.col("second")
    day_start = epoch_seconds - F.pmod(epoch_seconds, F.lit(DAY))
    day_window = Window.partitionBy("account_id", day_start).orderBy(epoch_seconds)
    exploded = (
        withdrawals.groupBy("account_id", "city", bucket_start.alias("second"))
        .agg(F.count("*").alias("rows"), F.count_if(is_pin_failed()).alias("failures"))
        .withColumns(
            {
                "previous": F.coalesce(
                    F.lag(epoch_seconds).over(day_window), day_start - 1
                ),
                "next": F.coalesce(
                    F.lead(epoch_seconds).over(day_window), day_start + DAY
                ),
            }
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("window", F.expr("floor(second / length)"))
    )
    shares_window = (
        "rows > 1 OR window IN (floor(previous / length), floor(next / length))"
    )
    return exploded if keep_lone else exploded.filter(shares_window)


def _explode_fired_trials(
    df: DataFrame, trials: Sequence[tuple[int, str, Column]]
) -> DataFrame:
    outcomes = (
        F.struct(
            F.when(condition, setting_id).alias("setting_id"),
            F.lit(reason).alias("reason"),
        )
        for setting_id, reason, condition in trials
    )
    return (
        df.filter(reduce(operator.or_, (condition for _, _, condition in trials)))
        .select("account_id", F.inline(F.array(*outcomes)))
        .filter("setting_id IS NOT NULL")
    )


def sweep_allowed_lateness(
    withdrawals: DataFrame,
    lateness_values: Sequence[int],
    settings: RuleSettings = DEFAULTS,
) -> DataFrame:
    """Count dropped rows and missed alerts per window rule and allowed lateness, in one scan.

    A withdrawal is dropped if it arrives at or after its window's end plus the allowed lateness.
    """
    window_end = add_seconds(window_start(settings), settings.window_seconds)
    seconds_late = F.unix_seconds("arrived_at") - F.unix_seconds(window_end)
    annotated = withdrawals.withColumns(
        {"overdue": seconds_late, "failed": is_pin_failed()}
    )
    filters = {"all": F.lit(True)} | {
        str(lateness): F.col("overdue") < lateness for lateness in lateness_values
    }

    city_aggs, window_aggs = [], []
    for scenario, is_included in filters.items():
        count_col = f"withdrawal_count_{scenario}"
        failures_col = f"failed_pin_attempts_{scenario}"
        city_aggs.append(F.count_if(is_included).alias(count_col))
        city_aggs.append(F.count_if(is_included & F.col("failed")).alias(failures_col))
        window_aggs.append(F.sum(count_col).alias(count_col))
        window_aggs.append(F.sum(failures_col).alias(failures_col))
        window_aggs.append(
            F.count_if(F.col(count_col) > 0).alias(f"city_count_{scenario}")
        )
    city_totals = group_by_window(annotated, settings, "account_id", "city").agg(
        *city_aggs
    )
    window_totals = city_totals.groupBy(*ACCOUNT_WINDOW_KEY).agg(*window_aggs)

    metrics = []
    for lateness in lateness_values:
        for rule in WINDOW_RULES:
            count_measure = (
                REPEATED_FAILED_PIN if rule.failed_only else MULTIPLE_WITHDRAWALS
            ).measure
            baseline_fires = rule.fires(settings, F.col(f"{rule.measure}_all"))
            scenario_fires = rule.fires(settings, F.col(f"{rule.measure}_{lateness}"))
            metrics.append(
                F.struct(
                    F.lit(lateness).alias("allowance_seconds"),
                    F.lit(rule.reason).alias("reason"),
                    sum_or_zero(
                        F.col(f"{count_measure}_all")
                        - F.col(f"{count_measure}_{lateness}")
                    ).alias("lost_rows"),
                    F.count_if(baseline_fires).alias("full_alerts"),
                    F.count_if(baseline_fires & ~scenario_fires).alias("missed_alerts"),
                )
            )
    return window_totals.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def find_alerts_from_duplicates(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return count-based alerts that would not fire after deduplicating by transaction id."""
    rules = (MULTIPLE_WITHDRAWALS, REPEATED_FAILED_PIN)
    per_transaction = group_by_window(
        withdrawals, settings, "account_id", "transaction_id"
    ).agg(*(F.count_if(rule.sees()).alias(rule.measure) for rule in rules))
    counts = []
    for rule in rules:
        raw_count = F.sum(rule.measure)
        distinct_count = F.count_if(F.col(rule.measure) > 0)
        is_spurious = rule.fires(settings, raw_count) & ~rule.fires(
            settings, distinct_count
        )
        counts.append(
            F.struct(
                F.when(is_spurious, rule.reason).alias("reason"),
                raw_count.alias("raw_count"),
                distinct_count.alias("distinct_count"),
            )
        )
    return (
        per_transaction.groupBy(*ACCOUNT_WINDOW_KEY)
        .agg(F.array(*counts).alias("counts"))
        .select(*ACCOUNT_WINDOW_KEY, F.inline("counts"))
        .filter("reason IS NOT NULL")
        .select("account_id", "reason", "window_start", "raw_count", "distinct_count")
    )


def find_alerts_from_spelling(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return city alerts that would not fire if case and surrounding spaces were ignored."""
    clean_cities = F.array_sort(
        F.array_distinct(F.transform("cities", lambda city: normalise_name(city)))
    )
    return (
        apply_rule(MULTIPLE_CITIES, withdrawals, settings)
        .select(
            *ACCOUNT_WINDOW_KEY,
            F.col("city_count").alias("raw_count"),
            F.size(clean_cities).cast("bigint").alias("clean_count"),
            clean_cities.alias("clean_cities"),
        )
        .filter(~MULTIPLE_CITIES.fires(settings, F.col("clean_count")))
    )


def compute_precision_recall(
    withdrawals: DataFrame, verdicts: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall per rule, and for ``ANY`` rule, on labelled transaction ids."""
    labelled = with_verdict(withdrawals, verdicts).select("*", window_start(settings))
    predictions = (
        join_skewed(
            labelled,
            find_alerted_windows(withdrawals, settings),
            ACCOUNT_WINDOW_KEY,
            "left",
        )
        .groupBy("transaction_id", "is_fraud")
        .agg(
            *(
                (F.count_if(contributes_to_alert(rule, settings)) > 0).alias(
                    rule.reason
                )
                for rule in RULES
            )
        )
    )
    flags_by_reason = {rule.reason: F.col(rule.reason) for rule in RULES}
    flags_by_reason["ANY"] = reduce(operator.or_, flags_by_reason.values())
    is_fraud = F.col("is_fraud")
    counts = (
        F.struct(
            F.lit(reason).alias("reason"),
            F.count_if(is_flagged & is_fraud).alias("true_hits"),
            F.count_if(is_flagged & ~is_fraud).alias("false_hits"),
            F.count_if(~is_flagged & is_fraud).alias("missed"),
        )
        for reason, is_flagged in flags_by_reason.items()
    )
    return (
        predictions.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .selectExpr(
            "*",
            "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
            "try_divide(true_hits, true_hits + missed) AS hit_recall",
        )
    )


def find_best_amount_limits(labelled: DataFrame, default_limit: float) -> DataFrame:
    """Return the high-value threshold with the best F1 score per ``area``, and the default's F1.

    Every observed amount is a candidate. Running sums in descending order count the rows and
    frauds above each one. To avoid skew, they are computed in slices of about 1.6% of the amount.
    """
    candidate_structs = F.array(
        F.struct(F.col("amount").alias("limit"), F.lit(True).alias("is_row")),
        F.struct(
            F.lit(float(default_limit)).alias("limit"), F.lit(False).alias("is_row")
        ),
    )
    candidates = materialize(
        labelled.filter(is_positive_finite(F.col("amount")))
        .select("area", "is_fraud", F.inline(candidate_structs))
        .groupBy("area", "limit")
        .agg(
            F.count_if("is_row").alias("rows"),
            F.count_if(F.col("is_row") & F.col("is_fraud")).alias("frauds"),
        )
    )
    area_totals = candidates.groupBy("area").agg(
        F.sum("rows").alias("labelled"), F.sum("frauds").alias("all_frauds")
    )
    sort_key = -F.col("limit")
    running_totals = with_preceding_aggregates(
        candidates,
        ["area"],
        [sort_key],
        F.floor(F.asinh(sort_key) * 64),
        sums={"flagged": "rows", "caught": "frauds"},
    )
    f1 = 2 * F.col("caught") / (F.col("flagged") + F.col("all_frauds"))
    return (
        join_skewed(running_totals, area_totals.filter("all_frauds > 0"), ["area"])
        .groupBy("area", "labelled")
        .agg(
            F.max_by("limit", F.struct(f1, "limit")).alias("best_limit"),
            F.max(f1).alias("best_f1"),
            F.max(F.when(F.col("limit") == default_limit, f1)).alias("default_f1"),
        )
    )
