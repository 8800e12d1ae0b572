"""Withdrawal statistics computed from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import is_positive_finite, sum_or_zero
from tellerwatch.functions.text import distinct_sketch
from tellerwatch.functions.times import utc_date

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 5_000

# 2^14 registers: at most about 16 kB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_amount_quantiles(withdrawals: DataFrame, limit: float) -> DataFrame:
    """Estimate percentiles of positive finite amounts per city, with at most 0.02% rank error."""
    amount = F.col("amount")
    estimates = F.percentile_approx(
        amount, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        withdrawals.filter(is_positive_finite(amount))
        .groupBy("city")
        .agg(
            F.count("*").alias("withdrawals"),
            F.count_if(amount > limit).alias("above_limit"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_account_sketches(withdrawals: DataFrame) -> DataFrame:
    """Count withdrawals and build a HyperLogLog ``sketch`` of accounts per ``area`` and date."""
    return withdrawals.groupBy("area", utc_date("event_time").alias("txn_date")).agg(
        F.count("*").alias("withdrawals"),
        distinct_sketch("account_id", _SKETCH_BITS).alias("sketch"),
    )


def merge_account_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per area and date, per area, per date and overall.

    A null grouping column marks a total over all values of that column.
    """
    aggregations = (
        sum_or_zero("withdrawals").alias("withdrawals"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts_estimate"),
    )
    grouping_sets = [["area", "txn_date"], ["area"], ["txn_date"]]
    subtotals = sketches.groupingSets(grouping_sets, "area", "txn_date").agg(
        *aggregations
    )
    return subtotals.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find the values in each string column whose relative frequency exceeds ``support``.

    Each ``item`` is returned with its ``count`` and the total row count, ``all``.

    ``freqItems`` yields at most ``1 / support`` candidates per column, with no false negatives.
    A second pass counts only those candidates and removes the false positives.
    """
    candidates = df.stat.freqItems(list(columns), support).first()
    item_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(F.col(column).isin(items), F.col(column)).alias("item"),
        )
        for column, items in zip(columns, candidates)
    )
    return (
        df.select(F.inline(F.array(*item_structs)))
        .groupBy("column_name", "item")
        .count()
        .groupBy("column_name")
        .agg(
            F.collect_list(F.struct("item", "count")).alias("items"),
            F.sum("count").alias("all"),
        )
        .select("column_name", F.inline("items"), "all")
        .filter(F.col("item").isNotNull() & (F.col("count") > F.col("all") * support))
    )
