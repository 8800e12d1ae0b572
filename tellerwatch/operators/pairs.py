"""Find account pairs with withdrawal bursts in the same city and window more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.operators.rules import MULTIPLE_WITHDRAWALS, group_by_window
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import ScratchSpace, materialize

# Accounts with more buckets than this are joined on single buckets instead of bucket pairs.
HOT_ACCOUNT_BUCKET_THRESHOLD = 64

# Accounts that share a blocking key are salted into blocks of roughly this size.
BLOCK_SIZE = 1_000


def find_burst_buckets(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Return each (window, city) bucket, as ``spot``, where an account has too many withdrawals."""
    counts = group_by_window(withdrawals, settings, "account_id", "city").count()
    bursts = counts.filter(MULTIPLE_WITHDRAWALS.fires(settings, F.col("count")))
    return bursts.select("account_id", F.struct("window_start", "city").alias("spot"))


def find_coordinated_pairs(
    buckets: DataFrame,
    hot_threshold: int = HOT_ACCOUNT_BUCKET_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return account pairs sharing at least two buckets, with the count and first and last window.

    For regular accounts, candidate pairs are deduplicated and each is counted once by intersecting
    its two bucket lists. A hot account's list may not fit in memory, but hot accounts are rare, so
    they are joined on single buckets (a size-aware overlap join, Deng, Tao and Li 2018). Both
    strategies are exact.
    """
    with ScratchSpace(buckets.sparkSession) as scratch:
        buckets = scratch.store(buckets)
        shared = join_skewed(
            buckets, buckets.groupBy("spot").count().filter("count > 1"), ["spot"]
        )
        bucket_counts = (
            shared.groupBy("account_id")
            .agg(F.count("*").alias("spots"))
            .filter("spots > 1")
        )
        eligible = materialize(
            join_skewed(shared, bucket_counts, ["account_id"]).select(
                "account_id", "spot", (F.col("spots") > hot_threshold).alias("busy")
            )
        )

    sorted_buckets = F.sort_array(F.collect_list("spot")).alias("visited")
    bucket_lists = materialize(
        eligible.filter("NOT busy").groupBy("account_id").agg(sorted_buckets)
    )
    candidates = (
        _join_on_blocking_keys(generate_blocking_keys(bucket_lists), block_size)
        .drop("spots")
        .distinct()
    )
    for side in "ab":
        candidates = join_skewed(
            candidates, bucket_lists.toDF(f"account_{side}", side), [f"account_{side}"]
        )
    shared_windows = evaluate_once(F.array_intersect("a", "b")["window_start"])
    regular_pairs = candidates.withColumn("windows", shared_windows).select(
        "account_a",
        "account_b",
        F.size("windows"),
        F.array_min("windows"),
        F.array_max("windows"),
    )

    single_bucket_keys = eligible.selectExpr(
        "account_id", "array(spot) AS spots", "busy AS leads"
    )
    window_start = F.col("spots")[0]["window_start"]
    return (
        _join_on_blocking_keys(single_bucket_keys, block_size)
        .groupBy("account_a", "account_b")
        .agg(
            F.count("*").alias("shared_bursts"),
            F.min(window_start).alias("first_window"),
            F.max(window_start).alias("last_window"),
        )
        .union(regular_pairs)
        .filter("shared_bursts > 1")
    )


def generate_blocking_keys(bucket_lists: DataFrame) -> DataFrame:
    """Generate blocking keys (``spots``) from each account's bucket list (``visited``).

    When a bucket's accounts are mostly unrelated, it is cheaper to key on that bucket paired with
    a later one, so that every match is a result. Accounts in a fraud ring would match again on
    every later bucket, so keying on the bucket alone is cheaper for them. Each bucket uses the
    strategy that produces fewer candidate pairs.
    """
    account_buckets = bucket_lists.select(
        "*", F.explode("visited").alias("spot")
    ).selectExpr("account_id", "spot", "filter(visited, each -> each > spot) AS later")
    pair_count = F.expr("count * (count - 1D)")
    costs = (
        account_buckets.selectExpr(
            "spot", "explode(array_append(later, spot)) AS second"
        )
        .groupBy("spot", "second")
        .count()
        .groupBy("spot")
        .agg(
            F.sum(
                F.when(F.expr("second = spot"), pair_count).otherwise(-pair_count)
            ).alias("extra")
        )
    )
    keys_sql = "if(extra <= 0, array(array(spot)), transform(later, each -> array(spot, each)))"
    return materialize(
        join_skewed(account_buckets, costs, ["spot"]).selectExpr(
            "account_id", f"explode({keys_sql}) AS spots", "true AS leads"
        )
    )


def _join_on_blocking_keys(blocking_keys: DataFrame, block_size: int) -> DataFrame:
    """Pair accounts that share a blocking key (``spots``) using a salted self-join.

    At least one account in each pair has ``leads`` set.
    """
    leaders = blocking_keys.filter("leads").selectExpr("spots", "account_id AS leader")
    block_counts = leaders.groupBy("spots").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    salted = join_skewed(leaders, block_counts, ["spots"]).selectExpr(
        "spots", "leader", "pmod(xxhash64(leader), blocks) AS block"
    )
    replicated = join_skewed(blocking_keys, block_counts, ["spots"]).selectExpr(
        "spots", "account_id", "leads", "explode(sequence(0, blocks - 1)) AS block"
    )
    return (
        replicated.join(salted, ["spots", "block"])
        .filter("NOT leads OR leader < account_id")
        .selectExpr(
            "least(leader, account_id) AS account_a",
            "greatest(leader, account_id) AS account_b",
            "spots",
        )
    )
