"""Fraud scorecard trained on analyst verdicts and the features underlying the rules.

Each feature is binned into bands, and a logistic regression assigns points for every band
threshold that a withdrawal exceeds. Training needs only the case count per combination of bands.
That table has a bounded size regardless of the number of cases, and its counts are exact, so
training is deterministic.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import sum_or_zero
from tellerwatch.functions.times import HOUR, MICROS
from tellerwatch.models.logistic import is_night, predict_probability
from tellerwatch.operators.skew import (
    join_skewed,
    first_per_key,
    with_preceding_aggregates,
    with_lookback_slice,
)
from tellerwatch.operators.transactions import is_pin_failed
from tellerwatch.sources.folders import ScratchSpace

# Feature -> band thresholds. A value above a threshold falls into the next band.
BANDS = {
    "amount": (0, 5_000, 10_000, 20_000, 35_000, 50_000),
    "failed": (0,),
    "night": (0,),
    "recent_withdrawals": (1, 2, 3, 5),
    "recent_failures": (0, 1, 3),
    "hour_withdrawals": (0, 2),
    "usual_withdrawals": (0, 3, 10, 30),
}
_RECENT_SECONDS = 300
_BASELINE_SECONDS = 6 * HOUR
_REG_PARAM = 0.001


def build_cases(withdrawals: DataFrame, is_hot_key: Column | None = None) -> DataFrame:
    """Build point-in-time features for each transaction ID as of its earliest event time.

    The account's withdrawals are counted over the last five minutes, the rest of the last hour
    and the five hours before that. The last count distinguishes bursts from sustained activity.
    Only accounts matching ``is_hot_key`` (all by default) are partitioned into time slices.
    """
    join_keys = ["account_id", "event_time"]
    window = Window.partitionBy("account_id", "slice").orderBy(
        F.unix_micros("event_time")
    )

    def rolling_sum(column: str, min_age_seconds: int, max_age_seconds: int) -> Column:
        upper, lower = (
            F.sum(column).over(
                window.rangeBetween(Window.unboundedPreceding, -age * MICROS)
            )
            for age in (min_age_seconds, max_age_seconds)
        )
        return F.coalesce(upper, F.lit(0)) - F.coalesce(lower, F.lit(0))

    event_counts = withdrawals.groupBy(join_keys).agg(
        F.count("*").alias("count"), F.count_if(is_pin_failed()).alias("failures")
    )
    activity = (
        with_lookback_slice(event_counts, _BASELINE_SECONDS, is_hot_key)
        .select(
            *join_keys,
            "borrowed",
            rolling_sum("count", 0, _RECENT_SECONDS).alias("recent_withdrawals"),
            rolling_sum("failures", 0, _RECENT_SECONDS).alias("recent_failures"),
            rolling_sum("count", _RECENT_SECONDS, HOUR).alias("hour_withdrawals"),
            rolling_sum("count", HOUR, _BASELINE_SECONDS).alias("usual_withdrawals"),
        )
        .filter("NOT borrowed")
    )
    attempts = withdrawals.select(
        "transaction_id",
        *join_keys,
        "amount",
        is_pin_failed().cast("int").alias("failed"),
    )
    first_attempts = first_per_key(
        attempts, ["transaction_id"], ["event_time", "account_id", "amount", "failed"]
    )
    return (
        join_skewed(first_attempts, activity, join_keys)
        .withColumn("night", is_night().cast("int"))
        .select("transaction_id", "event_time", *BANDS)
    )


def _band_indicators() -> list[Column]:
    return [
        F.expr(f"CAST({feature} > {threshold} AS double)")
        for feature, thresholds in BANDS.items()
        for threshold in thresholds
    ]


def fit(labeled: DataFrame) -> LogisticRegressionModel:
    """Fit the band weights to cases labeled with ``is_fraud``.

    A pseudo-count of one per class keeps the model defined when labels are few or all one class.
    """
    floors = [_band_floor(feature).alias(feature) for feature in BANDS]
    counts = labeled.groupBy(
        *floors, F.col("is_fraud").cast("double").alias("label")
    ).count()
    pseudo_counts = labeled.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0) for _ in BANDS), F.col("id").cast("double"), F.lit(1)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, standardization=False, tol=1e-5
    )
    with ScratchSpace(labeled.sparkSession) as scratch:
        # Binning yields fewer than 20,000 rows. Sorting makes the solver's sums deterministic.
        train_df = (
            counts.union(pseudo_counts)
            .repartition(1)
            .sortWithinPartitions(counts.columns)
        )
        features = array_to_vector(F.array(*_band_indicators()))
        return estimator.fit(scratch.store(train_df).withColumn("features", features))


def _band_floor(feature: str) -> Column:
    """Map a feature value to the integer lower bound of its band."""
    return F.greatest(
        F.lit(0), *(F.when(F.col(feature) > edge, edge + 1) for edge in BANDS[feature])
    )


def score(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that analysts would label the case as fraud."""
    return cases.withColumn("score", predict_probability(model, _band_indicators()))


def evaluate_scores(labeled: DataFrame) -> DataFrame:
    """Summarize scored cases with ``is_fraud`` in one row: ``frauds``, ``others`` and ``roc_auc``.

    The ROC AUC is exact, and null unless both classes are present.
    """
    score_counts = labeled.groupBy("score").agg(
        F.count_if("is_fraud").alias("frauds"),
        F.count_if(~F.col("is_fraud")).alias("others"),
    )
    ranked = with_preceding_aggregates(
        score_counts,
        [],
        ["score"],
        F.floor(F.col("score") * 100),
        sums={"others_below": "others"},
    )
    u_statistic = F.sum(F.col("frauds") * (F.col("others_below") + F.col("others") / 2))
    pair_count = F.sum("frauds").cast("double") * F.sum("others")
    return ranked.agg(
        sum_or_zero("frauds").alias("frauds"),
        sum_or_zero("others").alias("others"),
        F.try_divide(u_statistic, pair_count).alias("roc_auc"),
    )
