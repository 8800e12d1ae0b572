"""Find possible card skimming locations from the earlier withdrawals of defrauded accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import utc_date
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import materialize


def find_points_of_compromise(
    withdrawals: DataFrame, verdicts: DataFrame, min_victims: int
) -> DataFrame:
    """Return each city and date with at least ``min_victims`` accounts that were later defrauded.

    ``lift`` is the city's victim rate divided by the rate across all cities on that date.

    An account is exposed wherever it withdraws before the date of its first confirmed fraud, if
    any, and is a victim if it has one. Withdrawals are aggregated to one row per account, city and
    date before any join on account.
    """
    visits = materialize(
        withdrawals.join(verdicts.filter("is_fraud"), "transaction_id", "left")
        .groupBy("account_id", "city", utc_date("event_time").alias("visit_date"))
        .agg(F.bool_or("is_fraud").alias("is_fraud"))
    )
    fraud_visits = visits.filter("is_fraud")
    first_fraud_dates = fraud_visits.groupBy("account_id").agg(
        F.min("visit_date").alias("at")
    )
    exposures = (
        join_skewed(visits, first_fraud_dates, ["account_id"], "left")
        .filter("at IS NULL OR at > visit_date")
        .selectExpr("account_id", "city", "visit_date", "at IS NOT NULL AS is_victim")
    )
    count_aggs = (
        F.count("*").alias("exposed_accounts"),
        F.count_if("is_victim").alias("victims"),
    )
    victim_rate = F.col("victims") / F.col("exposed_accounts")
    daily_counts = (
        exposures.drop("city").distinct().groupBy("visit_date").agg(*count_aggs)
    )
    city_counts = exposures.groupBy("city", "visit_date").agg(*count_aggs)
    return (
        city_counts.filter(F.col("victims") >= max(min_victims, 1))
        .join(
            daily_counts.select("visit_date", victim_rate.alias("usual_share")),
            "visit_date",
        )
        .select(
            *city_counts.columns, (victim_rate / F.col("usual_share")).alias("lift")
        )
    )
