"""Jobs that analyse links between accounts with shared customers or coordinated activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.operators import cells, compromise, network, pairs
from tellerwatch.plans.inputs import (
    read_archived_transactions,
    read_archived_withdrawals,
)
from tellerwatch.sources.tables import read_table


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts with shared customers, to investigate fraud rings."""
    return network.find_connected_accounts(
        network.get_account_links(read_archived_transactions(spark, data_dir))
    )


def hops_from_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-customer hops from each account to the nearest one with a stored alert."""
    account_id_cells = read_table(spark, data_dir, "alert_cells").filter(
        cells.is_cell_for("account_id")
    )
    links = network.get_account_links(read_archived_transactions(spark, data_dir))
    return network.find_nearest_sources(
        links, account_id_cells.selectExpr("cell_value AS account_id")
    )


def account_risk_spread(
    spark: SparkSession, data_dir: str, *, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from accounts with confirmed fraud to accounts that share their customers."""
    confirmed_frauds = read_table(spark, data_dir, "fraud_verdicts").filter("is_fraud")
    links = (
        network.filter_linking_transactions(read_archived_transactions(spark, data_dir))
        .join(confirmed_frauds, "transaction_id", "left")
        .groupBy("account_id", "customer_id")
        .agg((F.count("is_fraud") > 0).alias("confirmed"))
    )
    return network.propagate_risk(links, passes, damping)


def coordinated_account_pairs(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Find account pairs whose bursts repeatedly co-occur in the same city and window."""
    withdrawals = read_archived_withdrawals(spark, data_dir)
    return pairs.find_coordinated_pairs(pairs.find_burst_buckets(withdrawals, settings))


def trace_points_of_compromise(
    spark: SparkSession, data_dir: str, *, min_victims: int = 2
) -> DataFrame:
    """Find the cities and dates of withdrawals by accounts that were later defrauded."""
    verdicts = read_table(spark, data_dir, "fraud_verdicts")
    withdrawals = read_archived_withdrawals(spark, data_dir)
    return compromise.find_points_of_compromise(withdrawals, verdicts, min_victims)
