"""Segment accounts by withdrawal behavior using k-means clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.numbers import is_positive_finite
from tellerwatch.operators.transactions import is_pin_failed

FEATURES = ("log_count", "log_amount", "log_cities", "failed_share")

_GRID_STEP = 0.05
_ACCOUNTS_PER_TASK = 2_000_000
_SEED = 7


def build_account_features(withdrawals: DataFrame) -> DataFrame:
    """Compute each account's PIN failure rate and log1p of count, mean amount and city count."""
    amount = F.col("amount")
    mean_amount = F.avg(F.when(is_positive_finite(amount), amount))
    return withdrawals.groupBy("account_id").agg(
        F.log1p(F.count("*")).alias("log_count"),
        F.log1p(F.coalesce(mean_amount, F.lit(0.0))).alias("log_amount"),
        F.log1p(F.count_distinct("city")).alias("log_cities"),
        (F.count_if(is_pin_failed()) / F.count("*")).alias("failed_share"),
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling weights and the cluster centroids in the scaled feature space.

    Attributes:
        weights: The inverse standard deviation of each feature, or 0 for a constant feature.
    """

    weights: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, accounts: DataFrame, num_segments: int) -> Segmentation:
        """Fit the segmentation to the output of `build_account_features`, scanning it twice.

        Features are quantized to a fine grid, and k-means runs on the cells, weighted by account
        count and partitioned and sorted by value. This leaves far fewer rows to iterate over and
        makes the result independent of the input partitioning.
        """
        stddev_aggs = (
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
        )
        account_count, *stddevs = accounts.agg(F.count("*"), *stddev_aggs).first()
        # Round off the last digits, which depend on the floating-point summation order.
        weights = [float(f"{1 / stddev:.9g}") if stddev else 0.0 for stddev in stddevs]
        if not any(weights):
            return cls(weights, [[0.0] * len(FEATURES)])

        cell = F.array(
            *(F.rint(x / _GRID_STEP) * _GRID_STEP for x in _scale_features(weights))
        )
        grid = (
            accounts.groupBy(cell.alias("cell"))
            .count()
            .repartition(1 + account_count // _ACCOUNTS_PER_TASK, "cell")
            .sortWithinPartitions("cell")
        )
        estimator = KMeans(
            k=num_segments, weightCol="count", seed=_SEED, maxIter=100, tol=0.005
        )
        model = estimator.fit(
            grid.withColumn("features", array_to_vector(F.col("cell")))
        )
        return cls(
            weights, sorted(centroid.tolist() for centroid in model.clusterCenters())
        )

    def assign(self, accounts: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        features = _scale_features(self.weights)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return accounts.withColumn("segment", nearest_index.cast("int"))


def _scale_features(weights: list[float]) -> list[Column]:
    return [F.col(name) * weight for name, weight in zip(FEATURES, weights)]
