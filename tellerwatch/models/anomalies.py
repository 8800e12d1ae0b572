"""Unsupervised anomaly detection that scores account windows by distance from a baseline."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import is_positive_finite, sum_or_zero
from tellerwatch.operators.rules import group_by_window
from tellerwatch.operators.transactions import is_pin_failed

FEATURES = ("log_count", "log_cities", "log_failures", "log_amount")

# A correlation matrix with an eigenvalue below this threshold is treated as singular.
_MIN_EIGENVALUE = 1e-10


def build_window_features(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Compute log1p of withdrawal, city and failed PIN counts and amount per account window."""
    amount = F.col("amount")
    return group_by_window(withdrawals, settings, "account_id").agg(
        F.log1p(F.count("*")).alias("log_count"),
        F.log1p(F.count_distinct("city")).alias("log_cities"),
        F.log1p(F.count_if(is_pin_failed())).alias("log_failures"),
        F.log1p(sum_or_zero(F.when(is_positive_finite(amount), amount))).alias(
            "log_amount"
        ),
    )


@dataclass(frozen=True)
class WindowBaseline:
    """The mean vector and population covariance matrix of `FEATURES`."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, windows: DataFrame) -> WindowBaseline:
        """Fit the baseline to the output of `build_window_features` in a single aggregation.

        Constant features get a covariance of exactly 0.
        """
        varies = {name: F.min(name) < F.max(name) for name in FEATURES}
        covariance_rows = (
            F.array(
                *(
                    F.when(
                        varies[a] & varies[b], F.covar_pop(*sorted((a, b)))
                    ).otherwise(0.0)
                    for b in FEATURES
                )
            )
            for a in FEATURES
        )
        means = (F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURES)
        return cls(*windows.agg(F.array(*means), F.array(*covariance_rows)).first())

    def score(self, windows: DataFrame) -> DataFrame:
        """Add ``score``, the squared Mahalanobis distance; null if the covariance is singular."""
        whitening_matrix = self._whitening()
        if whitening_matrix is None:
            return windows.withColumn("score", F.lit(None).cast("double"))
        centered = [F.col(name) - mean for name, mean in zip(FEATURES, self.mean)]
        whitened = (
            sum(weight * feature for weight, feature in zip(row, centered))
            for row in whitening_matrix.tolist()
        )
        return windows.withColumn(
            "score", sum(component * component for component in whitened)
        )

    def _whitening(self) -> np.ndarray | None:
        """Return the whitening matrix, or None if the covariance is singular or not finite."""
        covariance = np.array(self.covariance)
        stddevs = np.sqrt(np.diag(covariance))
        if not (np.isfinite(covariance).all() and stddevs.all()):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        if eigenvalues.min() < _MIN_EIGENVALUE:
            return None
        return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
