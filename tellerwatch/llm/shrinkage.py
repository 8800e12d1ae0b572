"""Empirical Bayes shrinkage of failure rates, using built-in Spark functions.

Each group's true rate is assumed to come from a beta prior. The prior's strength is estimated from
the overdispersion between groups, and acts as a pseudo-count of trials at the prior mean.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The cap lets enough evidence outweigh the prior, even if groups have been similar so far.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


def estimate_prior_strength(groups: DataFrame, parent: Column) -> float:
    """Estimate prior strength from group ``trials`` and ``failures`` by the method of moments.

    The groups' chi-square about the pooled rate of their ``parent`` exceeds its degrees of freedom
    in proportion to 1 / (strength + 1) (Kleinman 1973). Returns `MAX_PRIOR_STRENGTH` if no groups
    share a parent.
    """
    parent_stats = (
        groups.filter("trials > 0")
        .groupBy(parent.alias("parent"))
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(trials) AS total"),
            F.expr("sum(failures) / sum(trials) AS rate"),
            F.expr("sum(pow(failures, 2) / trials) AS squares"),
            F.expr("sum(pow(trials, 2)) AS squared_trials"),
        )
        .filter("freedom > 0 AND rate > 0 AND rate < 1")
    )
    excess, scale = parent_stats.selectExpr(
        "sum((squares - total * rate * rate) / (rate * (1 - rate)) - freedom)",
        "sum(total - squared_trials / total - freedom)",
    ).first()
    if not scale or excess <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(scale / excess - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def estimate_overall_rate(groups: DataFrame) -> float:
    """Return the pooled failure rate, with a pseudo-count of 0.5 per outcome to avoid 0 and 1."""
    trials, failures = groups.agg(F.sum("trials"), F.sum("failures")).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


@dataclass(frozen=True)
class BetaPosterior:
    """The beta posterior of a group's failure rate, given its observed trials."""

    trials: Column
    failures: Column
    prior_mean: Column
    strength: Column | float

    def mean(self) -> Column:
        return (self.failures + self.strength * self.prior_mean) / (
            self.trials + self.strength
        )

    def strength_for_child(self, child_strength: float) -> Column:
        """Return the effective strength of this posterior when used as a child group's prior.

        ``child_strength`` describes how tightly children cluster around the group's rate.
        Uncertainty about that rate adds variance, so the result is lower than either strength.
        """
        posterior_strength = self.trials + self.strength
        return (
            posterior_strength
            * child_strength
            / (posterior_strength + child_strength + 1)
        )

    def lower_bound(self, confidence: float) -> Column:
        """Return the lower bound that the true rate exceeds with probability ``confidence``.

        Spark has no beta quantile function, so this uses Paulson's cube-root approximation. It
        requires at least one success; clamping the success count up to 1 only lowers the bound.
        """
        if not 0.5 <= confidence < 1:
            raise ValueError("confidence must be at least 0.5 and below 1")
        z = NormalDist().inv_cdf(confidence)
        alpha = self.failures + self.strength * self.prior_mean
        beta = F.greatest(self.trials + self.strength - alpha, F.lit(1.0))
        u, v = 1 / (9 * alpha), 1 / (9 * beta)
        spread = F.sqrt(u * (1 - v) ** 2 + v * (1 - u) ** 2 - z * z * u * v)
        root = ((1 - u) ** 2 - z * z * u) / ((1 - u) * (1 - v) + z * spread)
        return F.when(
            1 - u > z * F.sqrt(u), 1 - beta / (beta + alpha * root**3)
        ).otherwise(0.0)
