"""Evaluate URLs against explicit rules and host reputation, using built-in Spark functions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.shrinkage import (
    BetaPosterior,
    estimate_overall_rate,
    estimate_prior_strength,
)
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
_COUNT_COLUMNS = ("trials", "failures")

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.jp ac.uk co.id co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx "
    "com.tr com.tw edu.au gov.uk net.au org.au org.uk blogspot.com github.io".split()
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Reputation:
    """Labelled outcomes, aggregated by host, registered domain and public suffix.

    Each level is shrunk towards its parent level, and suffixes towards the overall rate. A child's
    own counts are subtracted from its parent's when forming its prior, to avoid double counting.

    Attributes:
        counts: For each level from the top down, ``trials`` and ``failures`` grouped by that level.
        strengths: The estimated prior strength of each level.
    """

    counts: dict[str, DataFrame]
    strengths: dict[str, float]
    overall: float
    suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
    ) -> "Reputation":
        """Fit on the ``url`` and ``is_bad`` columns, skipping rows with no host or no label."""
        scratch = ScratchSpace(outcomes.sparkSession)
        host_counts = (
            outcomes.select(url_host("url").alias("host"), "is_bad")
            .filter("host != '' AND is_bad IS NOT NULL")
            .groupBy("host")
            .agg(F.count("*").alias("trials"), F.count_if("is_bad").alias("failures"))
        )
        counts, strengths = {}, {}
        df = _with_domain_levels(host_counts, suffixes)
        keys = ["suffix", "domain", "site"]
        while keys:
            totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            df = scratch.store(df.groupBy(keys).agg(*totals))
            level = keys.pop()
            counts = {level: df.select(level, "trials", "failures")} | counts
            strengths[level] = estimate_prior_strength(
                df, F.col(keys[-1]) if keys else F.lit("")
            )
        return cls(counts, strengths, estimate_overall_rate(df), suffixes)

    def of_hosts(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return each ``host``'s expected ``bad_rate`` and its lower bound, ``least_bad_rate``.

        A host without labelled pages falls back to its domain, and then to its suffix.
        """
        df = _with_domain_levels(hosts.select("host"), self.suffixes)
        for level, counts in self.counts.items():
            level_counts = counts.toDF(level, f"{level}_trials", f"{level}_failures")
            df = join_skewed(df, level_counts, [level], "left")
        df, levels = df.fillna(0), list(self.counts)
        mean = F.lit(self.overall)
        strength = F.lit(self.strengths[levels[0]])
        for level, child_level in pairwise(levels):
            trials, failures = (
                F.col(f"{level}_{name}") - F.col(f"{child_level}_{name}")
                for name in _COUNT_COLUMNS
            )
            sibling_posterior = BetaPosterior(trials, failures, mean, strength)
            child_prior = {
                f"{child_level}_mean": sibling_posterior.mean(),
                f"{child_level}_strength": sibling_posterior.strength_for_child(
                    self.strengths[child_level]
                ),
            }
            df = df.withColumns(child_prior)
            mean, strength = map(F.col, child_prior)
        posterior = BetaPosterior(
            *(F.col(f"{levels[-1]}_{name}") for name in _COUNT_COLUMNS), mean, strength
        )
        lower_bound = posterior.lower_bound(confidence)
        return df.select(
            "host",
            posterior.mean().alias("bad_rate"),
            lower_bound.alias("least_bad_rate"),
        )


def evaluate_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and rates for each ``url``.

    The longest matching rule takes precedence, with ties going to the first listed. If none match,
    a page is blocked when its host's bad rate exceeds ``max_bad_rate`` with the given confidence.

    A URL that is null or lacks ``://`` has an empty host and path, and gets the overall prior.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_rates = materialize(
        reputation.of_hosts(parsed_urls.select("host").distinct(), confidence)
    )
    rule_decisions = (
        F.when(rule.fits(), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    reputation_verdict = F.when(
        F.col("least_bad_rate") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    decision = F.coalesce(*rule_decisions, F.array(F.lit(None), reputation_verdict))
    return join_skewed(parsed_urls, host_rates, ["host"]).select(
        *parsed_urls.columns,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "bad_rate",
        "least_bad_rate",
    )


def _with_domain_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), ``domain`` and ``suffix``.

    An IP address is its own domain and has an empty suffix.
    """
    depth = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = F.substring_index("site", ".", -num_labels).isin(*suffixes)
        depth = F.when(has_known_suffix, num_labels).otherwise(depth)
    return (
        hosts.withColumn("site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", ""))
        .withColumns(
            {"depth": depth, "is_address": F.col("site").rlike(r"^(\[|[\d.]+\z)")}
        )
        .selectExpr(
            *hosts.columns,
            "site",
            "if(is_address, site, substring_index(site, '.', -depth - 1)) AS domain",
            "if(is_address, '', substring_index(site, '.', -depth)) AS suffix",
        )
    )
