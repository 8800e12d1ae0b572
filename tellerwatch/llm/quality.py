"""Document quality rules, and blocking of hosts with high failure rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.shrinkage import (
    BetaPosterior,
    estimate_overall_rate,
    estimate_prior_strength,
)
from tellerwatch.llm.tasks import as_text, apply_in_slices
from tellerwatch.llm.text_measures import METRICS_SCHEMA, measure_texts
from tellerwatch.operators.membership import bloom_anti_join
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import materialize


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The first two reject a document outright. The first four count towards its host's failure rate.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of words in repeated eight-word windows.
        max_symbol_percent: Maximum number of symbols per hundred words.
        max_dup_line_percent: Maximum percentage of lines that duplicate an earlier line.
        max_failure_rate: Document failure rate above which a host is blocked.
        confidence: Posterior probability of exceeding ``max_failure_rate`` required to block.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_failure_rate: float = 0.5
    confidence: float = 0.95

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "n_words"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, ``text`` metrics and ``kept`` flag for each row.

    A document is kept unless it is ``base_failed`` or its host is blocked. ``host_col`` names the
    column containing the document's domain.

    Null text has no words and fails, and long text is not truncated. A null host is never blocked
    and is excluded from the prior. A value exactly at a threshold passes. Every row is evaluated
    and counted regardless of its id. Other columns are ignored, and empty input gives empty output.
    """
    return _evaluate_documents(documents, ["doc_id"], host_col, rules)


def filter_by_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns.

    The join key includes a content hash, so rows with null or duplicate ids are filtered
    independently. Few rows other than the rejected ones are shuffled.
    """
    keys = ["doc_id", F.xxhash64("text", host_col).alias("content")]
    rejected = (
        _evaluate_documents(documents, keys, host_col, rules)
        .filter("NOT kept")
        .select("doc_id", "content")
    )
    keyed = documents.select(*keys, F.struct("*").alias("row"))
    return bloom_anti_join(keyed, materialize(rejected), rejected.columns).select(
        "row.*"
    )


def evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``host``'s failure rate, shrunk towards the overall rate, and blocked flag."""
    host_counts = materialize(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(rules.any_failed()).alias("failures"),
        )
    )
    prior_mean = estimate_overall_rate(host_counts)
    strength = estimate_prior_strength(host_counts, F.lit(""))
    posterior = BetaPosterior(
        F.col("trials"), F.col("failures"), F.lit(prior_mean), strength
    )
    return host_counts.select(
        "host",
        posterior.mean().alias("host_failure_rate"),
        (posterior.lower_bound(rules.confidence) > rules.max_failure_rate).alias(
            "host_blocked"
        ),
    )


def _evaluate_documents(
    documents: DataFrame, keys: list[Column | str], host_col: str, rules: QualityRules
) -> DataFrame:
    metrics = apply_in_slices(
        documents.sparkSession, measure_texts, as_text("text"), METRICS_SCHEMA
    )
    nested_df = documents.select(
        *keys, F.col(host_col).cast("string").alias("host"), metrics.alias("all")
    )
    metrics_df = materialize(nested_df.select("*", "all.*").drop("all"))
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return join_skewed(
        metrics_df, evaluate_hosts(metrics_df, rules), ["host"], "left"
    ).select(
        *metrics_df.drop("n_lines", "host").columns,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & ~is_blocked).alias("kept"),
        rules.any_failed().alias("any_failed"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )
