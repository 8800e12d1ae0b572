"""Test URL rules against a Python reference, and host reputation against known distributions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerwatch.llm import jobs
from tellerwatch.llm.shrinkage import (
    MAX_PRIOR_STRENGTH,
    BetaPosterior,
    estimate_prior_strength,
)
from tellerwatch.llm.urls import Reputation, evaluate_urls
from tests.comparing import get_physical_plan
from tests.llm.corpus import table, with_clashing_columns
from tests.making import create_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://EXAMPLE.Net/en/Ü?x=/de/#f",
    "http://example.net",
    "http://example.net?next=http://example.com/de/",
    "http://example.net:8080/en/",
    "http://notexample.net/en/",
    "http://example.net/EN/",
    "http://net/",
    "http://internet/",
    "a\nb://É.example.com/de/\nx",
    "http://a.b.org/fr/",
    "http://a.b.org/fr/",
]


def plain_reading(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in jobs.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_pages(spark, urls: list):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return with_clashing_columns(create_df(spark, rows, "page_id bigint, url string"))


def fit_reputation(spark, host_counts: dict[str, tuple[int, int]]) -> Reputation:
    rows = [
        {"url": f"http://{host}/", "is_bad": i < bad_count}
        for host, (bad_count, total) in host_counts.items()
        for i in range(total)
    ]
    invalid_rows = [
        {"url": None, "is_bad": True},
        {"url": "http://x.test/", "is_bad": None},
    ]
    return Reputation.fit(
        create_df(spark, rows + invalid_rows, "url string, is_bad boolean")
    )


def test_sample_verdicts_match_reference_without_python_udfs(spark, sample_dir):
    result_df = jobs.url_verdicts(spark, sample_dir)
    expected = [
        (row["page_id"], *plain_reading(row["url"]))
        for row in table(sample_dir, "pages")
    ]
    assert sorted(row[:5] for row in result_df.collect()) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_edge_case_urls_are_evaluated_without_reputation_data(spark):
    empty_reputation = fit_reputation(spark, {})
    actual = sorted(
        evaluate_urls(
            make_pages(spark, EDGE_CASE_URLS), empty_reputation, jobs.URL_RULES
        ).collect()
    )
    assert [row[1:5] for row in actual] == list(map(plain_reading, EDGE_CASE_URLS))
    assert evaluate_urls(make_pages(spark, []), empty_reputation).count() == 0


def test_host_inherits_reputation_from_suffix_and_domain(spark):
    host_counts = {
        f"{sub}.site{n}.test": (n % 3, 20) for n in range(15) for sub in ("www", "m")
    }
    host_counts |= {f"{sub}.farm.test": (19, 20) for sub in "abc"}
    host_counts |= {f"shop{n}.invalid": (20, 20) for n in range(8)}
    host_counts |= {
        "once.site1.test": (1, 1),
        "bad.co.uk": (30, 30),
        "good.co.uk": (0, 90),
    }
    expected = {
        "a.farm.test/": "block",
        "user@A.farm.test.:80/": "block",
        "unseen.farm.test/": "block",
        "www.bad.co.uk/": "block",
        "www.good.co.uk/": "allow",
        "once.site1.test/": "allow",
        "www.site2.test/": "allow",
        "unseen.example/": "allow",
    }
    urls = [
        f"https://{address}"
        for address in (*expected, "unseen.invalid/", "unseen.test/")
    ]
    *actual, bad_suffix_row, good_suffix_row = sorted(
        evaluate_urls(
            make_pages(spark, urls), fit_reputation(spark, host_counts)
        ).collect()
    )
    assert [row.verdict for row in actual] == list(expected.values())
    assert bad_suffix_row.bad_rate > 0.9 and good_suffix_row.bad_rate < 0.2


def test_lower_bound_approximates_beta_quantile(spark):
    cases = [(0, 0), (3, 3), (10, 1), (10, 9), (200, 100), (5000, 10)]
    counts_df = spark.createDataFrame(cases, "trials long, failures long")
    bound = BetaPosterior(
        F.col("trials"), F.col("failures"), F.lit(0.2), 5.0
    ).lower_bound(0.95)
    for trials, failures, actual in counts_df.withColumn("bound", bound).collect():
        samples = np.random.default_rng(0).beta(
            1 + failures, 4 + trials - failures, 200_000
        )
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.003)


def test_estimate_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 80, 3000)
    failures = rng.binomial(trials, rng.beta(4, 16, 3000))
    counts_df = spark.createDataFrame(
        np.column_stack((trials, failures)), ["trials", "failures"]
    )
    assert estimate_prior_strength(counts_df, F.lit("")) == pytest.approx(20, rel=0.15)
    assert estimate_prior_strength(counts_df.limit(1), F.lit("")) == MAX_PRIOR_STRENGTH
