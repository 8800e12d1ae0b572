"""Check that Bloom filter semi and anti joins are exact, even when the filter is saturated."""

import pytest
from pyspark.sql import functions as F

from tellerwatch.operators import membership


@pytest.mark.parametrize("words", [1, membership.FILTER_WORDS])
def test_bloom_semi_and_anti_joins_are_exact(spark, monkeypatch, words):
    monkeypatch.setattr(membership, "FILTER_WORDS", words)
    input_df = spark.range(2000).selectExpr(
        "CAST(nullif(id, 7) AS int) AS id", "id AS filter_word"
    )
    keys_df = spark.range(0, 2000, 7).select(F.nullif("id", F.lit(7)).alias("id"))
    matched_rows = membership.bloom_semi_join(input_df, keys_df, ["id"]).collect()
    unmatched_rows = membership.bloom_anti_join(input_df, keys_df, ["id"]).collect()
    assert sorted(row[1] for row in matched_rows) == list(range(0, 2000, 7))
    assert sorted(row[1] for row in unmatched_rows) == [
        number for number in range(2000) if number % 7
    ]


def test_bloom_prefilter_has_low_false_positive_rate(spark):
    candidate_count = membership.bloom_prefilter(
        spark.range(500_000), spark.range(50_000), ["id"]
    ).count()
    assert 50_000 <= candidate_count < 50_100
