"""Test text metrics against a Python reference, and host blocking on hosts of known quality."""

import random
from collections import Counter

from tellerwatch.llm import jobs
from tellerwatch.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    split_words,
)


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sample_metrics_match_reference_and_no_host_is_blocked(spark, sample_dir):
    actual = jobs.document_quality(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *plain_measures(row["text"])) for row in table(sample_dir)
    ]
    assert sorted(row[:7] for row in actual) == sorted(expected)
    assert all(row.kept != row.base_failed for row in actual)


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(0)
    nine_words = "a b c d e f g h i"
    threshold_text = f"{nine_words} {' '.join(map(str, range(42)))} {nine_words}"
    noise = (
        "".join(rng.choices(["x ", "x\n", "X ", "\n", "#\r\n"], k=60))
        for _ in range(200)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        nine_words,
        nine_words,
        threshold_text,
        "x " * 8,
        generate_text(0, 70_000) * 2,
        *noise,
    ]
    actual = sorted(evaluate_quality(make_documents(spark, texts)).collect())
    assert [row[1:7] for row in actual] == list(map(plain_measures, texts))
    assert actual[texts.index(threshold_text)].kept


def test_host_is_blocked_only_with_sufficient_evidence(spark):
    clean_text = generate_text(0, 50)
    junk_text = generate_text(1, 50).replace(" ", " | ")
    host_counts = {f"site{n}": (n % 4, 30) for n in range(20)}
    host_counts |= {"farm": (45, 50), "unlucky": (2, 3), None: (40, 41)}
    rows = [
        (junk_text if i < bad_count else clean_text, host)
        for host, (bad_count, total) in host_counts.items()
        for i in range(total)
    ]
    texts, sources = zip(*rows)
    actual = evaluate_quality(make_documents(spark, texts, source=sources)).collect()
    assert Counter(row.host for row in actual if not row.kept) == {"farm": 50}
    rates = {row.host: row.host_failure_rate for row in actual}
    assert rates["site0"] > 0 and rates["unlucky"] < 0.5 and rates[None] is None


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_text = generate_text(0, 50)
    docs_df = make_documents(
        spark,
        [clean_text, clean_text, "short", clean_text, None],
        doc_id=[1, 1, 1, None, None],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == {
        (1, clean_text): 2,
        (None, clean_text): 1,
    }
