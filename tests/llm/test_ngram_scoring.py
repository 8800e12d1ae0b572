"""Test the n-gram automaton's scores against a count-based reference model."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellerwatch.llm import jobs
from tellerwatch.llm.ngram_scoring import score_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    split_words,
)


class ReferenceNgramModel:
    """Smoothed n-gram model backed by in-memory counts. None marks a document boundary."""

    def __init__(self, texts: list, order: int, prior: float) -> None:
        self.order, self.prior = order, prior
        ngrams = (ngram for text in texts for ngram in self.ngrams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.words = [ngram for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word] for word in self.words)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (None, *split_words(text, lower=True), None)
        return [
            tokens[max(0, stop - self.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        smoothed = self.counts[ngram] + self.prior * self.chance(ngram[1:])
        return smoothed / (self.counts[ngram[:-1]] + self.prior)

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_dir):
    rows = [
        (row["doc_id"], zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2, row["text"])
        for row in table(sample_dir)
    ]
    model = ReferenceNgramModel(
        [text for _, held_out, text in rows if not held_out], 3, 2000
    )
    actual = jobs.document_log_probabilities(spark, sample_dir).collect()
    assert_same_rows(
        map(tuple, actual), [(*row[:2], *model.scores(row[2])) for row in rows]
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order, team_size", [(1, 3), (2, 5), (4, 1000)])
def test_edge_case_scores_match_reference_with_small_blocks_and_groups(
    spark, order, team_size
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed, seed, "a B") for seed in range(90)),
        generate_text(0, 30_000),
    ]
    doc_ids = [None, 1, *range(1, len(texts) - 1)]
    held_out = [doc_id is None or doc_id % 3 == 0 for doc_id in doc_ids]
    model = ReferenceNgramModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out],
        order,
        2.5,
    )
    docs_df = make_documents(spark, texts, doc_id=doc_ids)
    scores_df = score_documents(
        docs_df, F.col("doc_id") % 3 == 0, order, 2.5, 1000, team_size
    )
    expected = [
        (*row[:2], *model.scores(row[2])) for row in zip(doc_ids, held_out, texts)
    ]
    assert_same_rows(map(tuple, scores_df.collect()), expected)


@pytest.mark.parametrize(
    "context", [(), (None,), ("a",), (None, "a"), ("a", "b"), ("new", "b")]
)
def test_smoothed_probabilities_sum_to_one(context):
    model = ReferenceNgramModel(
        [generate_text(seed, 20, "a b") for seed in range(50)], 3, 2.5
    )
    total = sum(model.chance(context + word) for word in [*model.words, ("unknown",)])
    assert total == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    (actual,) = score_documents(make_documents(spark, ["a b"]), F.lit(True)).collect()
    assert tuple(actual) == (0, True, 3, 0, 0, 0.0, 0.0)
    assert score_documents(make_documents(spark, []), F.lit(False)).count() == 0
