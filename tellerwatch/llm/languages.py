"""Train a language identification model on labelled texts and predict language mixtures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    row_sums,
    iter_row_slices,
    make_struct_array,
)
from tellerwatch.llm.language_mixture import select_languages
from tellerwatch.llm.tasks import SLICE_BYTES, as_text, apply_in_slices, ship_library
from tellerwatch.llm.words import EncodedWords

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang string, score double, languages array<string>, proportions array<double>"
)

# Byte n-grams of up to four bytes are hashed into a fixed number of features to bound model size.
_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS

# Languages counted per pass over the training data. Each uses a megabyte of memory per task.
_LANGUAGES_PER_PASS = 200

# Smoothing weight of the background n-gram distribution, which is pooled over all languages.
_BACKGROUND_WEIGHT = 0.01

# Floor on a word's likelihood relative to its best language, since it may be a loanword or a name.
_MIN_LIKELIHOOD = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """N-gram likelihoods for all training languages, using half a megabyte per language.

    Attributes:
        languages: The training labels, most frequent first.
        log_priors: Unnormalised log prior of ``und``, followed by that of each language.
        log_likelihoods: One row per prior and one column per feature. The ``und`` row is uniform,
            so it absorbs words that resemble none of the training languages.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> LanguageModel:
        """Fit the model by counting all n-grams of ``text`` for each ``lang``, however rare.

        Rows with a null label are ignored, and duplicate rows are counted each time.
        """
        ship_library(examples.sparkSession)
        labelled_df = examples.select(F.col("lang").cast("string"), "text").filter(
            "lang IS NOT NULL"
        )
        doc_counts_df = (
            labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        doc_counts = dict(doc_counts_df.collect())
        languages = tuple(doc_counts)
        freqs = np.zeros((len(languages), _NUM_FEATURES))
        for start in range(0, len(languages), _LANGUAGES_PER_PASS):
            block = slice(start, start + _LANGUAGES_PER_PASS)
            feature_counts = _aggregate_feature_counts(labelled_df, languages[block])
            freqs[block].flat[feature_counts["cell"].to_numpy()] = feature_counts[
                "count"
            ].to_numpy()
        freqs /= np.maximum(freqs.sum(axis=1, keepdims=True), 1)
        background = (freqs.sum(axis=0) + _BACKGROUND_WEIGHT / _NUM_FEATURES) / max(
            len(languages), 1
        )
        likelihoods = np.full(
            (1 + len(languages), _NUM_FEATURES), 1 / _NUM_FEATURES, "f4"
        )
        for smoothed, unsmoothed in zip(likelihoods[1:], freqs):
            smoothed[:] = (
                1 - _BACKGROUND_WEIGHT
            ) * unsmoothed + _BACKGROUND_WEIGHT * background
        log_priors = np.log([1, *doc_counts.values()])
        return cls(languages, log_priors, np.log(likelihoods, out=likelihoods))

    def identify(
        self,
        spark: SparkSession,
        text: Column | str,
        penalty: float = 3.0,
        steps: int = 8,
    ) -> Column:
        """Return a struct of the text's primary ``lang``, a ``score`` and all its ``languages``.

        The score is the primary language's proportion times the confidence in the selected set.
        ``proportions`` are fractions of words, in descending order. ``penalty`` and ``steps`` are
        passed to `select_languages`. Ties go to the more frequent language.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Any other text is assigned a training language, possibly with a
        score of 0. Long texts are not truncated.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_in_slices(
            spark,
            lambda texts: broadcast_model.value.identify_texts(texts, penalty, steps),
            as_text(text),
            PREDICTION_SCHEMA,
            slice_bytes=4 * SLICE_BYTES // max(len(self.languages), 4),
        )

    def identify_texts(
        self, texts: pa.Array, penalty: float, steps: int
    ) -> pa.StructArray:
        """Compute the `identify` result for one slice of texts within a task."""
        words = EncodedWords.of(texts)
        has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(False)[
            words.ids
        ]
        word_counts = row_sums(has_letter, words.offsets) * bool(self.languages)
        valid_rows = np.flatnonzero(word_counts)
        proportions = np.zeros((len(texts), 1 + len(self.languages)))
        primary_ids = np.zeros(len(texts), int)
        confidence = np.zeros(len(texts))
        if len(valid_rows):
            likelihoods = self._word_likelihoods(words.vocabulary).take(
                words.ids[has_letter], axis=1
            )
            weights, confidence[valid_rows] = select_languages(
                likelihoods,
                lengths_to_offsets(word_counts[valid_rows]),
                self.log_priors,
                penalty,
                steps,
            )
            proportions[valid_rows] = weights.T
            primary_ids[valid_rows] = 1 + weights[1:].argmax(axis=0)

        labels = pa.array([UNDETERMINED, *self.languages])
        sorted_ids = np.argsort(-proportions, axis=1, kind="stable")
        sorted_proportions = np.take_along_axis(proportions, sorted_ids, axis=1)
        offsets = lengths_to_offsets((sorted_proportions > 0).sum(axis=1)).astype(
            np.int32
        )
        return make_struct_array(
            lang=labels.take(primary_ids),
            score=np.minimum(
                proportions[np.arange(len(texts)), primary_ids] * confidence, 1.0
            ),
            languages=pa.ListArray.from_arrays(
                offsets, labels.take(sorted_ids[sorted_proportions > 0])
            ),
            proportions=pa.ListArray.from_arrays(
                offsets, sorted_proportions[sorted_proportions > 0]
            ),
        )

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihoods relative to its most likely language.

        N-grams of different orders overlap, so log-likelihoods are averaged across orders.
        """
        features, offsets = _extract_ngram_features(vocabulary)
        byte_logliks = (row.take(features).sum(axis=0) for row in self.log_likelihoods)
        word_logliks = np.array(
            [row_sums(row, offsets, np.float32) for row in byte_logliks]
        )
        log_ratios = (word_logliks - word_logliks.max(axis=0)) / _MAX_NGRAM_ORDER
        return np.exp(np.maximum(log_ratios, np.float32(np.log(_MIN_LIKELIHOOD))))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` has a primary language score of at least ``min_score``.

    All columns are preserved. Texts that are null, have no letters or are in an unknown language
    are dropped. If the model has no languages, all rows are kept.
    """
    if not model.languages:
        return documents
    return documents.filter(
        model.identify(documents.sparkSession, "text")["score"] >= min_score
    )


def _extract_ngram_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram ending at each byte (one row per order) and each word's offset.

    Words are lower-cased and given a trailing space. ASCII non-letters are treated as spaces.
    """
    data, offsets = from_binary(pc.utf8_lower(vocabulary))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    padded = np.insert(
        np.where(is_letter, data, ord(" ")), offsets[1:], ord(" ")
    ).astype("u4")
    offsets = offsets + np.arange(len(offsets))
    features = np.empty((_MAX_NGRAM_ORDER, len(padded)), np.uint32)
    features[0] = padded
    for order in range(1, _MAX_NGRAM_ORDER):
        prefixes = np.roll(features[order - 1], 1)
        prefixes[offsets[:-1]] = ord(" ")
        features[order] = prefixes << 8 | padded
    features *= np.uint32(0x9E3779B1)
    features >>= 32 - _FEATURE_BITS
    return features, offsets


def _aggregate_feature_counts(
    labelled_df: DataFrame, languages: tuple[str, ...]
) -> pa.Table:
    """Return the ``count`` of each non-zero ``cell`` in the flattened language-feature matrix."""
    language_index = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    return (
        labelled_df.select(
            language_index.alias("language"), as_text("text").alias("text")
        )
        .filter("language >= 0")
        .mapInArrow(
            partial(_count_features, len(languages)), "cell bigint, count double"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _count_features(
    languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((languages, _NUM_FEATURES))
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in iter_row_slices(texts, SLICE_BYTES):
                words = EncodedWords.of(texts[row_slice])
                features, offsets = _extract_ngram_features(words.vocabulary)
                word_counts = np.bincount(
                    words.ids, minlength=len(words.vocabulary)
                ).astype(float)
                weights = np.repeat(word_counts, np.diff(offsets))
                for feature_ids in features:
                    counts[language.as_py()] += np.bincount(
                        feature_ids, weights, _NUM_FEATURES
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})
