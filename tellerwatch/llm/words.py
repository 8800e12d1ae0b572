"""Tokenize a batch of texts on ASCII whitespace and encode the words as integer IDs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, so string operations run once per distinct word.

    Attributes:
        vocabulary: The distinct words. May include the empty string, which no ID references.
        ids: The vocabulary index of each word, flattened across all texts in order.
        offsets: The start offset of each text in ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        empty_positions = np.flatnonzero(
            ids == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= empty_positions.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(ids, empty_positions), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using shorter n-grams at the start of a text."""
        ngram_hashes = iter_ngram_hashes(
            self.vocabulary_hashes()[self.ids], self.offsets
        )
        return next(islice(ngram_hashes, ngram_size - 1, None))


def iter_ngram_hashes(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield hashes of the n-grams ending at each position, within each row."""
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    ngram_hashes = hashes
    while True:
        yield ngram_hashes
        prefix_hashes = mix_hash64(np.roll(ngram_hashes, 1))
        prefix_hashes[row_starts] = 0
        ngram_hashes = prefix_hashes + hashes


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    return (values ^ (values >> np.uint64(29))) * _MULTIPLIER
