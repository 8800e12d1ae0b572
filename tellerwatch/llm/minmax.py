"""Shingle sets and their min-max hash signatures (Ji et al. 2013).

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates
per hash evaluation. The two are negatively correlated, which lowers the variance.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerwatch.llm.arrays import mark_run_starts, make_struct_array
from tellerwatch.llm.words import EncodedWords, mix_hash64

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"

# Sized so that a batch of shingles under all permutations fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate threshold and locality-sensitive hashing (LSH) parameters.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        band_rows: Signature values per band. More rows reduce false positives but need more bands.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no band.
        seed: Random seed for the permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 7
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")
        if not (0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations needed to meet ``miss_rate`` (half the signature length)."""
        num_bands = math.log(self.miss_rate) / math.log1p(
            -((self.percent / 100) ** self.band_rows)
        )
        return math.ceil(num_bands / 2) * self.band_rows


def compute_shingle_sets(
    texts: pa.Array, settings: SimilaritySettings
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lower-casing."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    window_hashes = words.window_hashes(settings.shingle_words)
    stops = words.offsets[1:]
    starts = words.offsets[:-1] + np.clip(words.counts, 1, settings.shingle_words) - 1
    sorted_shingles = (
        np.sort(window_hashes[start:stop]) for start, stop in zip(starts, stops)
    )
    return [shingles[mark_run_starts(shingles)] for shingles in sorted_shingles]


def compute_signatures(
    shingle_sets: list[np.ndarray], settings: SimilaritySettings
) -> np.ndarray:
    """Return one signature row per set: its minima under all permutations, then its maxima."""
    num_perms = settings.permutations
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=num_perms, dtype="u4"
        )
        | 1
    )
    minima = np.full((len(shingle_sets), num_perms), np.iinfo(np.uint32).max, np.uint32)
    maxima = np.zeros_like(minima)
    for row_minima, row_maxima, shingles in zip(minima, maxima, shingle_sets):
        hashes = (mix_hash64(shingles) >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
            np.maximum(row_maxima, permuted.max(axis=0), out=row_maxima)
    return np.hstack((minima, maxima))


def sketches(texts: pa.Array, settings: SimilaritySettings) -> pa.StructArray:
    """Return each text's shingle count, 128-bit shingle set fingerprint and LSH bucket per band.

    No band contains both the minimum and maximum of one permutation, so its rows stay independent.
    """
    shingle_sets = compute_shingle_sets(texts, settings)
    bands = compute_signatures(shingle_sets, settings).reshape(
        len(shingle_sets), -1, settings.band_rows
    )
    buckets = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
    for row in range(settings.band_rows):
        buckets = mix_hash64(buckets) + bands[:, :, row]
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * bands.shape[1]
    return make_struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        buckets=pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
    )
