"""Semi and anti joins of a large table with a much smaller key set, avoiding a full shuffle.

The keys are hashed into a fixed-size Bloom filter that is broadcast to every scan task. Only rows
that pass the filter reach the exact join. Too many keys saturate the filter so that every row
passes, which is slower but still correct. Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. Rejects 98% of non-matching rows at four million keys.
FILTER_WORDS = 1 << 19
_BIT_SHIFTS = (46, 52, 58)


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``left`` rows with a match in ``right``, plus some false positives.

    The join keys must have the same types on both sides.
    """
    return _join_bloom_filter(left, right, keys, "left_semi")


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with a match in ``right``. Reads ``right`` twice."""
    right = _align_key_types(left, right, keys)
    return _join_on_keys(bloom_prefilter(left, right, keys), right, keys, "left_semi")


def bloom_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no match in ``right``. Reads both inputs twice."""
    right = _align_key_types(left, right, keys)
    false_positives = _join_on_keys(
        bloom_prefilter(left, right, keys), right, keys, "left_anti"
    )
    return _join_bloom_filter(left, right, keys, "left_anti").union(false_positives)


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return right.select(*(F.col(key).cast(left.schema[key].dataType) for key in keys))


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed = right.select(*(F.col(key).alias(f"wanted_{key}") for key in keys))
    conditions = [F.col(key).eqNullSafe(renamed[f"wanted_{key}"]) for key in keys]
    return left.join(renamed, conditions, how)


def _join_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(keys)
    bloom = right.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    condition = (word_index == bloom["filter_word"]) & (
        mask.bitwiseAND(bloom["filter_bits"]) == mask
    )
    return left.join(F.broadcast(bloom), condition, how)


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Hash the keys to a Bloom filter word index and a three-bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int") % 64
        )
        for shift in _BIT_SHIFTS
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
