"""Compare, normalise and aggregate the free-text fields sent by terminals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_ignore_case(column: str, expected: str) -> Column:
    """Compare a column to an upper-case string, ignoring case. Whitespace is not trimmed.

    Most rows match exactly or have a different length, so they short-circuit before ``upper``.
    """
    length_check = f"length({column}) <= {len(expected)} AND octet_length({column}) >= {len(expected)}"
    return F.expr(
        f"{column} = '{expected}' OR ({length_check} AND upper({column}) = '{expected}')"
    )


def normalise_name(name: Column | str) -> Column:
    """Trim and lower-case a name, preserving inner spaces, accents and Unicode form."""
    return F.lower(F.trim(name))


def comma_list(items: Column | str) -> Column:
    """Join array items with commas, preserving order and skipping nulls."""
    return F.array_join(items, ",")


def distinct_sketch(values: Column | str, precision: int) -> Column:
    """Aggregate values into a HyperLogLog sketch with up to ``2 ** precision`` registers.

    The sketch starts as a list of hashes, so small counts are nearly exact. In contrast,
    ``approx_count_distinct`` would count two names that collide on a register as one in every
    group containing both. Values are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(F.xxhash64(values), precision)


def sorted_set(values: Column | str) -> Column:
    """Collect the distinct values, sorted by code point."""
    return F.sort_array(F.collect_set(values))


def text_array(values: Sequence[str]) -> Column:
    """Build a string array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def count_up_to(sorted_values: Sequence[str], target: Column) -> Column:
    """Count the sorted values that are less than or equal to the target, using binary search."""
    sorted_array = text_array(sorted_values)
    steps = [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= target, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
