"""Range lookups by row key.

A start key is a lower bound, not a prefix, so hits may belong to the next reason or account.
Keys sort lexicographically by code point, which puts batch 10 before batch 9.
"""

import operator
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.text import count_up_to
from tellerwatch.operators.skew import (
    join_skewed,
    with_preceding_aggregates,
    with_range_slice,
)

# Maximum number of key ranges in a scan filter, regardless of the number of start keys.
_SCAN_RANGES = 16

_HIT_TYPE = pa.struct(
    {"start_key": pa.string(), "hit_no": pa.int32(), "row_key": pa.string()}
)


def range_lookup(store: DataFrame, start_keys: Sequence[str], limit: int) -> DataFrame:
    """Return all rows for the first ``limit`` row keys at or after each start key, with ``hit_no``.

    Adjacent start keys are combined into a few groups. Each group is scanned only from its first
    key to the last hit of its last key, so a sorted store reads just a few row groups. At most
    ``limit`` row keys per start key are collected to the driver. For a DataFrame of start keys,
    see `bulk_lookup`.
    """
    sorted_starts = sorted(set(start_keys))
    key_col = F.col("row_key")
    key_groups = _group_start_keys(sorted_starts)
    # Prefix matches sort first in a start key's range, so the unbounded scan is rarely needed.
    end_keys = _find_range_end_keys(
        store, list(key_groups.values()), limit, key_col.startswith
    )
    unresolved_keys = [last for last in key_groups.values() if last not in end_keys]
    end_keys |= _find_range_end_keys(
        store, unresolved_keys, limit, lambda start: key_col >= start
    )
    range_filters = (
        key_col.between(first, end_keys[last]) if last in end_keys else key_col >= first
        for first, last in key_groups.items()
    )
    candidates = store.filter(reduce(operator.or_, range_filters, F.lit(False)))
    candidate_keys = _collect_candidate_keys(candidates, sorted_starts, limit)
    offsets = {start: bisect_left(candidate_keys, start) for start in sorted_starts}
    hits = [
        (start, hit_no, row_key)
        for start, offset in offsets.items()
        for hit_no, row_key in enumerate(candidate_keys[offset : offset + limit], 1)
    ]
    hits_df = store.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))
    )
    return candidates.join(hits_df, "row_key").select(
        "start_key", "hit_no", *store.columns
    )


def _collect_candidate_keys(
    store: DataFrame, start_keys: Sequence[str], limit: int
) -> list[str]:
    """Collect the first ``limit`` row keys between each start key and the next.

    The result is sorted and contains every hit.
    """
    bucket = count_up_to(start_keys, F.col("row_key")).alias("stretch")
    rank = F.dense_rank().over(Window.partitionBy("stretch").orderBy("row_key"))
    ranked = store.select("row_key", bucket).select("row_key", rank.alias("place"))
    return sorted(
        row.row_key
        for row in ranked.filter(F.col("place") <= limit).distinct().collect()
    )


def _group_start_keys(keys: Sequence[str]) -> dict[str, str]:
    """Split sorted keys at the shortest common prefixes; map each group's first key to its last."""
    splits = sorted(
        range(1, len(keys)), key=lambda i: len(commonprefix(keys[i - 1 : i + 1]))
    )
    boundaries = sorted({0, *splits[: _SCAN_RANGES - 1], len(keys)})
    return {keys[first]: keys[stop - 1] for first, stop in pairwise(boundaries)}


def _find_range_end_keys(
    store: DataFrame,
    start_keys: Sequence[str],
    limit: int,
    in_range: Callable[[str], Column],
) -> dict[str, str]:
    """Map each start key to the row key at rank ``limit`` in its range, if there is one."""
    if not start_keys:
        return {}
    matching = F.array_compact(
        F.array(*(F.when(in_range(start), start) for start in start_keys))
    )
    rank = F.dense_rank().over(Window.partitionBy("start_key").orderBy("row_key"))
    return dict(
        store.filter(reduce(operator.or_, map(in_range, start_keys)))
        .select(F.explode(matching).alias("start_key"), "row_key")
        .withColumn("place", rank)
        .filter(F.col("place") == limit)
        .drop("place")
        .distinct()
        .collect()
    )


def bulk_lookup(store: DataFrame, start_keys: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` row keys at or after each ``start_key``, with ``hit_no``.

    Start keys and row keys are sorted together with a running count of row keys. A start key
    preceded by n row keys is then joined to the row keys at positions n, n + 1 and so on.
    """
    all_keys = (
        store.select(F.col("row_key").alias("key"), F.lit(1).alias("stored"))
        .unionByName(
            start_keys.select(F.col("start_key").alias("key"), F.lit(0).alias("stored"))
        )
        .distinct()
    )
    sort_cols = ["key", "stored"]
    indexed = with_preceding_aggregates(
        with_range_slice(all_keys, sort_cols),
        [],
        sort_cols,
        F.col("slice"),
        sums={"place": "stored"},
    )
    hit_positions = (
        indexed.filter("stored = 0")
        .withColumn(
            "hit_no", F.explode(F.lit(list(range(1, limit + 1))).cast("array<int>"))
        )
        .selectExpr("key AS start_key", "hit_no", "place + hit_no - 1 AS place")
    )
    row_keys = indexed.filter("stored = 1").selectExpr("key AS row_key", "place")
    return join_skewed(hit_positions, row_keys, ["place"]).select(
        "start_key", "hit_no", "row_key"
    )
