"""Aggregate partial counts across requesters and return the global totals for each one's keys.

A requester (the ``asker`` column) sends its sorted 64-bit keys and partial counts to
range-partitioned shards, and receives the totals in the same order. A single shuffle therefore
performs both the aggregation and the lookup.

Each shard has a bounded fan-in. Beyond that limit, tree aggregation is used: requesters are
grouped (the ``team`` column), and each group pre-aggregates its counts and forwards them as a
single requester. This keeps a hot key from overloading one task, and keeps messages large enough
to amortize the per-row overhead.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.arrays import from_binary, mark_run_starts, to_binary

TEAM_SIZE = 1024

_COUNTS_SCHEMA = "small_counts binary, large_counts binary"
_LARGE_COUNT = 255
REQUEST_SCHEMA = f"asker bigint, shard bigint, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"asker bigint, shard bigint, {_COUNTS_SCHEMA}, grand_total bigint, counted_keys bigint"


def exchange_counts(
    make_requests: Callable[[int], DataFrame],
    num_requesters: int,
    num_partitions: int,
    fan_in: int = TEAM_SIZE,
) -> DataFrame:
    """Return the responses to all requests. Sort a requester's by ``shard`` to get its totals.

    Across all responses, ``grand_total`` sums to the total of all counts, and ``counted_keys``
    sums to the number of keys with a positive count.

    Args:
        make_requests: Returns every requester's `build_requests` output for a given number of
            shards. Must be deterministic.
        num_requesters: Total number of requesters.
        num_partitions: Number of partitions needed for each to fit in a single task.
    """
    if fan_in < 2:
        raise ValueError("a team needs at least two members")
    num_groups = math.ceil(num_requesters / fan_in) or 1
    num_shards = math.ceil(num_partitions / num_groups)
    return _process_requests(make_requests(num_shards), num_groups, num_shards, fan_in)


def build_requests(
    requester_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build one row per target shard. Keys must be distinct, sorted and uniformly distributed."""
    shift = np.uint64(32)
    shard_ids = ((keys >> shift) * np.uint64(num_shards) >> shift).astype(np.int64)
    offsets = np.append(np.flatnonzero(mark_run_starts(shard_ids)), len(keys))
    return pa.record_batch(
        {
            "asker": np.full(len(offsets) - 1, requester_id),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_binary(keys, offsets),
            **_pack_counts(counts, offsets),
        }
    )


def unpack_counts(messages: pa.Table) -> np.ndarray:
    """Unpack request or response counts into a flat array, in message order."""
    counts = from_binary(messages["small_counts"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(messages["large_counts"], np.int64)[0]
    return counts


def _process_requests(
    requests: DataFrame, num_groups: int, num_shards: int, fan_in: int
) -> DataFrame:
    if num_groups == 1:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_counts, _RESPONSE_SCHEMA
        )
    num_parent_groups = math.ceil(num_groups / fan_in)
    split_factor = math.ceil(num_groups / num_parent_groups)
    assigned_df = requests.withColumn(
        "team", F.pmod(F.xxhash64("asker"), F.lit(num_groups))
    )
    grouped = assigned_df.groupBy("team", "shard")
    forwarded_df = grouped.applyInArrow(
        lambda table: _forward_requests(table, num_shards * split_factor),
        REQUEST_SCHEMA,
    )
    responses_df = _process_requests(
        forwarded_df, num_parent_groups, num_shards * split_factor, fan_in
    ).withColumns(
        {
            "team": F.col("asker"),
            "shard": F.expr(f"shard DIV {split_factor}"),
            "part": F.col("shard"),
        }
    )
    messages_df = assigned_df.unionByName(responses_df, allowMissingColumns=True)
    return messages_df.groupBy("team", "shard").applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    keys, offsets = from_binary(requests["keys"], np.uint64)
    key_indices, _ = pd.factorize(keys)
    totals = np.bincount(key_indices, unpack_counts(requests)).astype(np.int64)
    return _build_responses(
        requests, totals[key_indices], offsets, totals.sum(), np.count_nonzero(totals)
    )


def _forward_requests(requests: pa.Table, num_shards: int) -> pa.Table:
    key_indices, keys = pd.factorize(
        from_binary(requests["keys"], np.uint64)[0], sort=True
    )
    totals = np.bincount(key_indices, unpack_counts(requests)).astype(np.int64)
    return pa.Table.from_batches(
        [build_requests(requests["team"][0].as_py(), keys, totals, num_shards)]
    )


def _relay_responses(messages: pa.Table) -> pa.Table:
    requests = messages.filter(messages["part"].is_null())
    responses = messages.filter(messages["part"].is_valid()).sort_by("part")
    keys, offsets = from_binary(requests["keys"], np.uint64)
    key_indices, _ = pd.factorize(keys, sort=True)
    sums = (
        responses[name].to_numpy().sum() for name in ("grand_total", "counted_keys")
    )
    return _build_responses(
        requests, unpack_counts(responses)[key_indices], offsets, *sums
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    offsets: np.ndarray,
    grand_total: int,
    counted_keys: int,
) -> pa.Table:
    is_first = np.arange(len(requests)) == requests["asker"].to_numpy().argmin()
    return pa.table(
        {
            "asker": requests["asker"],
            "shard": requests["shard"],
            **_pack_counts(totals, offsets),
            "grand_total": is_first * grand_total,
            "counted_keys": is_first * counted_keys,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, storing the few large counts in an overflow column."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small_counts": to_binary(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": to_binary(
            counts[large_indices], large_indices.searchsorted(offsets)
        ),
    }
