"""Window operations and joins that tolerate data skew.

A window partitioned by a key sorts all rows of that key in one task. These helpers split each
key's rows into contiguous slices of the sort order, process the slices in parallel, and carry
over only the state that later slices need.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.functions.times import HOUR, add_seconds, time_bucket_index
from tellerwatch.sources.folders import materialize

_HOT_KEY_TASK_FRACTION = 0.5
_MIN_SUPPORT = 1e-4


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching every key frequent enough to slow down a shuffle task.

    ``freqItems`` returns at most 10,000 keys here. It may include false positives, which only
    cause unnecessary slicing.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_keys,) = df.stat.freqItems(
        [key], max(_HOT_KEY_TASK_FRACTION / num_partitions, _MIN_SUPPORT)
    ).first()
    return F.col(key).isin(hot_keys)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    tied: bool = False,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same keys.

    Each slice is seeded with one extra row that aggregates all earlier slices. A task therefore
    sorts one slice of a key, or one row per slice of a key, but never all rows of the key.

    Args:
        keys: Columns to partition by.
        order_by: Non-null columns that define the ascending order within a key.
        slice_expr: A value that is non-decreasing in that order, such as an hourly time bucket.
            It is null for all rows of a key that is small enough not to need slicing.
        sums: Output column name -> expression to sum. The result is 0 without preceding rows.
        maxima: Output column name -> expression to take the maximum of. The result is null
            without preceding rows. A struct led by the sort columns yields the previous row.
        tied: Whether to use a range frame, so rows with equal sort values do not precede each
            other. ``order_by`` must then be a single integer column.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def aggregate_over(frame: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
        }

    sliced = df.withColumn("slice", evaluate_once(slice_expr)).withColumns(
        {
            name: F.col(expr) if isinstance(expr, str) else expr
            for name, expr in (sums | maxima).items()
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    seed_rows = (
        sliced.filter("slice IS NOT NULL")
        .groupBy(*keys, "slice")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            aggregate_over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn("carried", F.lit(True))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    frame_between = slice_window.rangeBetween if tied else slice_window.rowsBetween
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(frame_between(Window.unboundedPreceding, -1)))
        .filter("carried IS NULL")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in sums})
        .drop("slice", "carried")
    )


def filter_with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    condition: Column,
) -> DataFrame:
    """Add ``previous``, the preceding row with the same keys, and filter by the condition.

    ``order_by`` must have no ties within a key. The first pass pairs adjacent rows within each
    slice, and the second pairs only the boundary rows across slices. See
    `with_preceding_aggregates` for ``slice_expr``.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    is_last = F.lead(order_by[0]).over(slice_window).isNull()
    is_boundary = F.col("slice").isNotNull() & (
        F.col("previous").isNull() | F.col("is_last")
    )
    return (
        df.withColumn("slice", slice_expr)
        .withColumns(
            {"previous": F.lag(row_struct).over(slice_window), "is_last": is_last}
        )
        .filter(is_boundary | condition)
        .withColumn("slice", F.when(~is_boundary, F.col("slice")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(slice_window))
        )
        .filter(condition)
        .drop("slice", "is_last")
    )


def with_range_slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slice`` by evenly range-partitioning the rows, for sort keys with no natural buckets.

    Spark samples the range boundaries, so the result is materialized to keep them stable across
    reads.
    """
    partitioned = df.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def time_slices(slice_seconds: int = HOUR, busy: Column | None = None) -> Column:
    """Return the ``event_time`` bucket for keys matching ``busy`` (default all), otherwise null."""
    bucket = time_bucket_index("event_time", slice_seconds)
    return bucket if busy is None else F.when(busy, bucket)


def with_lookback_slice(
    df: DataFrame, lookback_seconds: int, busy: Column | None = None
) -> DataFrame:
    """Add an overlapping time ``slice`` that includes each row's full lookback period.

    The slice length is one hour rounded up to a multiple of the lookback. Rows near the end of a
    slice are replicated into the next one and flagged as ``borrowed``. If the hot key predicate
    ``busy`` is given, only matching keys are sliced.
    """
    slice_seconds = lookback_seconds * math.ceil(HOUR / lookback_seconds)
    source_slice = time_slices(slice_seconds, busy)
    last_slice = time_bucket_index(
        add_seconds("event_time", lookback_seconds), slice_seconds
    )
    sliced = df.withColumn(
        "slice", F.explode_outer(F.sequence(source_slice, last_slice))
    )
    return sliced.withColumn("borrowed", ~F.col("slice").eqNullSafe(source_slice))


def join_skewed(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary so that skewed partitions can be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which a summary just grouped by the join keys does not. Adding a hash of the keys as
    an extra join key gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*join_keys)
    left = df.withColumn("key_hash", key_hash)
    right = summary.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this pattern as a window group limit: each task keeps only its first row per key
    before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in the given sort order."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])
