"""Aggregations backed by Spark's state store, and the keyed table they are upserted into."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tellerwatch.config import DEFAULTS, RuleSettings
from tellerwatch.functions.numbers import is_finite, sum_or_zero
from tellerwatch.functions.times import add_seconds, floor_time
from tellerwatch.operators.rules import (
    HIGH_VALUE,
    MULTIPLE_WITHDRAWALS,
    clamp_after_epoch,
    window_start,
    with_watermark,
)
from tellerwatch.operators.skew import last_per_key
from tellerwatch.operators.transactions import is_withdrawal, is_pin_failed, with_area
from tellerwatch.sources.folders import Folder, ScratchSpace
from tellerwatch.sources.tables import BatchTable
from tellerwatch.streaming.lateness import WatermarkTracker, capped_event_time
from tellerwatch.streaming.runs import Sink, Source


def run_upserts(
    source: Source,
    rows: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    *extra_sinks: Sink
) -> DataFrame:
    """Upsert the rows that each batch changes, and return the latest row per key.

    Each batch writes only its changes, which are merged on read by batch ID. The table also
    includes open windows, since every update is written immediately.
    """
    table = BatchTable(folder, rows.schema.toNullable().toDDL())
    source.run([Sink("upserts", rows, table, "update"), *extra_sinks])
    if len(table.batch_ids()) <= 1:
        return table.read().drop("batch_id")
    return last_per_key(table.read(), keys, ["batch_id"]).drop("batch_id")


def build_late_rows_sink(
    withdrawals: DataFrame, step_seconds: int, watermark_tracker: WatermarkTracker
) -> Sink:
    """Build a sink for withdrawals that miss a window, where windows end every ``step_seconds``.

    Spark drops late rows from an aggregation and only reports the number of dropped groups.
    """
    first_window_end = add_seconds(floor_time("event_time", step_seconds), step_seconds)
    inclusive_end = F.timestamp_micros(F.unix_micros(first_window_end) - 1)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(watermark_tracker.folder.spark) as scratch:
            watermark_tracker.advance(batch, batch_id, inclusive_end, scratch)

    return Sink(
        "late",
        withdrawals.drop("msg_key", "msg_value"),
        watermark_tracker.progress,
        write=write_batch,
    )


def find_hopping_bursts(
    withdrawals: DataFrame, settings: RuleSettings = DEFAULTS, hop_seconds: int = 60
) -> DataFrame:
    """Find withdrawal bursts in hopping windows that start every ``hop_seconds``."""
    window_seconds = settings.window_seconds
    if hop_seconds <= 0 or window_seconds % hop_seconds:
        raise ValueError("the window length must be a multiple of the hop")
    latest_start = floor_time("event_time", hop_seconds)
    starts = F.array(
        *(
            add_seconds(latest_start, -offset)
            for offset in range(0, window_seconds, hop_seconds)
        )
    )
    return (
        _group_by_open_window(withdrawals, "account_id", F.explode(starts), settings)
        .agg(
            F.count("*").alias("withdrawal_count"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(MULTIPLE_WITHDRAWALS.fires(settings))
        .drop("stream_time")
    )


def aggregate_area_totals(
    withdrawals: DataFrame, sites: DataFrame, settings: RuleSettings = DEFAULTS
) -> DataFrame:
    """Aggregate withdrawals, finite amounts, high values and failed PINs per area and window."""
    amount = F.col("amount")
    return (
        _group_by_open_window(
            with_area(withdrawals, sites), "area", window_start(settings), settings
        )
        .agg(
            F.count("*").alias("withdrawal_count"),
            sum_or_zero(F.when(is_finite(amount), amount)).alias("total_amount"),
            F.count_if(HIGH_VALUE.fires(settings)).alias("high_value_count"),
            F.count_if(is_pin_failed()).alias("failed_pin_attempts"),
        )
        .drop("stream_time")
    )


def build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate lifetime counts and the latest city for each account.

    There is no watermark: the state is one row per account, and late messages still count.
    """
    amount = F.col("amount")
    sort_key = F.struct("event_time", "partition_no", "msg_offset")
    return transactions.groupBy("account_id").agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_withdrawal()).alias("withdrawal_count"),
        F.count_if(is_withdrawal() & is_pin_failed()).alias("failed_pin_attempts"),
        sum_or_zero(F.when(is_withdrawal() & is_finite(amount), amount)).alias(
            "total_amount"
        ),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max_by("city", sort_key).alias("last_city"),
    )


def _group_by_open_window(
    rows: DataFrame, key: str, start: Column, settings: RuleSettings
) -> GroupedData:
    """Group by the key and ``window_start`` until the watermark reaches the window's end.

    Spark advances the watermark from the column it was declared on, but compares it against the
    column carrying that column's metadata. Here these are the capped event time and the window end,
    so future-dated rows close no window early and are still counted in their own window.
    """
    watermarked = with_watermark(rows, capped_event_time(), settings.lateness_seconds)
    end = clamp_after_epoch(add_seconds("window_start", settings.window_seconds))
    return (
        watermarked.withColumn("window_start", start)
        .withColumn("stream_time", end)
        .withMetadata("stream_time", watermarked.schema["stream_time"].metadata)
        .groupBy("stream_time", key, "window_start")
    )
