"""Check that streaming monitor results are independent of batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from tellerwatch.operators.messages import decode
from tellerwatch.operators.transactions import filter_valid_withdrawals
from tellerwatch.plans.archive.jobs import archive_new_messages
from tellerwatch.plans.detector.jobs import detect_stream_to_alert_table
from tellerwatch.plans.monitors import jobs
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.topic import stream_messages
from tellerwatch.streaming.runs import LiveSource
from tellerwatch.streaming.trackers import FailedPinStreaks, run_tracker
from tests.awkward import make_transactions
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    FileBackedTopic,
    timestamp_at,
    crash_after_storing,
    transaction,
    wait_until,
)

STATEFUL_JOBS = [
    jobs.stream_withdrawal_sessions,
    jobs.stream_failed_pin_streaks,
    jobs.stream_cash_after_failed_pin,
    jobs.stream_alert_cooldown,
]
WINDOWED_JOBS = [jobs.stream_hopping_bursts, jobs.stream_area_totals]
OTHER_JOBS = [
    jobs.stream_deduplicated_bursts,
    jobs.stream_account_profiles,
    archive_new_messages,
    detect_stream_to_alert_table,
]


def make_out_of_order_transactions() -> list[dict]:
    """Return edge-case transactions that arrive out of order but within the allowed lateness."""
    rng, records = Random(5), []
    for record in make_transactions(rng, 1_500, "T1"):
        try:
            parsed_time = datetime.fromisoformat(record["txn_time"] or "")
        except ValueError:
            continue
        event_time = (
            parsed_time
            if parsed_time.tzinfo
            else parsed_time.replace(tzinfo=timezone.utc)
        )
        records.append(
            record | {"arrived_at": event_time + timedelta(seconds=rng.uniform(0, 100))}
        )
    return sorted(records, key=lambda record: record["arrived_at"])


@pytest.mark.parametrize("job", STATEFUL_JOBS + WINDOWED_JOBS + OTHER_JOBS)
def test_results_are_unaffected_by_batch_splits_restarts_and_crash(
    spark, awkward_dir, tmp_path, output, job
):
    topic = FileBackedTopic(tmp_path / "data", awkward_dir)
    records = make_out_of_order_transactions()
    # Both split points fall within the period when most PIN attempts fail.
    first_split = int(len(records) * 0.56)
    second_split = int(len(records) * 0.61)
    topic.send(records[:first_split])
    job(spark, topic.data_dir, output=output)
    topic.send(records[first_split:second_split])
    with crash_after_storing():
        job(spark, topic.data_dir, output=output)
    topic.send(records[second_split:])
    assert assert_matches_sql(
        job(spark, topic.data_dir, output=output), job, topic.data_dir
    )


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_tracker_evicts_finalized_state(spark, empty_dir, tmp_path, output, job):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    failures = [
        transaction(second, pin_status="FAILED", amount=6e4) for second in range(4)
    ]
    topic.send(
        [*failures, transaction(5), transaction(9_000, account_id="B", amount=6e4)]
    )
    assert (
        job(spark, topic.data_dir, output=output).filter("account_id = 'A'").count()
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/carried").select("account_id")
    ) == [("B",)]


def test_cooldown_is_not_extended_and_expires_with_microsecond_precision(
    spark, empty_dir, tmp_path
):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    seconds = [0.5, 1_800.499999, 1_800.5, *range(2_000, 60_000, 700)]
    topic.send([transaction(second, amount=6e4) for second in seconds])
    alerts_df = jobs.stream_alert_cooldown(spark, topic.data_dir)
    assert collect_sorted_rows(alerts_df.select("raised_at", "covered"))[:2] == [
        (timestamp_at(0.5), 2),
        (timestamp_at(1_800.5), 4),
    ]
    assert_matches_sql(alerts_df, jobs.stream_alert_cooldown, topic.data_dir)


def test_live_tracker_accepts_out_of_order_rows_unless_behind_watermark(
    spark, empty_dir, tmp_path, output
):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    folder = Folder(spark, output)
    source = LiveSource(
        stream_messages(Folder(spark, str(topic.path))), trigger_seconds=1
    )
    withdrawals_df = filter_valid_withdrawals(decode(source.rows))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_tracker, source, withdrawals_df, FailedPinStreaks(), folder
        )
        try:
            for batch_id, seconds in enumerate([(0, 500, 1_000), (879, 880)]):
                topic.send(
                    [transaction(second, pin_status="FAILED") for second in seconds]
                )
                wait_until((folder / f"carried/_checkpoint/commits/{batch_id}").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_sorted_rows(future.result(60)) == [
            ("A", timestamp_at(0), timestamp_at(1_000), 4, None)
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/late").select("event_time")
    ) == [(timestamp_at(879),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/progress").select("late_rows")
    ) == [(0,), (1,)]


def test_future_dated_row_does_not_suppress_tracker_alerts(
    spark, empty_dir, tmp_path, output
):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    topic.send([transaction(4e7, account_id="B", arrived_at=timestamp_at(0))])
    jobs.stream_failed_pin_streaks(spark, topic.data_dir, output=output)
    topic.send([transaction(second, pin_status="FAILED") for second in range(5)])
    streaks_df = jobs.stream_failed_pin_streaks(spark, topic.data_dir, output=output)
    assert collect_sorted_rows(streaks_df) == [
        ("A", timestamp_at(0), timestamp_at(4), 5, None)
    ]


@pytest.mark.parametrize("job", WINDOWED_JOBS)
def test_future_dated_rows_are_counted_without_closing_windows(
    spark, empty_dir, tmp_path, output, job
):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    future_records = [
        transaction(4e7 + second, account_id="B", arrived_at=timestamp_at(0))
        for second in range(4)
    ]
    topic.send(future_records[:2])
    job(spark, topic.data_dir, output=output)
    topic.send([*future_records[2:], *map(transaction, range(5))])
    assert assert_matches_sql(
        job(spark, topic.data_dir, output=output), job, topic.data_dir
    )


@pytest.mark.parametrize("job, open_windows", list(zip(WINDOWED_JOBS, (7, 1))))
def test_closed_windows_are_evicted_from_state_and_late_rows_are_saved(
    spark, empty_dir, tmp_path, output, job, open_windows
):
    topic = FileBackedTopic(tmp_path / "data", empty_dir)
    topic.send([*map(transaction, range(4)), transaction(420)])
    job(spark, topic.data_dir, output=output)
    topic.send([transaction(second) for second in (299.5, 300, 301, 302)])
    result_df = job(spark, topic.data_dir, output=output)
    counts = dict(
        collect_sorted_rows(result_df.select("window_start", "withdrawal_count"))
    )
    assert (counts[timestamp_at(0)], counts[timestamp_at(300)]) == (4, 4)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/late").select("event_time")
    ) == [(timestamp_at(299.5),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/progress").select("late_rows")
    ) == [(0,), (1,)]
    state_df = spark.read.format("statestore").load(f"{output}/windows/_checkpoint")
    assert state_df.count() == open_windows
