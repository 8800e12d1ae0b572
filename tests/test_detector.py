"""Detector behavior across micro-batches: updates, late data, restarts, failures and live runs."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tellerwatch import RuleSettings
from tellerwatch.operators import cells, rules
from tellerwatch.plans.detector import jobs, live
from tellerwatch.plans.examples import jobs as examples
from tellerwatch.plans.inputs import stream_topic_backlog
from tellerwatch.plans.monitors.jobs import stream_account_profiles
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.hbase import HBaseStore
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.runs import Sink, QueryStoppedEarlyError
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.fake_hbase import FileConnection, read_distinct_puts
from tests.making import (
    FileBackedTopic,
    timestamp_at,
    crash_after_storing,
    transaction,
    wait_until,
)

DAY = 86_400

# Standard demo scenario: ten synthetic withdrawals that together trigger all four rules.
SCENARIO = [
    ("ACC101", 5_000.0, "Hyderabad", "SUCCESS"),
    ("ACC101", 10_000.0, "Hyderabad", "SUCCESS"),
    ("ACC101", 15_000.0, "Mumbai", "SUCCESS"),
    ("ACC101", 20_000.0, "Delhi", "SUCCESS"),
    ("ACC102", 75_000.0, "Hyderabad", "SUCCESS"),
    *[("ACC103", 0.0, "Hyderabad", "FAILED")] * 4,
    ("ACC101", 12_000.0, "Chennai", "SUCCESS"),
]


@pytest.fixture
def topic(tmp_path, empty_dir):
    return FileBackedTopic(tmp_path / "data", empty_dir)


def send_daily_batches(topic, *batches):
    """Send each list of records with its own arrival date, so each forms a separate micro-batch."""
    topic.send(
        [
            row | {"arrived_at": timestamp_at(day * DAY)}
            for day, rows in enumerate(batches, 1)
            for row in rows
        ]
    )


def test_window_alerts_when_threshold_is_exceeded_and_on_each_update(
    spark, topic, output
):
    fields = ("account_id", "amount", "city", "pin_status")
    records = [
        transaction(2 * n, **dict(zip(fields, row))) for n, row in enumerate(SCENARIO)
    ]
    send_daily_batches(topic, *([record] for record in records))
    history_df = jobs.live_detector_alert_history(spark, topic.data_dir, output=output)
    window_start = "2025-03-03 10:00:00.0"
    assert sorted(
        collect_sorted_rows(
            history_df.select("row_key", "measure", "total_amount", "cities")
        )
    ) == [
        (
            f"ACC101_MULTIPLE_CITIES_{window_start}_9",
            4,
            None,
            "Chennai,Delhi,Hyderabad,Mumbai",
        ),
        (f"ACC101_MULTIPLE_WITHDRAWALS_{window_start}_3", 4, 50_000, None),
        (f"ACC101_MULTIPLE_WITHDRAWALS_{window_start}_9", 5, 62_000, None),
        ("ACC102_HIGH_VALUE_WITHDRAWAL_2025-03-03T10:00:08_4", 75_000, None, None),
        (f"ACC103_MULTIPLE_WITHDRAWALS_{window_start}_8", 4, 0, None),
        (f"ACC103_REPEATED_FAILED_PIN_{window_start}_8", 4, None, None),
    ]
    current_alerts = live.current_alerts(spark, output).collect()
    assert sorted(alert.batch_id for alert in current_alerts) == [4, 8, 8, 9, 9]
    lookup_results = live.look_up_alerts(
        spark, output, ["ACC101_MULTIPLE_WITHDRAWALS_"]
    ).collect()
    assert [alert.batch_id for alert in lookup_results] == [3, 9, 4]


def test_current_alerts_raises_without_detector_output(spark, output):
    with pytest.raises(FileNotFoundError, match="no detector"):
        live.current_alerts(spark, output)


def test_late_rows_update_open_windows_and_closed_windows_are_evicted(
    spark, topic, output
):
    send_daily_batches(
        topic,
        [transaction(10)] * 4,
        [transaction(419)],
        [transaction(20)],
        [transaction(30), transaction(420)],
        [transaction(40)],
        [transaction(50)],
    )
    versions_df = jobs.stream_multiple_withdrawals(spark, topic.data_dir, output=output)
    counts = collect_sorted_rows(versions_df.select("batch_id", "withdrawal_count"))
    assert counts == [(0, 4), (2, 5), (3, 6), (4, 7)]
    checkpoint = f"{output}/alerts/reason=MULTIPLE_WITHDRAWALS/_checkpoint"
    assert spark.read.format("statestore").load(checkpoint).count() == 1


def test_city_count_estimate_persists_across_batches(spark, topic):
    send_daily_batches(
        topic,
        *([transaction(city=city) for city in cities] for cities in ("abc", "cd")),
    )
    settings = RuleSettings(estimate_cities=True)
    versions_df = jobs.stream_multiple_cities(spark, topic.data_dir, settings=settings)
    assert collect_sorted_rows(
        versions_df.select("batch_id", "city_count", "cities")
    ) == [(1, 4, "a,b,c,d")]


def test_each_rule_has_an_independent_watermark(spark, topic):
    late_record = transaction(0, pin_status="FAILED", amount=60_000.0)
    send_daily_batches(
        topic, [transaction(9_000)], [transaction(9_001)], [late_record] * 4
    )
    history_df = jobs.live_detector_alert_history(spark, topic.data_dir)
    assert dict(history_df.groupBy("reason").count().collect()) == {
        rules.HIGH_VALUE.reason: 4,
        rules.REPEATED_FAILED_PIN.reason: 1,
    }


def test_clock_guard_prevents_future_dated_row_from_suppressing_alerts(
    spark, topic, output
):
    send_daily_batches(
        topic,
        [transaction(400 * DAY)],
        [transaction(1)],
        [transaction(2)] * 3,
        [transaction(-DAY)],
    )
    assert jobs.stream_multiple_withdrawals(spark, topic.data_dir).count() == 0
    guarded_alerts_df = jobs.stream_clock_guarded_alerts(
        spark, topic.data_dir, output=output
    )
    assert collect_sorted_rows(guarded_alerts_df) == [
        ("A", "MULTIPLE_WITHDRAWALS", timestamp_at(0), 4)
    ]

    skipped_log = Detector(Folder(spark, output)).passed_over
    skipped_rows = collect_sorted_rows(
        skipped_log.rows.read().select("cause", "event_time")
    )
    assert skipped_rows == [
        ("AHEAD", timestamp_at(400 * DAY)),
        ("LATE", timestamp_at(-DAY)),
    ]
    metrics_df = skipped_log.figures.read().filter("reason = 'MULTIPLE_CITIES'")
    assert collect_sorted_rows(
        metrics_df.groupBy().sum("ahead_rows", "dropped_rows")
    ) == [(1, 1)]


def test_backlog_run_retains_shuffle_partitions_open_windows_and_late_rows(
    spark, topic, output
):
    topic.send([transaction(second) for second in range(0, 3_000, 100)])
    jobs.detect_stream_to_alert_table(spark, topic.data_dir, output=output)
    checkpoint = f"{output}/alerts/reason=MULTIPLE_WITHDRAWALS/_checkpoint"
    assert spark.read.format("statestore").load(checkpoint).count() == 1
    assert (
        spark.read.format("state-metadata").load(checkpoint).first().numPartitions == 8
    )

    topic.send([transaction(2_699), transaction(2_700)])
    alerts_df = jobs.detect_stream_to_alert_table(spark, topic.data_dir, output=output)
    assert collect_sorted_rows(alerts_df.select("alert_time", "measure")) == [
        (timestamp_at(2_700), 4)
    ]
    late_df = Detector(Folder(spark, output)).passed_over.rows.read()
    assert collect_sorted_rows(late_df.select("event_time")) == [(timestamp_at(2_699),)]


@pytest.mark.parametrize(
    "job, figure, expected",
    [
        (jobs.stream_high_value_alerts, "count(*)", 5),
        (jobs.stream_multiple_withdrawals, "sum(withdrawal_count)", 4 + 5),
        (jobs.stream_multiple_cities, "sum(city_count)", 4 + 5),
        (jobs.stream_repeated_failed_pin, "sum(failed_pin_attempts)", 4 + 5),
        (jobs.stream_clock_guarded_alerts, "sum(alert_count)", 3 * 5),
        (jobs.stream_late_row_counts, "sum(seen_rows)", 3 * 5),
        (jobs.live_detector_alert_history, "count(*)", 5 + 3 * 2),
        (examples.detect_stream_restart, "count_if(measure IN (5, 6e4))", 5 + 3),
        (stream_account_profiles, "sum(transaction_count)", 5),
    ],
)
def test_new_message_for_ingested_date_is_processed_exactly_once(
    spark, topic, output, job, figure, expected
):
    records = [
        transaction(n, city=str(n), amount=6e4, pin_status="FAILED") for n in range(5)
    ]
    topic.send(records[:4])
    job(spark, topic.data_dir, output=output)
    # Corrupt the processed file to verify that a resumed run never reopens it.
    (topic.path / "0.parquet").write_bytes(b"unreadable")
    topic.send(records[4:])
    assert (
        job(spark, topic.data_dir, output=output).selectExpr(figure).first()[0]
        == expected
    )
    assert len(list(Path(output).glob("inbox/delivered/delivery=*"))) == 2


@pytest.mark.parametrize(
    "job", [jobs.detect_stream_to_alert_table, jobs.live_detector_alert_history]
)
def test_stopped_rule_query_fails_run_and_rerun_recovers(spark, topic, output, job):
    topic.send([transaction(city=city) for city in "abcd"])
    original_start = Sink.start

    def start_and_stop_city_query(sink, **trigger):
        query = original_start(sink, **trigger)
        if sink.name == "multiple_cities":
            query.stop()
        return query

    with mock.patch.object(Sink, "start", start_and_stop_city_query):
        with pytest.raises(QueryStoppedEarlyError, match="multiple_cities"):
            job(spark, topic.data_dir, output=output)
    assert spark.streams.active == []
    assert job(spark, topic.data_dir, output=output).count() == 2


def test_crash_during_open_window_causes_no_data_loss_or_duplicates(
    spark, topic, output, tmp_path
):
    store = HBaseStore(str(tmp_path), connect=FileConnection)
    detector = Detector(Folder(spark, output), shown_rows=0, store=store)
    topic.send([transaction(0)] * 2)
    detector.run(stream_topic_backlog(spark, topic.data_dir))
    topic.send(
        [transaction(1, amount=6e4), transaction(1, amount=7e4, transaction_id="U")]
    )
    with crash_after_storing():
        detector.run(stream_topic_backlog(spark, topic.data_dir))
    detector.run(stream_topic_backlog(spark, topic.data_dir))

    history_df = detector.alerts.history()
    assert collect_sorted_rows(history_df.select("row_key", rules.alert_measure())) == [
        ("A_HIGH_VALUE_WITHDRAWAL_2025-03-03T10:00:01_1", 6e4),
        ("A_HIGH_VALUE_WITHDRAWAL_2025-03-03T10:00:01_1", 7e4),
        ("A_MULTIPLE_WITHDRAWALS_2025-03-03 10:00:00.0_2", 4),
    ]
    stored_cells = collect_sorted_rows(
        detector.alerts.cells().select("row_key", cells.cell_name(), "cell_value")
    )
    assert len(stored_cells) == 11 + 7
    assert read_distinct_puts(tmp_path) == set(stored_cells)


def test_batches_are_printed_logged_and_timestamped(
    spark, topic, output, capsys, caplog
):
    topic.send([transaction(second, city="y" * 200) for second in range(25)])
    detector = Detector(Folder(spark, output), clock=datetime(2030, 1, 2))
    with caplog.at_level(logging.INFO, "tellerwatch"):
        detector.run(stream_topic_backlog(spark, topic.data_dir))
    assert capsys.readouterr().out.count("y" * 200) == 20
    assert "MULTIPLE_WITHDRAWALS batch 0: 1 alerts stored" in caplog.messages
    assert collect_sorted_rows(detector.alerts.history().select("detected_at")) == [
        (datetime(2030, 1, 2),)
    ]
    assert detector.alerts.of_rule(rules.HIGH_VALUE).batch_ids() == []


@pytest.mark.parametrize(
    "job",
    [
        examples.detect_stream_restart,
        jobs.stream_multiple_cities,
        jobs.stream_late_row_counts,
    ],
)
def test_replay_resumes_after_crash_and_rerun_is_noop(spark, awkward_dir, output, job):
    with crash_after_storing():
        job(spark, awkward_dir, output=output)
    resumed_df = job(spark, awkward_dir, output=output)
    assert_matches_sql(resumed_df, job, awkward_dir)
    assert set(job(spark, awkward_dir, output=output).inputFiles()) == set(
        resumed_df.inputFiles()
    )


def test_restarted_consumer_resumes_from_saved_offsets(spark, topic, output):
    topic.send([transaction(0), transaction(100)])
    jobs.stream_from_latest_offsets(
        spark, topic.data_dir, output=output, start_at=timestamp_at(50)
    )
    topic.send([transaction(200), transaction(300)])
    consumed_df = jobs.stream_from_latest_offsets(
        spark, topic.data_dir, output=output, start_at=timestamp_at(999)
    )
    assert collect_sorted_rows(consumed_df.select("transaction_id")) == [
        ("T100",),
        ("T200",),
        ("T300",),
    ]


def test_live_detector_alerts_on_new_files_and_exits_when_any_query_stops(
    spark, topic, output
):
    alert_table = Detector(Folder(spark, output)).alerts.of_rule(
        rules.MULTIPLE_WITHDRAWALS
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.detect_message_folder,
            spark,
            str(topic.path),
            output,
            trigger_seconds=1,
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 6 or future.done())
            topic.send([transaction()] * 4)
            wait_until(lambda: alert_table.has(0) or future.done())
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        assert collect_sorted_rows(future.result(60).select("withdrawal_count")) == [
            (4,)
        ]
    assert spark.streams.active == []
