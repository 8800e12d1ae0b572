"""Test scalability on skewed data: bucketed windows, skew joins, query plans and task retries."""

import re
from datetime import datetime
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tellerwatch import schemas
from tellerwatch.operators import archive, messages, publishing, refresh, skew
from tellerwatch.plans.catalog import JOBS
from tellerwatch.plans.inputs import read_archived_withdrawals
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.tables import BatchTable, read_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import make_message, transaction, write_tables

BUCKET_EXPRESSIONS = ["place DIV 20", "place", "if(key = 'hot', place DIV 20, NULL)"]


@pytest.fixture
def events(spark):
    rng = Random(2)
    keys = ["hot"] * 4 + list("abcdefgh")
    rows = [
        (rng.choice(keys), rng.randrange(300), rng.choice([None, 1, 5]))
        for _ in range(500)
    ]
    return spark.createDataFrame(rows, "key string, place bigint, value bigint")


@pytest.mark.parametrize("slices", BUCKET_EXPRESSIONS)
def test_bucketed_running_aggregates_match_single_window(events, slices):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.zeroifnull(F.sum("value").over(preceding_window))
    running_max = F.max("value").over(preceding_window)
    result_df = skew.with_preceding_aggregates(
        events,
        ["key"],
        ["place"],
        F.expr(slices),
        {"total": "value"},
        {"most": "value"},
        tied=True,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        events.select("*", running_sum, running_max)
    )


@pytest.mark.parametrize("slices", BUCKET_EXPRESSIONS)
def test_bucketed_lag_matches_single_window(events, slices):
    distinct_df = events.select("key", "place").distinct()
    has_gap = F.expr("place - previous.place > 2")
    previous_row = F.lag(F.struct("place")).over(
        Window.partitionBy("key").orderBy("place")
    )
    result_df = skew.filter_with_previous_row(
        distinct_df, ["key"], ["place"], F.expr(slices), has_gap
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        distinct_df.withColumn("previous", previous_row).filter(has_gap)
    )


def test_detects_hot_key_among_many_rare_keys(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    hot_keys = collect_sorted_rows(
        skewed_df.filter(skew.is_hot_key(skewed_df, "key")).distinct()
    )
    assert (-1,) in hot_keys and len(hot_keys) < 100


def test_last_per_key_applies_partial_group_limit_before_shuffle(events):
    plan = get_physical_plan(skew.last_per_key(events, ["key"], ["place"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* Partial", plan)


def test_join_to_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id))"
    )
    joined_df = skew.join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name, step, times",
    [
        ("reconcile_topic_with_archive", r"from_json\(", 1),
        ("multiple_withdrawals", "Exchange", 1),
        ("multiple_cities", "Exchange", 1),
        ("repeated_failed_pin", "Exchange", 1),
        ("high_value_withdrawals", "Exchange", 0),
        ("alert_rollup", "FileScan", 1),
        ("lateness_allowance_sweep", "FileScan", 1),
        ("offset_gap_audit", "msg_value", 0),
        ("top_alerted_accounts", "WindowGroupLimit .* Partial", 1),
        ("cash_paid_after_alert", "WindowGroupLimit .* Partial", 2),
    ],
)
def test_physical_plans_have_no_redundant_operations(
    spark, sample_dir, name, step, times
):
    assert (
        len(re.findall(step, get_physical_plan(JOBS[name](spark, sample_dir)))) == times
    )


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_max_shuffled_rows(df, capsys) -> float:
    df.collect()
    df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, row_counts))


def test_refresh_shuffles_only_affected_windows(without_broadcasts, sample_dir, capsys):
    withdrawals_df = read_archived_withdrawals(without_broadcasts, sample_dir)
    stored_df = without_broadcasts.createDataFrame([], refresh.COUNTED_ALERT_SCHEMA)
    changes_df = refresh.find_changed_alerts(
        stored_df, withdrawals_df, datetime(2025, 3, 9, 18)
    )
    assert 0 < get_max_shuffled_rows(changes_df, capsys) < withdrawals_df.count() / 10


def test_finds_new_ids_without_shuffling_archive(
    without_broadcasts, sample_dir, capsys
):
    archived_df = read_table(without_broadcasts, sample_dir, "bank_transactions")
    existing_id = archived_df.dropna().first().transaction_id
    batch_df = without_broadcasts.createDataFrame(
        [(existing_id,), ("new",)], ["transaction_id"]
    )
    unarchived_df = archive.filter_unarchived(batch_df, archived_df)
    assert get_max_shuffled_rows(unarchived_df, capsys) <= 2 and collect_sorted_rows(
        unarchived_df
    ) == [("new",)]


def test_topic_log_assigns_offsets_without_reshuffling_messages(
    without_broadcasts, tmp_path, capsys
):
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    records = [transaction(n * 37 % 300, account_id=f"A{n % 11}") for n in range(600)]
    input_dir = write_tables(
        tmp_path, bank_transactions=records + [transaction(150)] * 600
    )
    log_df = publishing.build_topic_log(
        read_table(without_broadcasts, input_dir, "bank_transactions"), 3
    )
    assert get_max_shuffled_rows(log_df, capsys) <= 3 * 8
    rows = collect_sorted_rows(
        log_df.select("partition_no", "msg_offset", "broker_time")
    )
    assert len(rows) == 1_200
    for partition in range(3):
        _, offsets, timestamps = map(
            list, zip(*(row for row in rows if row[0] == partition))
        )
        assert offsets == list(range(len(offsets))) and timestamps == sorted(timestamps)


@pytest.mark.parametrize("read", [messages.decode, messages.classify])
def test_decoding_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, read
):
    input_dir = write_tables(tmp_path, topic_messages=[make_message(transaction(), 0)])
    read(read_table(spark, input_dir, "topic_messages")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_retried_tasks_write_each_row_exactly_once(spark, output):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id % 1_000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("staged failure")
        return row_id

    table = BatchTable(Folder(spark, output), "id bigint")
    batch_df = spark.range(0, 2_000, 1, 2).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert table.append(batch_df, 0) == 2_000
    assert collect_sorted_rows(table.read_batch(0)) == collect_sorted_rows(
        spark.range(2_000)
    )
