"""Test topic replay and the messages passed to the Kafka writer, without a broker."""

from collections import Counter, defaultdict
from unittest import mock

from pyspark.sql import functions as F

from tellerwatch.functions.routing import murmur2
from tellerwatch.plans.ingest import jobs
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import transaction, write_tables


def plain_murmur2(data: bytes) -> int:
    def multiply_uint32(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    aligned_length = len(data) // 4 * 4
    for start in range(0, aligned_length, 4):
        word = multiply_uint32(int.from_bytes(data[start : start + 4], "little"))
        state = multiply_uint32(state) ^ multiply_uint32(word ^ word >> 24)
    if data[aligned_length:]:
        state = multiply_uint32(state ^ int.from_bytes(data[aligned_length:], "little"))
    state = multiply_uint32(state ^ state >> 13)
    return state ^ state >> 15


def test_murmur2_matches_kafka_for_any_key_length(spark):
    assert plain_murmur2(b"AC1000000000") % 2**31 == 1439279600
    keys = [bytes(range(256 - size, 256)) for size in range(10)] + [
        b"\0",
        b"AC1000000000",
    ]
    hashes_df = spark.createDataFrame(zip(keys), "key binary").select(
        murmur2(F.col("key"))
    )
    assert [key_hash for (key_hash,) in hashes_df.collect()] == list(
        map(plain_murmur2, keys)
    )


def test_replayed_topic_is_partitioned_by_key_with_contiguous_offsets(spark, data_dir):
    records = select(
        data_dir,
        """SELECT arrived_at::TIMESTAMP,
            * EXCLUDE (arrived_at) REPLACE (coalesce(pin_status, 'SUCCESS') AS pin_status)
        FROM bank_transactions WHERE account_id IS NOT NULL ORDER BY ALL NULLS FIRST""",
    )
    expected, offsets = [], Counter()
    for arrived_at, *fields in records:
        partition = plain_murmur2(fields[1].encode()) % 2**31 % 3
        expected.append((partition, offsets[partition], arrived_at, fields[1], *fields))
        offsets[partition] += 1
    result_df = jobs.replay_archive_to_topic(spark, data_dir)
    assert result_df.dtypes[:4] == [
        ("partition_no", "bigint"),
        ("msg_offset", "bigint"),
        ("broker_time", "timestamp"),
        ("msg_key", "string"),
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_publishes_to_kafka_in_batches_preserving_account_order(spark, tmp_path):
    records = [
        transaction(n * 37 % 300, account_id="AAABCD"[n % 6]) for n in range(300)
    ]
    input_dir = write_tables(
        tmp_path, bank_transactions=[*records, transaction(account_id=None)]
    )
    timestamps_by_key = defaultdict(list)
    batch_partition_counts = []

    def fake_send_kafka(messages, servers, topic):
        rows = messages.select(
            "msg_key", "broker_time", F.spark_partition_id()
        ).collect()
        batch_partition_counts.append(
            Counter(
                key for key, _ in {(key, partition_id) for key, _, partition_id in rows}
            )
        )
        for key, broker_time, _ in rows:
            timestamps_by_key[key].append(broker_time)

    with mock.patch.object(jobs, "send_kafka", fake_send_kafka):
        assert collect_sorted_rows(
            jobs.publish_to_kafka(spark, input_dir, "broker.invalid:9092")
        ) == [(300,)]
    assert batch_partition_counts == [dict.fromkeys((b"A", b"B", b"C", b"D"), 1)] * 3
    assert sum(map(len, timestamps_by_key.values())) == 300
    assert all(
        timestamps == sorted(timestamps) for timestamps in timestamps_by_key.values()
    )
