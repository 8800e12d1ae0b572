"""Message encoding, decoding and topic I/O. The malformed payloads are synthetic."""

import json
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tellerwatch import schemas
from tellerwatch.operators import messages
from tellerwatch.operators.alerts import alert_summary_columns
from tellerwatch.operators.quality import profile_schema_drift
from tellerwatch.operators.rules import build_all_alerts
from tellerwatch.operators.transactions import filter_valid_withdrawals
from tellerwatch.plans.ingest import jobs
from tellerwatch.sources import topic
from tellerwatch.sources.folders import Folder
from tellerwatch.sources.tables import read_table
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.runs import Backlog
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import create_df, make_message, serialize_transaction, transaction

VALID_PAYLOAD = serialize_transaction(transaction())
EXPECTED_ERROR_BY_PAYLOAD = {
    VALID_PAYLOAD: None,
    b" \n" + VALID_PAYLOAD + b"\n": None,
    VALID_PAYLOAD.replace(b"100.0", b"NaN"): None,
    VALID_PAYLOAD.replace(b"100.0", b'"-Infinity"'): None,
    VALID_PAYLOAD.replace(b"100.0", b'"x", "amount": 1e2'): None,
    VALID_PAYLOAD.replace(b'"Alder"', b'""'): None,
    None: "NO_PAYLOAD",
    b"": "NO_PAYLOAD",
    b" ": "NOT_AN_OBJECT",
    b"null": "NOT_AN_OBJECT",
    b"17": "NOT_AN_OBJECT",
    VALID_PAYLOAD[:-1]: "NOT_AN_OBJECT",
    VALID_PAYLOAD + VALID_PAYLOAD: "NOT_AN_OBJECT",
    VALID_PAYLOAD + b"," + VALID_PAYLOAD: "NOT_AN_OBJECT",
    VALID_PAYLOAD + b"]": "NOT_AN_OBJECT",
    VALID_PAYLOAD + b"," + VALID_PAYLOAD + b"]": "NOT_AN_OBJECT",
    VALID_PAYLOAD + b',{"location":"<end>"}] junk': "NOT_AN_OBJECT",
    VALID_PAYLOAD.replace(b'Alder"', b"Alder\n"): "NOT_AN_OBJECT",
    VALID_PAYLOAD.replace(b'Alder"', b"Alder\\q"): "NOT_AN_OBJECT",
    b"[" + VALID_PAYLOAD + b"]": "NOT_AN_OBJECT",
    VALID_PAYLOAD.replace(b'"', b"'"): "NOT_AN_OBJECT",
    VALID_PAYLOAD.replace(b"Alder", b"\xff"): "NOT_AN_OBJECT",
    b"{}": "MISSING_FIELD",
    VALID_PAYLOAD.replace(b"100.0", b"null"): "MISSING_FIELD",
    VALID_PAYLOAD.replace(b"location", b"Location"): "MISSING_FIELD",
    VALID_PAYLOAD.replace(b"100.0", b'"100.0"'): "BAD_AMOUNT",
    VALID_PAYLOAD.replace(b"100.0", b"true"): "BAD_AMOUNT",
    VALID_PAYLOAD.replace(b"100.0", b'1, "amount": [1]'): "BAD_AMOUNT",
    VALID_PAYLOAD.replace(b"03-03", b"02-30"): "BAD_TIME",
}


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def test_classify_reports_first_validation_error(spark):
    rows = (
        messages.classify(create_messages_df(spark, EXPECTED_ERROR_BY_PAYLOAD))
        .orderBy("msg_offset")
        .collect()
    )
    assert (
        dict(zip(EXPECTED_ERROR_BY_PAYLOAD, (row.fault for row in rows)))
        == EXPECTED_ERROR_BY_PAYLOAD
    )


def test_non_string_values_in_string_field_decode_as_raw_json(spark):
    json_values = [
        "17",
        "1.5",
        "true",
        '{"a":[1]}',
        "1.50",
        "12345678.0",
        "-0",
        "1e999",
        f"0.{'1' * 30}",
    ]
    payloads = [
        VALID_PAYLOAD.replace(b'"Alder"', value.encode()) for value in json_values
    ]
    decoded_df = messages.decode(create_messages_df(spark, payloads)).orderBy(
        "msg_offset"
    )
    assert [row.city for row in decoded_df.collect()] == json_values


def test_errors_and_fields_match_python_json_on_fuzzed_payloads(spark):
    rng, payloads = Random(9), []
    fuzz_tokens = [
        *'"\\,{}[]: 0-e.\n\t\x00',
        "",
        "null",
        "NaN",
        "é",
        "\\u12",
        '"customerId": 1.10, ',
    ]
    for _ in range(30_000):
        mutated = VALID_PAYLOAD
        for position in rng.sample(range(len(VALID_PAYLOAD)), rng.choice([1, 1, 2])):
            suffix = mutated[position + rng.randrange(3) :]
            mutated = mutated[:position] + rng.choice(fuzz_tokens).encode() + suffix
        payloads.append(mutated)
    rows = (
        messages.classify(create_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .collect()
    )
    for payload, row in zip(payloads, rows, strict=True):
        try:
            fields = json.loads(payload.decode(), parse_float=str, parse_int=str)
        except ValueError:
            assert (row.fault, row.customer_id) == ("NOT_AN_OBJECT", None), payload
            continue
        missing_fields = [
            name for name in schemas.WIRE_FIELDS.values() if fields.get(name) is None
        ]
        assert row.fault != "NOT_AN_OBJECT" and [row.field_name] == (
            missing_fields[:1] or [None]
        ), payload
        assert row.customer_id == fields.get("customerId"), payload


def test_schema_drift_matches_python_json_on_fuzzed_payloads(spark):
    rng, payloads = Random(4), []
    fuzz_tokens = [
        *'"\\,{}[]: 0-e.',
        "",
        "",
        "null",
        "NaN",
        "true",
        "é",
        "\\n",
        '"amount": [1], ',
    ]
    for _ in range(5_000):
        position = rng.randrange(len(VALID_PAYLOAD))
        suffix = VALID_PAYLOAD[position + rng.choice([0, 1, 5]) :]
        payloads.append(
            VALID_PAYLOAD[:position] + rng.choice(fuzz_tokens).encode() + suffix
        )
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    expected = Counter()
    for payload in payloads:
        with suppress(ValueError):
            fields = json.loads(payload).items()
            expected.update(
                (name, json_types.get(type(value), "number")) for name, value in fields
            )
    actual = profile_schema_drift(create_messages_df(spark, payloads)).collect()
    assert {row[:2]: row.messages for row in actual} == expected


def test_published_messages_match_source_records(spark, data_dir):
    published = jobs.publish_keyed_messages(spark, data_dir).collect()
    records = [json.loads(row.msg_value) for row in published]
    partitions_by_key = defaultdict(set)
    for row, record in zip(published, records):
        assert list(record) == list(schemas.WIRE_FIELDS.values())
        assert (row.transaction_id, row.msg_key) == (
            record["transactionId"],
            record["accountId"],
        )
        partitions_by_key[row.msg_key].add(row.partition_no)
        if record["amount"] in ("NaN", "Infinity", "-Infinity"):
            record["amount"] = float(record["amount"])
    assert all(
        partition_ids in ({0}, {1}, {2}) for partition_ids in partitions_by_key.values()
    )
    expected = select(
        data_dir,
        """SELECT * EXCLUDE (arrived_at) REPLACE (coalesce(pin_status, 'SUCCESS') AS pin_status)
        FROM bank_transactions WHERE account_id IS NOT NULL""",
    )
    assert Counter(repr(tuple(payload.values())) for payload in records) == Counter(
        map(repr, expected)
    )


def test_published_files_preserve_arrival_order(spark, sample_dir, output):
    jobs.publish_keyed_messages(spark, sample_dir, output=output, partitions=2)
    partition_dirs = sorted(Path(output).glob("version=1/partition_no=*"))
    assert len(partition_dirs) == 2
    for partition_dir in partition_dirs:
        table = pq.read_table(sorted(partition_dir.glob("*.parquet")))
        for column in ("broker_time", "msg_offset"):
            assert table[column].to_pylist() == sorted(table[column].to_pylist())


def test_detector_alerts_on_published_messages_match_backfill(
    spark, awkward_dir, output
):
    folder = Folder(spark, output)
    jobs.publish_keyed_messages(spark, awkward_dir, output=(folder / "topic").path)
    detector = Detector(folder / "detector", shown_rows=0)
    detector.run(Backlog.of_messages(folder / "topic/version=1"))
    transactions_df = read_table(spark, awkward_dir, "bank_transactions").fillna(
        {"pin_status": "SUCCESS"}
    )
    backfill_df = build_all_alerts(filter_valid_withdrawals(transactions_df))
    assert_same_rows(
        collect_sorted_rows(detector.alerts.current().select(alert_summary_columns())),
        collect_sorted_rows(backfill_df.select(alert_summary_columns())),
    )


def test_quarantine_preserves_raw_bytes_and_accepts_valid_messages(
    spark, awkward_dir, output
):
    jobs.quarantine_messages(spark, awkward_dir, output=output)
    quarantined_df = spark.read.parquet(
        f"{output}/version=1/status=quarantined"
    ).select("msg_value")
    query = """SELECT msg_value FROM topic_messages
        ANTI JOIN valid_messages USING (partition_no, msg_offset)"""
    assert_same_rows(collect_sorted_rows(quarantined_df), select(awkward_dir, query))
    valid_df = spark.read.parquet(f"{output}/version=1/status=valid")
    assert [(valid_df.count(),)] == select(
        awkward_dir, "SELECT count(*) FROM valid_messages"
    )


def test_messages_round_trip_through_kafka_records(spark):
    transaction_df = create_df(spark, [transaction()], schemas.TRANSACTION_SCHEMA)
    sent_df = messages.encode(transaction_df)
    producer_df = topic.to_kafka_records(sent_df)
    assert producer_df.dtypes == [("key", "binary"), ("value", "binary")]
    consumer_df = producer_df.selectExpr(
        "*", "0 partition", "0L offset", "now() timestamp"
    )
    received_df = topic.from_kafka_records(consumer_df)
    assert received_df.dtypes == create_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    columns = list(schemas.TRANSACTION_COLUMNS)
    assert collect_sorted_rows(
        messages.decode(received_df).select(columns)
    ) == collect_sorted_rows(sent_df.select(columns))


def test_new_consumer_starts_at_latest_offsets_and_tolerates_data_loss():
    options = topic.build_kafka_options("broker.invalid:9092", "topic", tasks=8)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
