"""Test repair and redrive of rejected messages using synthetic malformed payloads."""

import math
from collections import Counter

from tellerwatch.plans.ingest.jobs import quarantine_messages, redrive_refused_messages
from tellerwatch.schemas import TRANSACTION_COLUMNS
from tellerwatch.sources.folders import Folder
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.runs import Backlog
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.making import make_message, serialize_transaction, transaction, write_tables

VALID_PAYLOAD = serialize_transaction(transaction())
TIME = b'"2025-03-03T10:00:00"'
MULTI_REPAIR_PAYLOAD = VALID_PAYLOAD.replace(
    b'"amount": 100.0', b'"AMOUNT": "100"'
).replace(TIME, b"1740996000")

REPAIRABLE_PAYLOADS = {
    b" [" + VALID_PAYLOAD + b"]\n": ("ARRAY", {}),
    b"["
    + VALID_PAYLOAD.replace(b"100.0", b"NaN")
    + b"]": ("ARRAY", {"amount": math.nan}),
    b"["
    + VALID_PAYLOAD.replace(b"100.0", b'"-Infinity"')
    + b"]": ("ARRAY", {"amount": -math.inf}),
    b"[" + VALID_PAYLOAD.replace(b"{", b'{"Location": "x", ') + b"]": ("ARRAY", {}),
    VALID_PAYLOAD.replace(b'"location"', b'"LOCATION": "x", "Location"'): ("NAME", {}),
    VALID_PAYLOAD.replace(b'"location": "Alder"', b'"Location": 1.50'): (
        "NAME",
        {"city": "1.50"},
    ),
    VALID_PAYLOAD.replace(b'"location": "Alder"', b'"Location": ["a", 1]'): (
        "NAME",
        {"city": '["a",1]'},
    ),
    VALID_PAYLOAD.replace(b"100.0", b'"+007.50"'): ("AMOUNT", {"amount": 7.5}),
    VALID_PAYLOAD.replace(TIME, b'"29/02/2024 23:59"'): (
        "TIME",
        {"txn_time": "2024-02-29T23:59:00"},
    ),
    VALID_PAYLOAD.replace(TIME, b'"1740996000"'): ("TIME", {}),
    b"[" + MULTI_REPAIR_PAYLOAD + b"]": ("ARRAY,NAME,AMOUNT,TIME", {}),
}
UNREPAIRABLE_PAYLOADS = [
    None,
    b"",
    b"\xff",
    b"[]",
    VALID_PAYLOAD[:-1],
    b"[[" + VALID_PAYLOAD + b"]]",
    b"[" + VALID_PAYLOAD + b"," + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD.replace(b'"location"', b'"location": null, "Location"'),
    VALID_PAYLOAD.replace(b'"location"', b'"location "'),
    *(
        VALID_PAYLOAD.replace(b"100.0", f'"{text}"'.encode())
        for text in ("1.", ".5", "1e3", " 1", "١")
    ),
    *(
        VALID_PAYLOAD.replace(TIME, text)
        for text in (b'"30/02/2025 10:00"', b'"03/03/2025 24:00"', b"17")
    ),
]


def test_redrive_repairs_format_errors_and_quarantines_the_rest_unchanged(
    spark, tmp_path, output
):
    payloads = [*REPAIRABLE_PAYLOADS, VALID_PAYLOAD, *UNREPAIRABLE_PAYLOADS]
    messages = [
        make_message(payload, offset) for offset, payload in enumerate(payloads)
    ]
    input_dir = write_tables(tmp_path / "data", topic_messages=messages)
    expected = [
        (0, offset, repairs, *map(transaction(**overrides).get, TRANSACTION_COLUMNS))
        for offset, (repairs, overrides) in enumerate(REPAIRABLE_PAYLOADS.values())
    ]
    for _ in range(2):
        assert_same_rows(
            collect_sorted_rows(
                redrive_refused_messages(spark, input_dir, output=output)
            ),
            expected,
        )
    quarantined_rows = spark.read.parquet(f"{output}/quarantine").collect()
    assert Counter(row.msg_value for row in quarantined_rows) == Counter(
        UNREPAIRABLE_PAYLOADS
    )


def test_detector_accepts_all_redriven_messages_without_data_loss(
    spark, data_dir, output
):
    folder = Folder(spark, output)
    redriven_count = redrive_refused_messages(spark, data_dir, output=output).count()
    detector = Detector(folder / "detector", shown_rows=0)
    detector.run(Backlog.of_messages(folder / "retry"))
    assert detector.feed.read().count() == redriven_count
    quarantined_count = spark.read.parquet(f"{output}/quarantine").count()
    assert (
        redriven_count + quarantined_count
        == quarantine_messages(spark, data_dir).count()
    )
