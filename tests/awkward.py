"""Small synthetic tables that cover edge cases. All rows, valid or malformed, are test data.

The data is skewed: one account holds a third of the rows, and timestamps cluster in a few short
periods that cross window, hour and day boundaries, so ties, boundary values and bursts are common.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from random import Random

from tellerwatch.operators.rules import RULES
from tellerwatch.schemas import EXPORT_COLUMNS, TRANSACTION_COLUMNS
from tests.making import make_message, serialize_transaction

POOLED_ACCOUNT = "AC1000000000"
_ACCOUNTS = [
    *(f"A{number}" for number in range(24)),
    "a1",
    "A1 ",
    "A_2",
    "",
    "UNKNOWN",
    "Å😀",
]
_SITES = [
    ("Alder", "North", 28.6, 77.2),
    ("Birch", "North", 28.61, 77.21),
    ("Cedar", "South", 13.1, 80.3),
    ("Twin", "South", 13.1, 80.3),
    ("Élm", None, 19.1, 72.9),
    ("Fir", "UNKNOWN", None, 10.0),
    ("Gum", None, math.nan, 10.0),
    ("Unused", "West", 0.0, 0.0),
]
_CITIES = [
    *["Alder"] * 12,
    *(site[0] for site in _SITES[:-1]),
    *(
        "alder",
        " Alder ",
        "ALDER",
        "ÉLM",
        "E\N{COMBINING ACUTE ACCENT}lm",
        "",
        'Oak, "Upper"',
    ),
    # The last two values sort differently by code point than by UTF-16 code unit.
    *("x" * 3_000, "\N{GRINNING FACE}", "\N{HALFWIDTH BLACK SQUARE}"),
]
_AMOUNTS = [
    100.0,
    100.0,
    120.0,
    75.0,
    130.5,
    0.0,
    12_500.0,
    25_000.0,
    50_000.0,
    50_000.01,
]
_EDGE_CASE_AMOUNTS = [-40.0, 1.25e7, 1e13, 0.0005, math.nan, math.inf]
_EDGE_CASE_TIMES = [
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-03-04",
    "1969-12-31T23:58:00",
    "10:00:00",
]
_ACTIVITY_START_TIMES = [
    datetime(2025, 3, 3, 23, 50),
    datetime(2025, 3, 4, 23, 50),
    datetime(2025, 3, 6, 9),
    datetime(2025, 3, 6, 11, 55),
    datetime(2025, 3, 7, 23, 50),
    datetime(2025, 3, 9, 5, 20),
]
_REASONS = [rule.reason for rule in RULES]
_TYPES = [*["WITHDRAWAL"] * 9, "withdrawal", "Deposit", "WITHDRAWAL "]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = Random(11)
    transactions = make_transactions(rng, 2_400, "T")
    labelled_ids = sorted(
        {row["transaction_id"] or "" for row in rng.sample(transactions, 900)}
    )
    setting_columns = (
        "max_amount",
        "max_withdrawals",
        "max_cities",
        "max_failed_pins",
        "window_seconds",
    )
    setting_rows = [
        (50_000.0, 3, 3, 3, 300),
        (0.0, 0, 0, -1, 7),
        (math.inf, 9, 2, 1, 90_000),
        (1.0, 1, 1, 1, 0),
    ]
    return {
        "bank_transactions": transactions,
        "topic_messages": _make_messages(
            rng, make_transactions(rng, 1_400, "M") + transactions[::7]
        ),
        "csv_lines": _make_export_lines(
            rng, make_transactions(rng, 400, "E") + transactions[::9]
        ),
        "pending_alerts": [_make_pending_alert(rng, put_no) for put_no in range(300)],
        "alert_cells": _make_cells(rng),
        "fraud_verdicts": [
            {
                "transaction_id": transaction_id,
                "is_fraud": rng.choice([True, None, *[False] * 9]),
            }
            for transaction_id in labelled_ids
        ],
        "city_sites": [
            dict(zip(("city", "area", "latitude", "longitude"), row)) for row in _SITES
        ],
        "rule_settings": [
            dict(zip(setting_columns, row), setting_id=i)
            for i, row in enumerate(setting_rows)
        ],
    }


def make_transactions(rng: Random, count: int, prefix: str) -> list[dict]:
    """Generate raw terminal transactions, including resent duplicates, sorted by arrival time."""
    rows = []
    for i in range(count):
        row = _make_transaction(rng, f"{prefix}{i}")
        rows.append(row)
        if rng.random() < 0.05:
            resent_at = row["arrived_at"] + timedelta(seconds=rng.choice([0, 5]))
            duplicate = row | {
                "arrived_at": resent_at,
                "amount": rng.choice([row["amount"], 7.0]),
            }
            rows += [duplicate] * rng.choice([1, 4])
    return sorted(rows, key=lambda row: row["arrived_at"])


def _make_transaction(rng: Random, transaction_id: str) -> dict:
    period_idx = rng.randrange(len(_ACTIVITY_START_TIMES))
    txn_time = _ACTIVITY_START_TIMES[period_idx] + timedelta(
        seconds=15 * rng.randrange(130)
    )
    time_variants = [
        f"{txn_time}",
        f"{txn_time}Z",
        f"{txn_time}.250",
        f"{txn_time + timedelta(minutes=330)}+05:30",
    ]
    account_idx = rng.randrange(len(_ACCOUNTS))
    is_pooled = rng.random() < 1 / 3
    row = {
        "transaction_id": transaction_id,
        "account_id": POOLED_ACCOUNT if is_pooled else _ACCOUNTS[account_idx],
        "customer_id": f"A{-account_idx if is_pooled else account_idx + rng.randrange(2) + account_idx // 12}",
        "transaction_type": rng.choice(_TYPES),
        "amount": rng.choice(_AMOUNTS if rng.random() < 0.97 else _EDGE_CASE_AMOUNTS),
        "txn_time": rng.choice(
            [*[txn_time.isoformat()] * 20, *time_variants, rng.choice(_EDGE_CASE_TIMES)]
        ),
        "city": rng.choice(_CITIES),
        "pin_status": rng.choice([*["SUCCESS"] * 8, "success", "FAILED "]),
        "arrived_at": txn_time
        + timedelta(seconds=rng.choice([*[1] * 20, 120, 420, 190_000, -9_000])),
    }
    if rng.random() < (0.7 if period_idx == 3 else 0.12):
        row["pin_status"] = rng.choice(["FAILED", "Failed"])
    if rng.random() < 0.06:
        column = rng.choice(TRANSACTION_COLUMNS)
        row[column] = None if column == "amount" else rng.choice([None, ""])
    return row


def _make_messages(rng: Random, records: list[dict]) -> list[dict]:
    rows, offsets = [], [0, 65_400, 1 << 40]
    for record in sorted(records, key=lambda row: row["arrived_at"]):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([*[1] * 60, 2, 200_000])
        rows.append(make_message(record, offsets[partition], partition))
        if rng.random() < 0.08:
            rows[-1]["msg_value"] = rng.choice(
                _make_payload_variants(serialize_transaction(record))
            )
    return rows


def _make_payload_variants(payload: bytes) -> list[bytes | None]:
    extra_fields = [
        b'"amount": "5"',
        b'"amount": true',
        b'"customerId": 17',
        b'"x": {"amount": [1]}',
    ]
    return [
        *(
            None,
            b"",
            b"{}",
            b"\xff\xfe",
            payload[:-9],
            b"[" + payload + b"]",
            payload + b" x",
        ),
        payload.replace(b"accountId", b"AccountId"),
        payload.replace(b"location", rb"\u006cocation"),
        payload.replace(b', "amount"', b',\n"amount"'),
        *(payload[:-1] + b", " + field + b"}" for field in extra_fields),
    ]


def _make_export_lines(rng: Random, records: list[dict]) -> list[dict]:
    header = (
        "transactionId,accountId,customerId,transactionType,amount,timestamp,location"
    )
    files = {
        name: [header] for name in ("a.csv", "B 1%.csv", "_ü/c.csv", "headers only.csv")
    }
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        export_record = record | ({"amount": 9.5} if rng.random() < 0.1 else {})
        writer = csv.writer(buffer, quoting=quoting, lineterminator="")
        writer.writerow(map(export_record.get, EXPORT_COLUMNS))
        line = buffer.getvalue()
        malformed_lines = [
            "",
            header,
            f"{line},extra",
            f"{line},",
            line.partition(",")[2],
        ]
        files[rng.choice(list(files)[:-1])].append(
            rng.choice([*[line] * 50, *malformed_lines])
        )
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_pending_alert(rng: Random, put_no: int) -> dict:
    values_by_column = {
        "batch_id": [0, 9, 10, 70_000],
        "reason": [*_REASONS, "OTHER_RULE"],
        "account_id": [POOLED_ACCOUNT, "A1", "A_2", "UNKNOWN", "zz", "😀", None],
        "window_start": [datetime(2025, 1, 31, 23, 55), None],
        "txn_time": ["2025-01-31T23:59:59", None],
        "transaction_id": ["T1", None],
        "amount": [61_500.0, 2e23, None, *_EDGE_CASE_AMOUNTS],
        "withdrawal_count": [4, None],
        "total_amount": [0.1 + 0.2, 1e7, 9_999_999.0, None],
        "cities": [["b", None, "a,c"], [], None],
        "failed_pin_attempts": [5, None],
    }
    return {"put_no": put_no} | {
        name: rng.choice(values) for name, values in values_by_column.items()
    }


def _make_cells(rng: Random) -> list[dict]:
    values_by_column = {
        "transaction:accountId": [
            POOLED_ACCOUNT,
            POOLED_ACCOUNT,
            "A_2",
            "A12",
            "UNKNOWN",
        ],
        "fraud:reason": [*_REASONS, "OTHER_RULE"],
        "transaction:timestamp": [
            "2025-01-31 23:55:00.0",
            "2025-01-31T23:59:59",
            "UNKNOWN",
        ],
        "fraud:batchId": ["9", "10", "010", "x", "9" * 19],
        "fraud:detectedAt": [
            "2025-01-31T23:59:59.999Z",
            "2025-02-01T00:00:00Z",
            "2025-01-20",
            "?",
        ],
        "transaction:amount": ["61500.0", "1.25E7", "NaN", "", "1,5"],
        "fraud:withdrawalCount": ["4", "-4", ""],
        "fraud:cities": ["a,b", ""],
        "fraud:amount": ["misplaced"],
    }
    cells = {}
    for _ in range(150):
        values = {
            name: rng.choice(choices) for name, choices in values_by_column.items()
        }
        row_key = "_".join(list(values.values())[:4]) + rng.choice([*[""] * 9, "!"])
        cells |= {
            (row_key, name): value
            for name, value in values.items()
            if rng.random() < 0.9
        }
    return [
        dict(
            zip(("cell_family", "cell_qualifier"), name.split(":")),
            row_key=key,
            cell_value=value,
        )
        for (key, name), value in cells.items()
    ]
