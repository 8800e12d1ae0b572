"""Ingestion of branch CSV exports. All test lines, valid and malformed, are synthetic."""

import os
from pathlib import Path

import pytest

from tellerwatch.plans.archive.jobs import merge_csv_corrections
from tellerwatch.plans.ingest.export_folders import (
    load_export_folder,
    watch_export_folder,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import timestamp_at, write_tables

HEADER = "transactionId,accountId,customerId,transactionType,amount,timestamp,location"


def make_csv_line(
    transaction_id="T", amount="100", time="2025-03-03T10:00:00", city="Alder"
):
    return f"{transaction_id},A,C,WITHDRAWAL,{amount},{time},{city}"


def write_export(folder, file_name, lines):
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text("\n".join([HEADER, *lines]), "utf-8")
    return str(folder)


def test_load_keeps_only_valid_lines_and_is_idempotent(spark, tmp_path, output):
    valid_lines = [
        make_csv_line("T1", "-1.5"),
        make_csv_line("T2", '"7"', city='"Oak, ""Upper"""'),
        make_csv_line("T3", city=" x "),
    ]
    valid_lines.append(make_csv_line("T4", city='"""a\0b\\"""'))
    malformed_lines = [
        "",
        HEADER,
        make_csv_line() + ",extra",
        make_csv_line() + ",",
        make_csv_line(city=""),
        make_csv_line(city='""'),
        "T,A",
    ]
    malformed_lines += [
        make_csv_line(time="never"),
        *(make_csv_line(amount=amount) for amount in ("NaN", "1e5", '"1,000"', " 1")),
    ]
    folder = write_export(
        tmp_path / "exports", "day.csv", valid_lines + malformed_lines
    )
    for _ in range(2):
        loaded_df = load_export_folder(spark, folder, output=output)
        assert collect_sorted_rows(
            loaded_df.select("transaction_id", "file_name", "city", "amount")
        ) == [
            ("T1", "day.csv", "Alder", -1.5),
            ("T2", "day.csv", 'Oak, "Upper"', 7.0),
            ("T3", "day.csv", " x ", 100.0),
            ("T4", "day.csv", '"a\0b\\"', 100.0),
        ]
    assert set(collect_sorted_rows(loaded_df.select("pin_status", "event_time"))) == {
        ("SUCCESS", timestamp_at(0))
    }


def test_burst_across_files_counts_each_file_once(spark, tmp_path, output):
    exports_dir = tmp_path / "exports"
    folder = write_export(
        exports_dir, "first.csv", [make_csv_line(), make_csv_line(amount="60000")]
    )
    high_value_alert = ("A", "HIGH_VALUE_WITHDRAWAL", timestamp_at(0), 60_000.0)
    assert collect_sorted_rows(watch_export_folder(spark, folder, output=output)) == [
        high_value_alert
    ]

    write_export(exports_dir, "old.csv", [make_csv_line(), make_csv_line()])
    os.utime(exports_dir / "old.csv", (1e9, 1e9))
    for _ in range(2):
        alerts_df = watch_export_folder(spark, folder, output=output)
        assert collect_sorted_rows(alerts_df) == [
            high_value_alert,
            ("A", "MULTIPLE_WITHDRAWALS", timestamp_at(0), 4.0),
        ]


def test_incremental_and_bulk_loads_of_same_day_files_produce_same_alerts(
    spark, tmp_path, output
):
    lines_by_file = {
        "north.csv": [
            make_csv_line(time="2025-03-03T23:00:00"),
            make_csv_line(time="2031-01-01"),
        ],
        "south.csv": [make_csv_line(time="2025-03-03T23:30:00"), make_csv_line()],
        "west.csv": [make_csv_line()] * 3,
    }
    for file_name, lines in lines_by_file.items():
        folder = write_export(tmp_path / "exports", file_name, lines)
        incremental_df = watch_export_folder(spark, folder, output=output)
    expected = [("A", "MULTIPLE_WITHDRAWALS", timestamp_at(0), 4.0)]
    assert (
        collect_sorted_rows(incremental_df)
        == collect_sorted_rows(watch_export_folder(spark, folder))
        == expected
    )


def test_line_with_excessive_field_count_is_dropped_as_malformed(spark, tmp_path):
    commas = "," * 25_000
    lines = [
        make_csv_line() + commas,
        "x," * 25_000,
        make_csv_line(amount="60000", city=f'"{commas}"'),
    ]
    folder = write_export(tmp_path / "exports", "day.csv", lines)
    assert load_export_folder(spark, folder).count() == 1
    assert watch_export_folder(spark, folder).count() == 1
    rows = [
        {"file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 2)
    ]
    input_dir = write_tables(tmp_path / "data", csv_lines=rows)
    assert merge_csv_corrections(spark, input_dir).count() == 1


@pytest.fixture
def sample_exports(sample_dir, tmp_path) -> str:
    query = "SELECT list(line_text ORDER BY line_no) FROM csv_lines GROUP BY file_name"
    for file_index, (lines,) in enumerate(select(sample_dir, query)):
        write_export(tmp_path / "exports", f"{file_index}.csv", lines[1:])
    return str(Path(tmp_path, "exports"))


def test_sample_exports_produce_expected_rows_and_alerts(
    spark, sample_dir, sample_exports
):
    loaded_df = load_export_folder(spark, sample_exports).drop("file_path", "file_name")
    expected = select(
        sample_dir, "SELECT * EXCLUDE (file_name, line_no) FROM export_rows"
    )
    assert_same_rows(collect_sorted_rows(loaded_df), expected)

    bursts_df = watch_export_folder(spark, sample_exports).filter(
        "reason = 'MULTIPLE_WITHDRAWALS'"
    )
    expected = select(
        sample_dir,
        """SELECT account_id, time_bucket(INTERVAL 5 MINUTE, event_time), count(*)::DOUBLE AS size
        FROM export_rows WHERE upper(transaction_type) = 'WITHDRAWAL'
        GROUP BY ALL HAVING size > 3""",
    )
    assert expected
    assert_same_rows(collect_sorted_rows(bursts_df.drop("reason")), expected)
