"""Test the command-line interface."""

from datetime import datetime

import pytest

from tellerwatch.cli import build_parser, main
from tellerwatch.plans.catalog import JOBS
from tests.making import transaction, write_tables


def test_help_lists_and_describes_every_job(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in help_text and "--save" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    expiry_args = parse(["expire_alert_store", "in", "2025-01-02"])
    assert expiry_args.cutoff == datetime(2025, 1, 2)
    assert parse(
        ["lateness_allowance_sweep", "in", "--allowances", "1", "2"]
    ).allowances == [1, 2]
    assert parse(["write_alert_cells", "in"]).clock is None
    assert parse(["multiple_cities", "in", "--estimate-cities"]).estimate_cities is True


def test_backfill_accepts_paths_thresholds_and_window_duration(
    spark, tmp_path, output, capsys
):
    data_dir = write_tables(
        tmp_path / "data", bank_transactions=[transaction(0), transaction(400)]
    )
    rule_args = ["--max-withdrawals", "1", "--window-seconds", "600"]
    main(["backfill_alerts", data_dir, "--output", output, *rule_args])
    assert "MULTIPLE_WITHDRAWALS" in capsys.readouterr().out
    partition_path = (
        f"{output}/version=1/reason=MULTIPLE_WITHDRAWALS/alert_date=2025-03-03"
    )
    assert spark.read.parquet(partition_path).first().withdrawal_count == 2


def test_save_option_writes_result_as_parquet(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", bank_transactions=[transaction()])
    main(["high_value_withdrawals", data_dir, "--max-amount", "99.5", "--save", output])
    assert spark.read.parquet(output).count() == 1
