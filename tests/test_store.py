"""Test that cell store and archive maintenance is idempotent and lookups match a sorted scan."""

from bisect import bisect_left
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path
from random import Random
from unittest import mock

import pytest

from tellerwatch.plans.archive.jobs import merge_csv_corrections
from tellerwatch.plans.examples import jobs as examples
from tellerwatch.plans.store import jobs
from tellerwatch.sources.ranges import RangeTable
from tellerwatch.sources.tables import SnapshotTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    select,
)
from tests.making import write_tables


def test_cells_are_written_in_key_order(spark, sample_dir, output):
    jobs.write_alert_cells(spark, sample_dir, output=output)
    keys = select(sample_dir, f"SELECT row_key FROM '{output}/version=1/*.parquet'")
    assert keys == sorted(keys)


def test_writes_no_files_when_there_are_no_alerts(spark, empty_dir, output):
    assert jobs.write_alert_cells(spark, empty_dir, output=output).count() == 0
    assert list(Path(output).rglob("*")) == []


@pytest.mark.parametrize(
    "job, outcomes",
    [
        (examples.upsert_alert_store, {"KEPT", "REPLACED"}),
        (merge_csv_corrections, {"KEPT"}),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, output, job, outcomes):
    first_run_rows = collect_sorted_rows(
        job(spark, awkward_dir, output=output).drop("outcome")
    )
    second_run_df = job(spark, awkward_dir, output=output)
    assert_same_rows(collect_sorted_rows(second_run_df.drop("outcome")), first_run_rows)
    assert {row.outcome for row in second_run_df.collect()} == outcomes


def test_compaction_retains_complete_alerts_and_is_idempotent(
    spark, awkward_dir, output
):
    first_run_df = jobs.compact_alert_versions(spark, awkward_dir, output=output)
    second_run_df = jobs.compact_alert_versions(spark, awkward_dir, output=output)
    retained_keys = {row.row_key for row in first_run_df.collect()}
    assert set(collect_sorted_rows(second_run_df.select("row_key", "versions"))) == {
        (key, 1) for key in retained_keys
    }
    expected_cells = [
        cell
        for cell in select(awkward_dir, "FROM alert_cells")
        if cell[0] in retained_keys
    ]
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(f"{output}/version=2")), expected_cells
    )


def test_expiry_recovers_from_failure_between_writes(spark, awkward_dir, output):
    with mock.patch.object(
        SnapshotTable, "replace", side_effect=OSError
    ), pytest.raises(OSError):
        examples.expire_alert_store(spark, awkward_dir, output=output)
    for _ in range(2):
        counts_df = examples.expire_alert_store(spark, awkward_dir, output=output)
        assert_matches_sql(counts_df, examples.expire_alert_store, awkward_dir)


def test_expiry_with_later_cutoff_appends_to_archive(spark, awkward_dir, output):
    jobs.expire_alert_store(
        spark, awkward_dir, output=output, cutoff=datetime(2025, 1, 25)
    )
    counts_df = examples.expire_alert_store(spark, awkward_dir, output=output)
    assert_matches_sql(counts_df, examples.expire_alert_store, awkward_dir)


@pytest.mark.parametrize(
    "count, limit", [(0, 3), (5, 2), (5, 300), (300, 3), (1_000, 1), (5_000, 1)]
)
def test_range_lookup_uses_start_key_as_lower_bound(spark, awkward_dir, count, limit):
    keys = sorted(
        key
        for (key,) in select(awkward_dir, "SELECT DISTINCT row_key FROM alert_cells")
    )
    rng = Random(count)
    random_keys = (
        f"{rng.choice(keys)[: rng.randrange(40)]}{suffix}" for suffix in range(count)
    )
    start_keys = ["", "A12_N", keys[7], keys[-1], "zzz", *random_keys][:count]
    expected = {
        (start_key, hit_no, key)
        for start_key in start_keys
        for hit_no, key in enumerate(keys[bisect_left(keys, start_key) :][:limit], 1)
    }
    hits_df = jobs.alert_range_lookup(
        spark, awkward_dir, start_keys=start_keys, limit=limit
    )
    assert (
        set(collect_sorted_rows(hits_df.select("start_key", "hit_no", "row_key")))
        == expected
    )


def test_range_lookup_with_few_keys_pushes_down_filters(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 5_000)
    assert (
        get_physical_plan(examples.alert_range_lookup(session, sample_dir)).count(
            "LessThanOrEqual("
        )
        == 4
    )


def test_detection_timestamp_defaults_to_current_time(spark, awkward_dir):
    start_time = datetime.now(UTC)
    cells_df = jobs.write_alert_cells(spark, awkward_dir)
    timestamp_cell = cells_df.filter("cell_qualifier = 'detectedAt'").first()
    assert (
        start_time
        <= datetime.fromisoformat(timestamp_cell.cell_value)
        <= datetime.now(UTC)
    )


def test_upsert_rewrites_only_affected_key_ranges(spark, sample_dir, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    initial_cell_count = examples.upsert_alert_store(
        session, sample_dir, output=output
    ).count()
    initial_files = set(spark.read.parquet(output).inputFiles())

    puts = [
        {"put_no": 1, "batch_id": 1, "reason": "R", "account_id": account}
        for account in "!~"
    ]
    updates_dir = write_tables(tmp_path / "more", pending_alerts=puts)
    with mock.patch.object(RangeTable, "_commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        jobs.upsert_alert_store(spark, updates_dir, output=output)
    result_df = jobs.upsert_alert_store(spark, updates_dir, output=output)
    assert dict(result_df.groupBy("outcome").count().collect()) == {
        "KEPT": initial_cell_count,
        "ADDED": 10,
    }

    stored_df = spark.read.parquet(output)
    assert stored_df.count() == initial_cell_count + 10
    assert (len(initial_files), len(initial_files - set(stored_df.inputFiles()))) == (
        8,
        2,
    )
    file_glob = f"{output}/write=*/*/*.parquet"
    key_ranges = select(
        updates_dir,
        f"SELECT min(row_key), max(row_key) FROM '{file_glob}' GROUP BY filename",
    )
    assert all(
        previous_max < next_min
        for (_, previous_max), (next_min, _) in pairwise(sorted(key_ranges))
    )
