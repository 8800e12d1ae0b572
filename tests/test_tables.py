"""Test that tables tolerate failed and repeated writes and scratch space uses shared storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tellerwatch.sources.folders import Folder, ScratchSpace, create_scratch_folder
from tellerwatch.sources.tables import BatchTable, SnapshotTable
from tests.comparing import collect_sorted_rows


def create_failing_df(spark):
    return spark.range(0, 8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7, "lost").isNull()
    )


def test_append_is_idempotent_and_skips_empty_batches(spark, output):
    table = BatchTable(Folder(spark, output), "id bigint")
    assert table.read().count() == 0
    appended_counts = [
        table.append(spark.range(size), batch_id)
        for size, batch_id in ((1, 10), (5, 10), (0, 11))
    ]
    assert appended_counts == [1, 0, 0]
    table.append(spark.range(1), 9)
    assert table.batch_ids() == [9, 10]
    assert collect_sorted_rows(table.read()) == [(0, 9), (0, 10)]


def test_failed_append_commits_no_rows_and_can_be_retried(spark, output):
    table = BatchTable(Folder(spark, output), "id bigint")
    with pytest.raises(Exception, match="lost"):
        table.append(create_failing_df(spark), 0)
    assert table.read().count() == 0
    assert table.append(spark.range(8), 0) == table.read().count() == 8


def test_failed_replace_preserves_previous_snapshot(spark, output):
    table = SnapshotTable(Folder(spark, output), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_self_overwrite_exposes_only_latest_version_and_retains_previous(spark, output):
    table = SnapshotTable(Folder(spark, output), "id bigint")
    table.replace(spark.range(1))
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(table.read(version=1)),
        collect_sorted_rows(table.read()),
    ) == ([(0,)], [(1,)])
    assert collect_sorted_rows(spark.read.parquet(output).select("id")) == [(1,)]


def test_crash_during_version_swap_loses_no_data(spark, output):
    table = SnapshotTable(Folder(spark, output), "id bigint")
    original_move_to = Folder.move_to
    table.replace(spark.range(1))

    def fail_last_move(folder, target):
        if target.path == f"{output}/version=2":
            raise OSError("staged crash")
        original_move_to(folder, target)

    with mock.patch.object(Folder, "move_to", fail_last_move), pytest.raises(OSError):
        table.replace(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.replace(spark.range(5)).count() == 5 and table.version() == 2


def test_folder_move_raises_if_target_exists(spark, output):
    existing_folder = (Folder(spark, output) / "taken").create()
    with pytest.raises(FileExistsError):
        Folder(spark, output).new_child("own").create().move_to(existing_folder)


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").touch()
    with ScratchSpace(session) as scratch:
        stored_df, total = scratch.store_measured(session.range(4), F.sum("id"))
        assert total == 6
        assert all(str(tmp_path) in file_path for file_path in stored_df.inputFiles())
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "foreign")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
