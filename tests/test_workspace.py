"""Check that intermediate tables are written to the shared folder and session settings are restored."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from footfall.session import session_settings, get_shuffle_partitions
from footfall.workspace import materialize, get_shared_folder, temporary_workspace


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_workspace_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with temporary_workspace(spark):
        assert materialize(spark.range(5)).count() == 5
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert existing_df.count() == 3


def test_shuffle_partitions_use_setting_or_default_parallelism(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_shuffle_partitions(spark) == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism


def test_settings_are_restored(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "2"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
