from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from twinsite.concurrency import run_concurrently
from twinsite.errors import ConcurrentChange, InvalidSetting
from twinsite.storage import ManagedFolders, CommitLog, StoragePath, run_scope
from twinsite.workspace import materialize, scratch_folder, get_checkpoint_dir


def test_release_removes_only_folders_created_by_same_instance(spark, tmp_path):
    manager, other_manager = (
        ManagedFolders(StoragePath(spark, str(tmp_path))) for _ in range(2)
    )
    owned_path = manager.make("a")
    other_path = other_manager.make("a")
    for path in (owned_path, other_path, str(tmp_path)):
        manager.release(path)
    assert list(tmp_path.iterdir()) == [Path(other_path)]


def test_commit_log_persists_records_and_rejects_stale_writer(spark, tmp_path):
    writer, stale_writer = (
        CommitLog(StoragePath(spark, str(tmp_path / "log"))) for _ in range(2)
    )
    assert stale_writer.last() is None
    for number in range(11):
        writer.append({"number": number})
    with pytest.raises(ConcurrentChange):
        stale_writer.append({"number": -1})
    assert stale_writer.records() == [{"number": number} for number in range(11)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("cache_off", ["true", "false"])
def test_run_scope_cleans_up_only_its_own_scratch_folders(spark, cache_off):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl.disable.cache", cache_off)
    try:
        unscoped_folder = Path(scratch_folder(spark, "lasting"))
        with pytest.raises(OSError, match="stopped"), run_scope():
            scoped_folders = run_concurrently(
                spark, [lambda: Path(scratch_folder(spark, "own"))] * 2
            )
            assert all(folder.is_dir() for folder in scoped_folders)
            raise OSError("stopped")
    finally:
        hadoop_conf.unset("fs.file.impl.disable.cache")
    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSetting, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
