from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.support import (
    NAN,
    to_multiset,
    booking,
    snapshot_file_stats,
    frame,
    session_settings,
    write_test_dataset,
    make_transactions_df,
)
from twinsite.errors import UnreadableDataset, ValidationFailed, WriteRefused
from twinsite.jobs.guard import SyncPlan, plan_sync
from twinsite.jobs.sync import (
    DatasetPair,
    sync_between_sites,
    sync_dataset,
    sync_datasets,
)
from twinsite.operators.fingerprints import compute_fingerprint
from twinsite.sources.datasets import (
    read_dataset,
    verify_dataset,
    write_dataset,
    write_verified,
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_test_dataset(
        make_transactions_df(spark, [booking(1), booking(1), booking(2, NAN)]),
        tmp_path / "bank/source",
    )


def test_sync_preserves_all_sample_tables(spark, small_tables, tmp_path):
    files = sorted(Path(small_tables).glob("*.parquet"))
    report = sync_datasets(
        spark,
        [
            DatasetPair(file.stem, str(file), str(tmp_path / file.stem))
            for file in files
        ],
    )
    originals = {file.stem: pq.read_table(file) for file in files}
    assert to_multiset(report) == to_multiset(
        (name, "copied", table.num_rows, table.num_rows, table.num_columns, True)
        for name, table in originals.items()
    )
    for name, original in originals.items():
        assert to_multiset(pq.read_table(tmp_path / name).to_pylist()) == to_multiset(
            original.to_pylist()
        )


def test_sync_replaces_entire_target_despite_dynamic_partition_overwrite(
    spark, source, tmp_path
):
    target = write_test_dataset(
        frame(spark, "k int, other int", [(1, 1)]),
        tmp_path / "far/bank/source",
        partitionBy="k",
    )
    stats_before = snapshot_file_stats(source)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        report = sync_between_sites(
            spark,
            str(tmp_path),
            f"file:{tmp_path}/far/",
            "/bank/",
            "source",
            strict=True,
        )
    assert (report.action, report.row_count) == ("overwrite", 3)
    assert to_multiset(read_dataset(spark, target)) == to_multiset(
        read_dataset(spark, source)
    )
    assert snapshot_file_stats(source) == stats_before


def test_preview_shows_five_rows_without_truncation(spark, tmp_path):
    write_test_dataset(
        frame(spark, "text string, nothing int", [("x" * 5000, None)] * 9),
        tmp_path / "near/data",
    )
    report = sync_between_sites(
        spark, str(tmp_path / "near"), str(tmp_path / "far"), "/", "data"
    )
    assert (
        list(map(json.loads, report.preview))
        == [{"text": "x" * 5000, "nothing": None}] * 5
    )


@pytest.mark.parametrize(
    ("source_path", "target_path", "status", "cause"),
    [
        ("{root}/absent", "{root}/target", "missing", "missing_source"),
        ("{root}/hollow", "{root}/target", "empty", "empty_source"),
        ("{root}/bank/source", "{root}/bank/source", "present", "same_path"),
        ("{root}/bank/source", "file:{root}//bank//source/", "present", "same_path"),
        (
            "file://{root}/bank/source",
            "{root}/elsewhere/../bank/./source",
            "present",
            "same_path",
        ),
        ("{root}/bank/source", "{root}/link/source", "present", "same_path"),
        (
            "{root}/bank/source",
            "{root}/link/source/new/copy",
            "present",
            "target_inside_source",
        ),
        ("{root}/bank/source", "{root}/bank", "present", "source_inside_target"),
        ("{root}/bank/source*", "{root}/target", None, "pattern"),
        ("{root}/bank/source", "{root}/target[1]", "present", "pattern"),
        ("{root}/bank/source", " ", "present", "missing_setting"),
    ],
)
@pytest.mark.usefixtures("source")
def test_refused_sync_reports_cause_and_leaves_files_unchanged(
    spark, tmp_path, source_path, target_path, status, cause
):
    (tmp_path / "link").symlink_to(tmp_path / "bank")
    (tmp_path / "hollow/_temporary").mkdir(parents=True)
    (tmp_path / "hollow/_temporary/part-0.parquet").touch()
    (tmp_path / "hollow/_SUCCESS").touch()
    paths = [path.format(root=tmp_path) for path in (source_path, target_path)]
    stats_before = snapshot_file_stats(tmp_path)
    assert plan_sync(spark, *paths) == SyncPlan(status, "refused", cause)
    with pytest.raises(WriteRefused, match=cause):
        sync_dataset(spark, *paths)
    assert snapshot_file_stats(tmp_path) == stats_before


def test_rejects_partially_committed_source(spark, source, tmp_path):
    Path(source, "_SUCCESS").unlink()
    assert plan_sync(spark, source, str(tmp_path / "target")) == SyncPlan(
        "present", "new"
    )
    Path(source, "_temporary").mkdir()
    assert plan_sync(spark, source, str(tmp_path / "target")) == SyncPlan(
        "present", "refused", "unfinished_source"
    )


def test_dry_run_accepts_sibling_with_shared_prefix_and_rejects_root(spark, source):
    assert plan_sync(spark, source, f"{source}_copy") == SyncPlan("present", "new")
    assert plan_sync(spark, source, "file:///").cause == "root_path"


def test_sync_preserves_schema_of_empty_dataset(spark, tmp_path):
    empty_df = make_transactions_df(spark, [])
    report = sync_dataset(
        spark,
        write_test_dataset(empty_df, tmp_path / "source"),
        str(tmp_path / "target"),
    )
    assert report.row_count == 0
    assert read_dataset(spark, report.target).dtypes == empty_df.dtypes


@pytest.mark.parametrize(
    "codes",
    [["007", "7", "1.50", None], [None], ["2025-06-01"], ["a/b=c", "x y%20", "*"]],
)
def test_sync_preserves_string_partition_values_and_layout(spark, tmp_path, codes):
    df = frame(
        spark,
        "n int, code string, `sub code` string",
        [(n, code, "01") for n, code in enumerate(codes)],
    )
    source = write_test_dataset(
        df, tmp_path / "source", partitionBy=["code", "sub code"]
    )
    target = sync_dataset(spark, source, str(tmp_path / "target")).target
    assert to_multiset(read_dataset(spark, target)) == to_multiset(df)
    source_partitions, target_partitions = (
        {path.relative_to(root) for path in Path(root).glob("*=*/*=*")}
        for root in (source, target)
    )
    assert source_partitions == target_partitions


def test_sync_merges_schemas_and_includes_non_partition_subdirectories(spark, tmp_path):
    source = write_test_dataset(frame(spark, "a int", [(1,)]), tmp_path / "source")
    write_test_dataset(
        frame(spark, "b int, a int", [(3, 2)]), tmp_path / "source/later"
    )
    target = sync_dataset(spark, source, str(tmp_path / "target")).target
    assert to_multiset(spark.read.parquet(target).select("a", "b")) == to_multiset(
        [(1, None), (2, 3)]
    )
    assert all(
        set(pq.read_schema(file).names) == {"a", "b"}
        for file in Path(target).glob("*.parquet")
    )


def test_rejects_mixed_partitioned_and_unpartitioned_layout(spark, source, tmp_path):
    write_test_dataset(make_transactions_df(spark, [booking(3)]), Path(source, "day=1"))
    with pytest.raises(UnreadableDataset, match="mixes column subfolders"):
        sync_dataset(spark, source, str(tmp_path / "target"))


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.distinct(), "2 rows instead of 3"),
        (lambda df: df.fillna(0.0), "other values"),
        (lambda df: df.withColumn("amount", df.amount.cast("float")), "columns amount"),
    ],
)
def test_verify_dataset_detects_count_value_and_schema_mismatches(
    spark, source, tmp_path, damage, complaint
):
    df = read_dataset(spark, source)
    target = str(tmp_path / "target")
    fingerprint = write_dataset(df, target)
    write_dataset(damage(df), target)
    with pytest.raises(ValidationFailed, match=complaint):
        verify_dataset(spark, target, df.schema, fingerprint)


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2)
    target = str(tmp_path / "target")
    assert write_verified(
        df.mapInArrow(fail_first_attempt, df.schema), target
    ) == compute_fingerprint(df)


def test_sync_datasets_continues_after_failure(spark, source, tmp_path):
    # Deliberately corrupt test data.
    (tmp_path / "corrupt.parquet").write_text("not Parquet")
    old_replica = write_test_dataset(
        make_transactions_df(spark, [booking(9)]), tmp_path / "old"
    )
    stats_before = snapshot_file_stats(old_replica)
    pairs = [
        DatasetPair("absent", f"{tmp_path}/absent", f"{tmp_path}/a"),
        DatasetPair("corrupt", f"{tmp_path}/corrupt.parquet", old_replica),
        DatasetPair("outer", source, f"{tmp_path}/b"),
        DatasetPair("inner", source, f"{tmp_path}/b/inner"),
        DatasetPair("sound", source, f"{tmp_path}/c"),
    ]
    statuses = [row.status for row in sync_datasets(spark, pairs).collect()]
    assert statuses == [
        "missing_source",
        "failed",
        "conflicting_target",
        "conflicting_target",
        "copied",
    ]
    assert not (tmp_path / "a").exists() and not (tmp_path / "b").exists()
    assert snapshot_file_stats(old_replica) == stats_before


def test_rejects_target_containing_source_of_another_pair(spark, source, tmp_path):
    other_source = write_test_dataset(
        make_transactions_df(spark, [booking(9)]), tmp_path / "other"
    )
    pairs = [
        DatasetPair("onto a source", other_source, f"{tmp_path}/bank"),
        DatasetPair("onto itself", f"{tmp_path}/self", f"{tmp_path}/self"),
        DatasetPair("sound", source, f"{tmp_path}/bank_copy"),
    ]
    statuses = [row.status for row in sync_datasets(spark, pairs).collect()]
    assert statuses == ["conflicting_target", "same_path", "copied"]
