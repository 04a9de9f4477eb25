"""Tests that per-task memory usage does not grow with dataset size."""

from __future__ import annotations

from tests.support import to_multiset, stages_run, write_test_dataset
from twinsite.plans.reconciliation import inspection
from twinsite.plans.reconciliation.queries import compare_column_profiles
from twinsite.sources.generator import generate_transactions


def test_profiling_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inspection, "PROFILED_BYTES_PER_TASK", 1000)
    num_files = 4 * spark.sparkContext.defaultParallelism
    df = generate_transactions(spark, 100 * num_files).repartition(num_files)
    for name in ("primary_transactions", "replica_transactions"):
        write_test_dataset(df, tmp_path / f"{name}.parquet")
    conf_before = spark.conf.getAll
    with stages_run(spark) as stages:
        profiles = to_multiset(compare_column_profiles(spark, str(tmp_path)))

    assert (
        max(stage.inputRecords() / stage.numCompleteTasks() for stage in stages) <= 100
    )
    assert (
        profiles == to_multiset(inspection.profile_columns(df, df))
        and spark.conf.getAll == conf_before
    )
