"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from twinsite.operators import scans, skew
from twinsite.sources.tables import CHANGES_SCHEMA, TRANSACTIONS_SCHEMA
from twinsite.sources.tables import create_local_dataframe as frame

NAN = float("nan")
NOON = datetime(2025, 6, 12, 12)


def booking(number: int, amount: float | None = 20_000.0, day: int = 5) -> tuple:
    """Build a valid synthetic transaction row."""
    return (
        f"TXN{number:04d}",
        "ACCT00001",
        "DEPOSIT",
        amount,
        f"2025-06-{day:02d} 09:00:00",
    )


def make_transactions_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return frame(spark, TRANSACTIONS_SCHEMA, rows)


def make_change_row(
    change_id: int,
    operation: str,
    row: tuple,
    committed: float,
    received: float | None = None,
) -> tuple:
    """Build a CDC event row. ``committed`` and ``received`` are offsets in seconds from ``NOON``."""
    offsets = committed, committed + 1 if received is None else received
    return (
        change_id,
        operation,
        *row,
        *(NOON + timedelta(seconds=offset) for offset in offsets),
    )


def make_changes_df(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return frame(spark, CHANGES_SCHEMA, rows)


def write_test_dataset(df: DataFrame, path: Path, **options: Any) -> str:
    df.write.parquet(str(path), **options)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[Any]) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding floats to 12 significant digits."""
    return Counter(
        map(
            _to_hashable,
            rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
        )
    )


def _to_hashable(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return value


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {file.stem} AS FROM '{file / '*.parquet' if file.is_dir() else file}'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def snapshot_file_stats(directory: Path | str) -> dict[str, tuple[int, int]]:
    """Return each file's size and modification time, to verify that a job did not modify it."""
    files = (file for file in Path(directory).rglob("*") if file.is_file())
    return {str(file): (file.stat().st_size, file.stat().st_mtime_ns) for file in files}


def force_skew_handling(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so small inputs trigger the salting and slicing used for hot keys at scale."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(scans, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(scans, "SAMPLED_PER_CUT", 2)


def largest_partition_share(df: DataFrame) -> float:
    sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS partition")
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with Spark's metrics for each stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    last_attempts = (
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    stages.extend(stage for stage in last_attempts if stage.numCompleteTasks())
    assert stages
