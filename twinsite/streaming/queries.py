"""Run the streaming jobs against the tables in a data directory.

Each function replays its tables through a job in several batches, including a stop and restart,
and returns the job's output once all input has been processed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from twinsite.sources.tables import read_table, read_tables, table_path
from twinsite.streaming.feeds import StreamingJob
from twinsite.streaming.monitors import IngestTotals, ReplicationLag, UnmatchedIds
from twinsite.streaming.replay import replay
from twinsite.streaming.replication import ChangeLog, ChangeMerge, ContinuousSync
from twinsite.streaming.runs import StalledTasks, UpstreamGate
from twinsite.workspace import scratch_folder

Job = TypeVar("Job", bound=StreamingJob)


def stream_sync_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica by copying each incoming file exactly once, and validate it against the source."""
    job = _build_and_replay(spark, data_dir, ContinuousSync, "primary_transactions")
    job.validate(read_table(spark, data_dir, "primary_transactions"))
    return job.result()


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica with the change feed merged in batch by batch."""
    build_job = partial(
        ChangeMerge, replica=table_path(data_dir, "replica_transactions")
    )
    return _build_and_replay(spark, data_dir, build_job, "transaction_changes").result()


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed into a log with one row per change."""
    return _build_and_replay(spark, data_dir, ChangeLog, "transaction_changes").result()


def stream_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly control totals for incoming transactions."""
    return _build_and_replay(
        spark, data_dir, IngestTotals, "primary_transactions"
    ).result()


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change feed lag over ten-minute windows that slide every five minutes."""
    return _build_and_replay(
        spark, data_dir, ReplicationLag, "transaction_changes"
    ).result()


def stream_unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ids seen at only one of the two sites."""
    return _build_and_replay(
        spark, data_dir, UnmatchedIds, "primary_transactions", "replica_transactions"
    ).result()


def stream_upstream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each sync request, made when its upstream job's state arrived or it timed out."""
    build_job = partial(UpstreamGate, jobs=read_table(spark, data_dir, "job_configs"))
    return _build_and_replay(
        spark, data_dir, build_job, "sync_requests", "run_ledger"
    ).result(as_of=datetime.max)


def stream_stalled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task attempts that did not finish within an hour of starting."""
    return _build_and_replay(spark, data_dir, StalledTasks, "run_ledger").result()


def _build_and_replay(
    spark: SparkSession, data_dir: str, build: Callable[..., Job], *tables: str
) -> Job:
    """Build a job with a new input directory per table and a new root, and replay the tables through it."""
    inboxes = [scratch_folder(spark, table) for table in tables]
    job = build(spark, *inboxes, scratch_folder(spark, "stream"))
    replay(job, dict(zip(inboxes, read_tables(spark, data_dir, *tables))))
    return job
