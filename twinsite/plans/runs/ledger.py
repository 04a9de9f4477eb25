"""Run ledger views shared by several reports.

The ledger records every task state transition. Events can arrive late or more than once, so the views use
only aggregates that are unaffected by ordering and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twinsite.operators.timelines import latest_per_key

RUN_KEYS = ("job_id", "logical_date")
TASK_ATTEMPT_KEYS = (*RUN_KEYS, "task", "attempt")
EVENT_ORDER = ("ts", "event_id")

WRITE_SUCCEEDED = "task = 'write' AND state = 'success'"
VALIDATION_SUCCEEDED = "task = 'validate' AND state = 'success'"


def get_sync_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs that replicate a dataset."""
    return jobs.filter("kind = 'sync'")


def summarize_task_attempts(ledger: DataFrame) -> DataFrame:
    """Return the earliest start, latest success, latest end and ``record_count`` of each task attempt."""
    return ledger.groupBy(*TASK_ATTEMPT_KEYS).agg(
        expr("min(if(state = 'running', ts, NULL)) AS started_at"),
        expr("max(if(state = 'success', ts, NULL)) AS succeeded_at"),
        expr("max(if(state IN ('success', 'failed'), ts, NULL)) AS ended_at"),
        expr("max(record_count) AS record_count"),
    )


def get_timed_writes(ledger: DataFrame) -> DataFrame:
    """Return the write attempts, successful or failed, that have a start time and a later end time."""
    attempts = summarize_task_attempts(ledger.filter("task = 'write'"))
    return attempts.filter("started_at < ended_at").select(
        *RUN_KEYS, "attempt", "started_at", "ended_at"
    )


def get_logged_counts(ledger: DataFrame) -> DataFrame:
    """Return the ``record_count`` of the latest successful write for each run."""
    writes = ledger.filter(WRITE_SUCCEEDED).select(
        *RUN_KEYS, *EVENT_ORDER, "record_count"
    )
    return latest_per_key(writes, RUN_KEYS, EVENT_ORDER).drop(*EVENT_ORDER)
