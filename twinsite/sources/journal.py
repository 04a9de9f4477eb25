"""Persist the task states of daily runs across process restarts."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinsite.sources.tables import RUN_LEDGER_SCHEMA
from twinsite.storage import CommitLog, StoragePath


class RunJournal:
    """Event log for one job and logical date. Creating an instance starts the run's next attempt."""

    def __init__(
        self, spark: SparkSession, folder: str, job_id: int, logical_date: date
    ) -> None:
        job_path = StoragePath(spark, folder) / f"job-{job_id}"
        self._log = CommitLog(job_path / logical_date.isoformat())
        # Claims are not events; the underscore prefix makes Spark skip them when reading the ledger.
        self._claims = CommitLog(job_path / "_claims")
        self._events = self._log.records()
        attempt = 1 + max((event["attempt"] for event in self._events), default=0)
        self._run = {
            "job_id": job_id,
            "logical_date": logical_date.isoformat(),
            "attempt": attempt,
        }

    def latest(self, task: str) -> dict[str, Any]:
        """Return the task's latest event, including any recorded details, or an empty dict if there is none."""
        return next(
            (event for event in reversed(self._events) if event["task"] == task), {}
        )

    def state(self, task: str) -> str | None:
        return self.latest(task).get("state")

    def seconds_running(self, task: str) -> float:
        """Return how many seconds the task has been running, even across restarts, or 0 if it is not running."""
        if self.state(task) != "running":
            return 0
        return (
            _now() - datetime.fromisoformat(self.latest(task)["ts"])
        ).total_seconds()

    def record(self, task: str, state: str | None, **details: Any) -> None:
        """Persist a state transition. A state of None clears the task so that the next attempt reruns it."""
        now = _now().isoformat()
        event = {
            "event_id": time.time_ns(),
            **self._run,
            "task": task,
            "state": state,
            "ts": now,
            **details,
        }
        self._log.append(event)
        self._events.append(event)

    def claim_target(self) -> None:
        """Claim the job's target before writing, marking any other logical date's output as superseded."""
        self._claims.last()
        self._claims.append(self._run)

    def target_holder(self) -> date | None:
        """Return the logical date of the run that last claimed the job's target, or None if it is unclaimed."""
        claim = self._claims.last()
        return date.fromisoformat(claim["logical_date"]) if claim else None


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read all events under a journal directory as a run ledger for use in run reports."""
    return spark.read.json(folder, schema=RUN_LEDGER_SCHEMA, recursiveFileLookup=True)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
