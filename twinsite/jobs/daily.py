"""The daily pipeline: ingest, validate, gate, sync, validate.

The pipeline is idempotent, so any scheduler can safely retry it. Task state is persisted per logical date
and successful tasks are skipped, so a rerun resumes at the first unfinished task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinsite.errors import UnreadableDataset, ValidationFailed, WriteRefused
from twinsite.functions.states import GATE_DECISIONS, GATE_TIMEOUT_SECONDS
from twinsite.jobs.guard import check_no_overlap, check_write
from twinsite.jobs.sync import show_rows
from twinsite.operators.compare import find_mismatched_columns
from twinsite.operators.fingerprints import Fingerprint
from twinsite.sources.datasets import (
    is_write_complete,
    read_dataset,
    verify_dataset,
    write_dataset,
)
from twinsite.sources.journal import RunJournal
from twinsite.sources.tables import TRANSACTIONS_SCHEMA
from twinsite.sources.versions import VersionedDataset, current_path, is_versioned
from twinsite.storage import run_scope

_log = logging.getLogger(__name__)

AcceptanceTest = Callable[[DataFrame], bool]


@dataclass(frozen=True)
class DayReport:
    """Pipeline status for a logical date. ``target_action`` is ``none`` until data has been copied for that date.

    The counts are the validated row counts read back at each site. ``refusal`` is the reason the input was
    rejected: ``wrong_schema`` or ``empty``. ``preview`` holds sample rows from the sync source as JSON.
    """

    logical_date: date
    ingest_state: str | None
    decision: str
    target_action: str
    ingest_count: int | None = None
    sync_count: int | None = None
    refusal: str | None = None
    preview: list[str] | None = field(default=None, compare=False)


@dataclass(frozen=True)
class DailyPipeline:
    """Ingests one primary dataset and syncs its replica, persisting task state under ``journal``.

    The input must match the ``columns`` schema and be non-empty unless ``allow_empty`` is set. With ``staged``
    the replica is versioned, so the previous copy stays readable until the next one is validated.
    """

    spark: SparkSession
    primary: str
    replica: str
    journal: str
    ingest_job_id: int = 1
    sync_job_id: int = 2
    gate_timeout_seconds: float = GATE_TIMEOUT_SECONDS
    columns: str = TRANSACTIONS_SCHEMA
    allow_empty: bool = False
    staged: bool = False

    @run_scope()
    def __post_init__(self) -> None:
        check_no_overlap(self.spark, self.replica, self.primary, self.journal)
        check_no_overlap(self.spark, self.primary, self.journal)

    def run(
        self,
        logical_date: date,
        df: DataFrame | None,
        accept: AcceptanceTest | None = None,
    ) -> DayReport:
        """Run the unfinished tasks for a logical date."""
        self.ingest(logical_date, df, accept)
        return self.sync(logical_date)

    @run_scope()
    def ingest(
        self,
        logical_date: date,
        df: DataFrame | None,
        accept: AcceptanceTest | None = None,
    ) -> str:
        """Overwrite the primary dataset with the day's rows, and return ``success``, ``skipped`` or ``failed``.

        The ingest is skipped if there is no input. Rejected input fails it before the primary is modified.
        ``accept`` is an optional additional check on the written dataset.
        """
        journal = self._open(self.ingest_job_id, logical_date)
        if df is None:
            if journal.state("validate") is None:
                journal.record("validate", "skipped")
            return journal.state("validate")
        if journal.state("write") != "success" and (reason := self._refusal(df)):
            _log.error("The delivery of %s is refused: %s", logical_date, reason)
            for task in ("preflight", "validate"):
                journal.record(
                    task,
                    "failed",
                    message=f"the delivery is refused: {reason}",
                    refusal=reason,
                )
            return "failed"
        _run_preflight(journal, lambda: self._check_ingest(df))
        _run_task(journal, "write", lambda: self._write_primary(journal, df))
        try:
            self._validate(journal, self.primary, journal.latest("write"), accept)
        except ValidationFailed as error:
            _log.error(
                "The ingest of %s failed its validation: %s", logical_date, error
            )
        return journal.state("validate")

    @run_scope()
    def sync(self, logical_date: date) -> DayReport:
        """Overwrite the replica with the primary dataset, if and only if that date's ingest was validated.

        While the ingest is pending, the decision is ``wait`` and the caller should retry. It becomes
        ``fail`` after ``gate_timeout_seconds`` of waiting.
        """
        ingest_journal = self._open(self.ingest_job_id, logical_date)
        sync_journal = self._open(self.sync_job_id, logical_date)
        ingest_state = ingest_journal.state("validate")
        decision = GATE_DECISIONS.get(ingest_state, "wait")
        if (
            decision == "wait"
            and sync_journal.seconds_running("wait_upstream")
            >= self.gate_timeout_seconds
        ):
            decision = "fail"
        if decision != "proceed":
            wait_state = "failed" if decision == "fail" else "running"
            if sync_journal.state("wait_upstream") != wait_state:
                sync_journal.record(
                    "wait_upstream",
                    wait_state,
                    message=f"the ingest is {ingest_state or 'unfinished'}",
                )
            reason = ingest_journal.latest("validate").get("refusal")
            return DayReport(
                logical_date, ingest_state, decision, "none", refusal=reason
            )

        _run_task(sync_journal, "wait_upstream", dict)
        _run_preflight(
            sync_journal, lambda: self._check_sync(ingest_journal, logical_date)
        )
        _run_task(
            sync_journal, "write", lambda: {"record_count": self.copy().row_count}
        )
        self._validate(
            sync_journal,
            current_path(self.spark, self.replica),
            ingest_journal.latest("write"),
        )
        counts = (
            journal.latest("validate").get("record_count")
            for journal in (ingest_journal, sync_journal)
        )
        action, preview = map(
            sync_journal.latest("preflight").get, ("action", "preview")
        )
        return DayReport(
            logical_date, ingest_state, decision, action, *counts, preview=preview
        )

    def copy(self) -> Fingerprint:
        """Copy the primary dataset to the replica. Override this to use a different transfer mechanism."""
        df = read_dataset(self.spark, self.primary)
        if self.staged or is_versioned(self.spark, self.replica):
            return VersionedDataset(self.spark, self.replica).write(df).content
        return write_dataset(df, self.replica)

    def read_replica(self) -> DataFrame:
        """Read the replica; fail if its last write is incomplete."""
        path = current_path(self.spark, self.replica)
        if not is_write_complete(self.spark, path):
            raise UnreadableDataset(f"{self.replica} holds no finished copy")
        return read_dataset(self.spark, path)

    def _open(self, job_id: int, logical_date: date) -> RunJournal:
        return RunJournal(self.spark, self.journal, job_id, logical_date)

    def _refusal(self, df: DataFrame) -> str | None:
        if find_mismatched_columns(StructType.fromDDL(self.columns), df.schema):
            return "wrong_schema"
        return "empty" if not self.allow_empty and df.isEmpty() else None

    def _check_ingest(self, df: DataFrame) -> dict[str, Any]:
        one_file_per_folder = {
            file.rpartition("/")[0]: file for file in df.inputFiles()
        }
        check_no_overlap(self.spark, self.primary, *one_file_per_folder.values())
        return {"action": str(check_write(self.spark, self.primary))}

    def _write_primary(self, journal: RunJournal, df: DataFrame) -> dict[str, Any]:
        journal.claim_target()
        count, fingerprint = write_dataset(df, self.primary)
        return {
            "record_count": count,
            "fingerprint": fingerprint,
            "schema": df.schema.jsonValue(),
        }

    def _check_sync(
        self, ingest_journal: RunJournal, logical_date: date
    ) -> dict[str, Any]:
        if (last_ingest_date := ingest_journal.target_holder()) != logical_date:
            raise WriteRefused(
                "superseded",
                f"the ingest of {last_ingest_date} has since replaced {self.primary}",
            )
        action = check_write(self.spark, self.replica, self.primary)
        return {
            "action": str(action),
            "preview": show_rows(read_dataset(self.spark, self.primary)),
        }

    def _validate(
        self,
        journal: RunJournal,
        path: str,
        write_details: dict[str, Any],
        accept: AcceptanceTest | None = None,
    ) -> None:
        """Validate a dataset against what the ingest wrote. On failure, reset the write task so a retry reruns it."""

        def validate() -> dict[str, Any]:
            expected = Fingerprint(
                write_details["record_count"], write_details["fingerprint"]
            )
            verify_dataset(
                self.spark, path, StructType.fromJson(write_details["schema"]), expected
            )
            if accept and not accept(read_dataset(self.spark, path)):
                raise ValidationFailed(f"{path} did not pass its acceptance test")
            return {"record_count": expected.row_count}

        try:
            _run_task(journal, "validate", validate)
        except Exception:
            journal.record("write", None)
            raise


def _run_preflight(journal: RunJournal, check: Callable[[], dict[str, Any]]) -> None:
    """Run the preflight check before every write attempt, since a result from an earlier attempt may be stale."""
    if journal.state("write") != "success" and journal.state("preflight") == "success":
        journal.record("preflight", None)
    _run_task(journal, "preflight", check)


def _run_task(
    journal: RunJournal, task: str, task_fn: Callable[[], dict[str, Any]]
) -> None:
    """Run a task unless it has already succeeded, and record its state and returned details in the journal."""
    if journal.state(task) == "success":
        return
    journal.record(task, "running")
    try:
        details = task_fn()
    except Exception as error:
        journal.record(task, "failed", message=str(error))
        raise
    journal.record(task, "success", **details)
