from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    NAN,
    to_multiset,
    booking,
    snapshot_file_stats,
    frame,
    make_transactions_df,
)
from twinsite.errors import UnreadableDataset, ValidationFailed, WriteRefused
from twinsite.jobs.daily import DailyPipeline, DayReport
from twinsite.plans.runs.progress import find_resume_points
from twinsite.sources.datasets import read_dataset, write_dataset
from twinsite.sources.journal import RunJournal, read_journal

MONDAY = date(2025, 6, 9)
TUESDAY = date(2025, 6, 10)
OLD = [booking(1)]
NEW = [booking(2, NAN), booking(3), booking(3)]


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing ``except Exception`` handlers."""


@pytest.fixture
def chain(spark, tmp_path) -> DailyPipeline:
    return DailyPipeline(
        spark, *(str(tmp_path / name) for name in ("primary", "replica", "journal"))
    )


def test_sync_requires_successful_ingest_for_same_date(spark, chain):
    assert chain.run(MONDAY, make_transactions_df(spark, OLD)) == DayReport(
        MONDAY, "success", "proceed", "new", 1, 1
    )
    replica_stats = snapshot_file_stats(chain.replica)
    assert chain.sync(TUESDAY) == DayReport(TUESDAY, None, "wait", "none")
    assert chain.run(TUESDAY, None) == DayReport(TUESDAY, "skipped", "fail", "none")
    rejected_report = chain.run(
        TUESDAY, make_transactions_df(spark, NEW), accept=lambda df: False
    )
    assert rejected_report == DayReport(TUESDAY, "failed", "fail", "none")
    assert snapshot_file_stats(chain.replica) == replica_stats
    accepted_report = chain.run(TUESDAY, make_transactions_df(spark, NEW[1:]))
    assert accepted_report == DayReport(
        TUESDAY, "success", "proceed", "overwrite", 2, 2
    )
    assert to_multiset(map(json.loads, accepted_report.preview)) == to_multiset(NEW[1:])
    assert to_multiset(chain.read_replica()) == to_multiset(NEW[1:])


def test_invalid_batch_leaves_primary_and_replica_unchanged(spark, chain):
    chain.run(MONDAY, make_transactions_df(spark, OLD))
    stats_before = [
        snapshot_file_stats(chain.primary),
        snapshot_file_stats(chain.replica),
    ]
    valid_df = make_transactions_df(spark, NEW)
    wrong_type_df = valid_df.withColumn("amount", valid_df.amount.cast("string"))
    for batch_df, reason in [
        (spark.range(0), "wrong_schema"),
        (wrong_type_df, "wrong_schema"),
        (valid_df.limit(0), "empty"),
    ]:
        assert chain.run(TUESDAY, batch_df) == DayReport(
            TUESDAY, "failed", "fail", "none", refusal=reason
        )
    assert [
        snapshot_file_stats(chain.primary),
        snapshot_file_stats(chain.replica),
    ] == stats_before
    report = replace(chain, allow_empty=True).run(TUESDAY, valid_df.limit(0))
    assert report == DayReport(TUESDAY, "success", "proceed", "overwrite", 0, 0)


def test_sync_times_out_waiting_for_ingest_and_rerun_resets_timeout(chain):
    short_timeout_pipeline = replace(chain, gate_timeout_seconds=1e-6)
    decisions = [
        pipeline.sync(MONDAY).decision
        for pipeline in (chain, chain, short_timeout_pipeline, short_timeout_pipeline)
    ]
    assert decisions == ["wait", "wait", "fail", "wait"]


def test_rerun_of_completed_date_writes_nothing(spark, chain, tmp_path):
    report = chain.run(MONDAY, make_transactions_df(spark, OLD))
    stats_before = snapshot_file_stats(tmp_path)
    assert chain.run(MONDAY, make_transactions_df(spark, NEW)) == report
    assert snapshot_file_stats(tmp_path) == stats_before


@pytest.mark.parametrize("finished_tasks", range(7))
def test_restart_after_crash_at_any_task_produces_same_replica(
    spark, chain, monkeypatch, finished_tasks
):
    write_dataset(make_transactions_df(spark, OLD), chain.replica)
    original_record = RunJournal.record
    succeeded_tasks = []

    def record_until_crash(journal, task, state, **details):
        if state == "success":
            if len(succeeded_tasks) == finished_tasks:
                raise SimulatedCrash
            succeeded_tasks.append(task)
        original_record(journal, task, state, **details)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RunJournal, "record", record_until_crash)
        chain.run(MONDAY, make_transactions_df(spark, NEW))
    primary_stats = snapshot_file_stats(chain.primary)
    assert chain.run(MONDAY, make_transactions_df(spark, NEW)) == DayReport(
        MONDAY, "success", "proceed", "overwrite", 3, 3
    )
    assert to_multiset(chain.read_replica()) == to_multiset(NEW)
    assert (snapshot_file_stats(chain.primary) == primary_stats) is (
        "write" in succeeded_tasks
    )


def test_partial_output_is_unreadable_and_journal_records_resume_point(
    spark, chain, monkeypatch
):
    def crash_during_copy(self):
        write_dataset(make_transactions_df(spark, NEW[:1]), self.replica)
        Path(self.replica, "_SUCCESS").unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DailyPipeline, "copy", crash_during_copy)
        chain.run(MONDAY, make_transactions_df(spark, NEW))
    with pytest.raises(UnreadableDataset):
        chain.read_replica()
    jobs_df = frame(spark, "job_id bigint, kind string", [(1, "ingest"), (2, "sync")])
    resume_points_df = find_resume_points(
        read_journal(spark, chain.journal), jobs_df
    ).filter("last_event_at IS NOT NULL")
    assert to_multiset(resume_points_df.drop("last_event_at")) == to_multiset(
        [(2, MONDAY, "write", "running", 2)]
    )
    chain.sync(MONDAY)
    assert to_multiset(chain.read_replica()) == to_multiset(NEW)


def test_sync_repeats_copy_after_validation_failure(spark, chain, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ValidationFailed):
        patch.setattr(
            DailyPipeline,
            "copy",
            lambda self: write_dataset(
                make_transactions_df(spark, NEW[:2]), self.replica
            ),
        )
        chain.run(MONDAY, make_transactions_df(spark, NEW))
    chain.sync(MONDAY)
    assert to_multiset(chain.read_replica()) == to_multiset(NEW)


@pytest.mark.parametrize(
    ("own", "other"),
    [(MONDAY, TUESDAY), (TUESDAY, MONDAY)],
    ids=["next day", "backfill"],
)
def test_sync_rejects_data_from_failed_ingest_of_another_date(spark, chain, own, other):
    chain.ingest(own, make_transactions_df(spark, OLD))
    chain.ingest(other, make_transactions_df(spark, NEW), lambda df: False)
    with pytest.raises(WriteRefused, match="superseded"):
        chain.sync(own)
    assert not Path(chain.replica).exists()


def test_ingest_cannot_overwrite_its_input_files(spark, chain):
    chain.ingest(MONDAY, make_transactions_df(spark, OLD))
    with pytest.raises(WriteRefused):
        chain.ingest(TUESDAY, read_dataset(spark, chain.primary).distinct())
    assert to_multiset(read_dataset(spark, chain.primary)) == to_multiset(OLD)
